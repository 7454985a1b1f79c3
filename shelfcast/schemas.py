"""Declared schemas of the retail tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()


def _struct(fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


#: The raw inventory export, as stored.
RAW_FIELDS = [
    ("date", S), ("store_id", S), ("product_id", S), ("category", S), ("region", S),
    ("inventory_level", D), ("units_sold", D), ("units_ordered", D),
    ("demand_forecast", D), ("price", D), ("discount", L), ("weather_condition", S),
    ("holiday_promotion", L), ("competitor_pricing", D), ("seasonality", S),
]
RAW_SCHEMA = _struct(RAW_FIELDS)

#: Incoming unlabelled records: three delivery columns, then the raw columns
#: without the label.
INCOMING_SCHEMA = T.StructType(
    [T.StructField("record_id", L, True), T.StructField("batch_id", L, True),
     T.StructField("received_at", T.TimestampType(), True)]
    + [T.StructField(n, k, True) for n, k in RAW_FIELDS if n != "demand_forecast"])

#: The clean table: ids as numbers, text normalised, weather dropped, the date
#: replaced by epoch seconds at the end.
CLEAN_FIELDS = [
    ("store_id", L), ("product_id", L), ("category", S), ("region", S),
    ("inventory_level", D), ("units_sold", D), ("units_ordered", D),
    ("demand_forecast", D), ("price", D), ("discount", L), ("holiday_promotion", L),
    ("competitor_pricing", D), ("seasonality", S), ("date_timestamp", L),
]
CLEAN_SCHEMA = _struct(CLEAN_FIELDS)
CLEAN_COLUMNS = [n for n, _ in CLEAN_FIELDS]

#: Numeric clean columns (every non-text type is numeric).
CLEAN_NUMERIC = [n for n, k in CLEAN_FIELDS if k != S]
#: Text clean columns.
CLEAN_TEXT = [n for n, k in CLEAN_FIELDS if k == S]
#: The nine numeric model inputs before imputing, ids included.
DIAGNOSTIC_INPUTS = ["store_id", "product_id", "inventory_level", "units_sold",
                     "units_ordered", "price", "discount", "competitor_pricing",
                     "date_timestamp"]
#: The seven numeric model inputs, in model order.
NUMERIC_INPUTS = ["discount", "units_sold", "units_ordered", "inventory_level",
                  "price", "competitor_pricing", "date_timestamp"]
#: The four nominal inputs, in block order.
NOMINAL_INPUTS = ["category", "region", "holiday_promotion", "seasonality"]
LABEL = "demand_forecast"
TARGET = "objetivo"

PREDICTIONS_SCHEMA = _struct([("row_id", L), ("model", S), ("split", S),
                              ("label", D), ("prediction", D)])
WEIGHTS_SCHEMA = _struct([("model", S), ("kind", S), ("position", I), ("feature", S),
                          ("coef", D), ("alpha", D), ("l1_ratio", D)])
FORECASTS_SCHEMA = T.StructType().add("record_id", L).add("scored_at", T.TimestampType()).add("yhat", D)
LABELS_SCHEMA = T.StructType().add("record_id", L).add("labelled_at", T.TimestampType()).add(LABEL, D)

#: The training table: clean rows, where they come from and, for incoming ones, when they came.
TRAINING_SCHEMA = T.StructType([
    *CLEAN_SCHEMA.fields, T.StructField("origin", S), T.StructField("record_id", L),
    T.StructField("received_at", T.TimestampType()), T.StructField("labelled_at", T.TimestampType())])
