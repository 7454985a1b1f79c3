"""A demand model for every store, and one shared by all, fitted from the same sums.

Ridge regression depends on a store's rows only through sums of products. One pass adds them up per
store, and each store's weights are solved in the tasks that hold its sums, so neither rows nor
models pass through the driver. The shared model follows from the sum over all stores.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfcast.operators import linear as L
from shelfcast.operators.features import FeatureModel
from shelfcast.operators.recent import label_value

PENALTY = 1.0
MODEL_SCHEMA = "store_id long, train_rows long, intercept double, weights array<double>"
FORECAST_SCHEMA = "store_id long, train_rows long, label double, own double, common double"


def _inputs(features: FeatureModel) -> list[Column]:
    """The features as x0, x1, ..., whatever levels their names hold."""
    return [c.alias(f"x{i}") for i, c in enumerate([*features.component_columns(), *features.dummy_columns()])]


def store_sums(clean: DataFrame, features: FeatureModel) -> DataFrame:
    """Sums of products of features and label per store (see :func:`linear.moment_sums`)."""
    inputs = _inputs(features)
    rows = clean.select("store_id", *inputs, label_value().alias("label"))
    return L.moment_sums(rows, [f"x{i}" for i in range(len(inputs))], "label", "store_id")


def fit_from_sums(sums: DataFrame, width: int) -> DataFrame:
    """One model (``MODEL_SCHEMA``) per group of ``sums``. Groups without complete rows have none."""
    whole = sums.groupBy("_g").agg(F.sort_array(F.collect_list(F.struct("pos", "v"))).alias("m")).select(
        "_g", F.transform("m", lambda entry: entry["v"]).alias("m"))

    def solve(batches):
        for batch in batches:
            fits = []
            for store, flat in zip(batch["_g"], batch["m"]):
                moments = L.moments_of(flat, width)
                if moments.n:
                    intercept, weights = L.fit_ridge(moments, PENALTY)
                    fits.append((None if pd.isna(store) else int(store), int(moments.n), intercept, weights.tolist()))
            yield pd.DataFrame(fits, columns=["store_id", "train_rows", "intercept", "weights"]).astype({"store_id": "Int64"})

    return whole.mapInPandas(solve, MODEL_SCHEMA)


def shared_sums(sums: DataFrame) -> DataFrame:
    """The sums over all stores, as one group without a store."""
    return sums.groupBy("pos").agg(F.sum("v").alias("v")).withColumn("_g", F.lit(None).cast("long"))


def forecast_by_store(clean: DataFrame, features: FeatureModel, models: DataFrame, shared: Row) -> DataFrame:
    """``own`` and ``common`` forecast of clean rows whose store has a model, with their label."""
    inputs = _inputs(features)
    terms = [F.col(f"x{i}") for i in range(len(inputs))]
    own = sum((F.col("weights")[i] * x for i, x in enumerate(terms)), F.col("intercept"))
    common = sum((F.lit(w) * x for w, x in zip(shared.weights, terms)), F.lit(shared.intercept))
    return clean.select("store_id", *inputs, label_value().alias("label")).join(models, "store_id").select(
        "store_id", "train_rows", "label", own.alias("own"), common.alias("common"))


def compare_models(forecasts: DataFrame) -> DataFrame:
    """Errors of both models per store."""
    own, common = F.col("label") - F.col("own"), F.col("label") - F.col("common")
    return forecasts.groupBy("store_id", "train_rows").agg(
        F.count("*").alias("test_rows"), F.sqrt(F.avg(own * own)).alias("own_rmse"), F.avg(F.abs(own)).alias("own_mae"),
        F.sqrt(F.avg(common * common)).alias("shared_rmse"), F.avg(F.abs(common)).alias("shared_mae"))
