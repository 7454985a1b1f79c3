"""Grades of streamed forecasts, given as soon as labels arrive.

Records, forecasts and labels arrive in any order, and a label may come at any time. The three
streams are joined by record without a limit on lateness, so a record is graded once, in the
micro-batch in which its last part arrives. Each micro-batch adds only the sums of its own graded
records per delivery batch; the grades follow from these sums. Nothing graded before is read again.

The joins keep every record's id and one or two numbers as state, on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.plans.workspace import exists, stream_dir
from shelfcast.streaming import incoming


def _value(name: str):
    """A number, with NaN as missing."""
    return F.nanvl(F.col(name), F.lit(None).cast("double"))


def graded_records(records: DataFrame, forecasts: DataFrame, labels: DataFrame, keep=("batch_id",)) -> DataFrame:
    """The columns to ``keep``, ``label`` and ``prediction`` of every record that has both, once.

    All three may be streams. Copies of a row are identical in each of them.
    """
    predicted = forecasts.select("record_id", _value("yhat").alias("prediction")).where("prediction is not null")
    known = labels.select("record_id", _value(schemas.LABEL).alias("label")).where("label is not null")
    return (records.select("record_id", *keep).join(predicted, "record_id").join(known, "record_id")
            .dropDuplicates(["record_id"]))


def error_sums(graded: DataFrame) -> DataFrame:
    """Sums per delivery batch from which its grades follow, whatever is added to them later."""
    error = F.col("label") - F.col("prediction")
    return graded.groupBy("batch_id").agg(
        F.count("*").alias("rows"), F.avg("label").alias("mean"),
        (F.var_pop("label") * F.count("*")).alias("spread"), F.sum(error * error).alias("squares"),
        F.sum(F.abs(error)).alias("sizes"))


def grades(sums: DataFrame) -> DataFrame:
    """R², RMSE and MAE per delivery batch from its sums.

    The labels' spread about their common mean is that within the parts and that between them.
    """
    whole = sums.groupBy("batch_id").agg((F.sum(F.col("mean") * F.col("rows")) / F.sum("rows")).alias("centre"))
    between = F.col("rows") * (F.col("mean") - F.col("centre")) ** 2
    total = sums.join(whole, "batch_id").groupBy("batch_id").agg(
        F.sum("rows").alias("rows"), F.sum(F.col("spread") + between).alias("spread"),
        F.sum("squares").alias("squares"), F.sum("sizes").alias("sizes"))
    constant = F.when(F.col("squares") == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return total.select(
        "batch_id", "rows",
        F.when(F.col("spread") == 0, constant).otherwise(1 - F.col("squares") / F.col("spread")).alias("r2"),
        F.sqrt(F.col("squares") / F.col("rows")).alias("rmse"), (F.col("sizes") / F.col("rows")).alias("mae"))


def grade_forecasts(spark: SparkSession, records: str, forecasts: str, labels: str, out: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Grade what has arrived under the three paths, going on from the last call with ``out``.

    A micro-batch that is repeated after a stop replaces its own sums.
    """
    def stream(path: str, schema) -> DataFrame:
        return incoming.file_stream(spark, path, schema, files_per_trigger)

    graded = graded_records(stream(records, schemas.INCOMING_SCHEMA), stream(forecasts, schemas.FORECASTS_SCHEMA),
                            stream(labels, schemas.LABELS_SCHEMA))

    def add(batch: DataFrame, batch_id: int) -> None:
        error_sums(batch).coalesce(1).write.mode("overwrite").parquet(f"{out}/sums/part={batch_id}")

    incoming.run_stream(graded.writeStream.foreachBatch(add), f"{out}/checkpoint")
    if not exists(spark, f"{out}/sums"):
        return grades(error_sums(spark.createDataFrame([], "batch_id long, label double, prediction double")))
    return grades(spark.read.schema("batch_id long, rows long, mean double, spread double, squares double, "
                                    "sizes double").parquet(f"{out}/sums"))


def incoming_forecast_quality(spark: SparkSession, root: str) -> DataFrame:
    """Grades of the forecasts written for the incoming records of ``root``."""
    paths = [f"{root.rstrip('/')}/{name}.parquet" for name in ("inventory_incoming", "incoming_forecasts", "incoming_labels")]
    return grade_forecasts(spark, *paths, stream_dir(spark, paths, "forecast_quality"))


#: The same over the whole tables, in DuckDB SQL.
FORECAST_QUALITY_SQL = """
WITH graded AS (
  SELECT DISTINCT r.record_id, r.batch_id, f.yhat AS p, l.demand_forecast AS y
  FROM inventory_incoming r JOIN incoming_forecasts f USING (record_id) JOIN incoming_labels l USING (record_id)
  WHERE f.yhat IS NOT NULL AND NOT isnan(f.yhat) AND l.demand_forecast IS NOT NULL AND NOT isnan(l.demand_forecast))
SELECT batch_id, count(*) AS rows,
       CASE WHEN var_pop(y) = 0 THEN CASE WHEN sum((y - p) ** 2) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((y - p) ** 2) / (var_pop(y) * count(*)) END AS r2,
       sqrt(avg((y - p) ** 2)) AS rmse, avg(abs(y - p)) AS mae
FROM graded GROUP BY batch_id
"""
