"""Ranges around forecasts, from the errors known when each forecast was made.

All forecasts of a day share one range of errors: that of the labels of the 28 days before. These
spans overlap, so an error counts for 28 days. Instead of copying the errors 28 times, they are
counted per day and value range, and only these counts are added up over the spans. The counts tell
in which value range a percentile lies; the errors of that range alone are then sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import schemas

#: Days before a forecast whose labels count.
KNOWN_DAYS = 28
#: Share of the errors below the range's lower and upper end.
LOWER, UPPER = 0.05, 0.95
#: Ranges that the errors are cut into.
RANGES = 256


def _number(name: str) -> Column:
    return F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))


def with_labels(forecasts: DataFrame, labels: DataFrame) -> DataFrame:
    """Each forecast once, with its ``day``, its ``label`` and the day it was ``labelled``, if it was."""
    made = forecasts.dropDuplicates(["record_id"]).select(
        "record_id", _number("yhat").alias("yhat"), F.unix_date(F.to_date("scored_at")).alias("day"))
    known = labels.dropDuplicates(["record_id"]).select(
        "record_id", _number(schemas.LABEL).alias("label"), F.unix_date(F.to_date("labelled_at")).alias("labelled"))
    return made.where("yhat is not null").join(known, "record_id", "left")


def _spread(rows: DataFrame, days: int) -> DataFrame:
    """``rows`` once for each ``target`` day that looks back on their ``day``."""
    return rows.withColumn("target", F.explode(F.sequence(F.col("day") + 1, F.col("day") + days)))


def trailing_quantiles(values: DataFrame, shares: list[float], days: int) -> DataFrame:
    """Number and exact ``quantiles`` (linearly interpolated) of the values of the ``days`` before each ``target`` day.

    ``values`` has ``day`` and ``value``. Target days without values have no row.
    """
    edges = values.agg(F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)])).first()[0] or []
    cuts = F.array(*map(F.lit, sorted(set(edges)))).cast("array<double>")
    counts = values.groupBy("day", "value").agg(F.count("*").alias("n")).withColumn(
        "range", F.size(F.filter(cuts, lambda edge: edge < F.col("value"))))

    # Where the values next to each quantile lie: their range, and their place in it.
    ranges = _spread(counts.groupBy("day", "range").agg(F.sum("n").alias("n")), days)
    target = Window.partitionBy("target")
    totals = ranges.groupBy("target", "range").agg(F.sum("n").alias("n")).select(
        "target", "range", "n", F.sum("n").over(target).alias("known"),
        (F.sum("n").over(target.orderBy("range")) - F.col("n")).alias("before"))
    at = [(F.col("known") - 1) * F.lit(share) for share in shares]
    places = F.array(*(F.struct(F.lit(i).alias("quantile"), place.cast("long").alias("place"), weight.alias("weight"))
                       for i, p in enumerate(at)
                       for place, weight in ((F.floor(p), F.floor(p) + 1 - p), (F.floor(p) + 1, p - F.floor(p)))))
    wanted = totals.select("*", F.inline(places)).where(
        (F.col("weight") > 0) & (F.col("place") >= F.col("before")) & (F.col("place") < F.col("before") + F.col("n"))).select(
        "target", "range", "known", "quantile", "weight", (F.col("place") - F.col("before")).alias("inside"))

    # Only values of these ranges are looked at again.
    sought = wanted.select("target", "range").distinct().withColumn(
        "day", F.explode(F.sequence(F.col("target") - days, F.col("target") - 1)))
    upto = F.sum("n").over(Window.partitionBy("target", "range").orderBy("value"))
    found = (counts.join(sought, ["day", "range"]).groupBy("target", "range", "value").agg(F.sum("n").alias("n"))
             .withColumn("upto", upto).join(wanted, ["target", "range"])
             .where((F.col("upto") > F.col("inside")) & (F.col("upto") - F.col("n") <= F.col("inside"))))
    part = F.col("value") * F.col("weight")
    return found.groupBy("target").agg(F.first("known").alias("known"), F.array(
        *(F.sum(F.when(F.col("quantile") == i, part)) for i in range(len(shares)))).alias("quantiles"))


def forecast_intervals(matched: DataFrame) -> DataFrame:
    """Every forecast with the range that should hold 90% of outcomes, and whether it held the label.

    ``matched`` comes from :func:`with_labels`. Labels of the day of scoring or later never count.
    Without known errors there is no range.
    """
    errors = matched.where("label is not null").select(F.col("labelled").alias("day"), (F.col("label") - F.col("yhat")).alias("value"))
    ranges = trailing_quantiles(errors, [LOWER, UPPER], KNOWN_DAYS)
    ends = matched.join(ranges, matched["day"] == ranges["target"], "left").select(
        "record_id", "yhat", F.coalesce("known", F.lit(0)).alias("known_errors"),
        (F.col("yhat") + F.col("quantiles")[0]).alias("lower"), (F.col("yhat") + F.col("quantiles")[1]).alias("upper"), "label")
    held = (F.col("label") >= F.col("lower")) & (F.col("label") <= F.col("upper"))
    missing = F.col("label").isNull() | F.col("lower").isNull()
    return ends.select("record_id", "yhat", "known_errors", "lower", "upper", F.when(~missing, held).alias("inside"))


#: The same in DuckDB SQL.
FORECAST_INTERVAL_SQL = f"""
WITH matched AS (
  SELECT f.record_id, f.yhat, f.scored_at::DATE AS day, l.labelled_at::DATE AS labelled,
         CASE WHEN NOT isnan(l.demand_forecast) THEN l.demand_forecast END AS label
  FROM (SELECT DISTINCT ON (record_id) * FROM incoming_forecasts) f
  LEFT JOIN (SELECT DISTINCT ON (record_id) * FROM incoming_labels) l USING (record_id)
  WHERE f.yhat IS NOT NULL AND NOT isnan(f.yhat)),
ranges AS (
  SELECT d.day, count(*) AS known, quantile_cont(label - yhat, {LOWER}) AS low, quantile_cont(label - yhat, {UPPER}) AS high
  FROM (SELECT DISTINCT day FROM matched) d JOIN matched e
    ON e.labelled BETWEEN d.day - {KNOWN_DAYS} AND d.day - 1 AND e.label IS NOT NULL
  GROUP BY d.day)
SELECT record_id, yhat, coalesce(known, 0) AS known_errors, yhat + low AS lower, yhat + high AS upper,
       CASE WHEN label IS NOT NULL AND low IS NOT NULL THEN label BETWEEN yhat + low AND yhat + high END AS inside
FROM matched LEFT JOIN ranges USING (day)
"""
