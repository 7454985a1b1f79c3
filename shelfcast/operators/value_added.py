"""What forecasts add over a plain average of recent demand, per store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import CLEAN_INVENTORY_SQL
from shelfcast.operators.recent import DAY_S, GROUP, RECENT_DAYS, daily_demand, with_past_demand

DAY = [*GROUP, "date_timestamp"]


def forecast_value_added(graded: DataFrame, history: DataFrame) -> DataFrame:
    """Mean absolute error of forecasts and of the naive forecast over the same records, per store.

    ``graded`` has ``label`` and ``prediction`` per record, with its store, category and day. The
    naive forecast is the mean label of the store and category in the 28 days before; records
    without one, or without a store, category or day, are left out. ``skill`` is the share of the
    naive error that the forecasts save, null if there is none to save.

    History is summed up per day first. The days of the records join these sums as empty days, so
    that one window gives the past of every day that is asked for.
    """
    keyed = graded.where(" and ".join(f"{c} is not null" for c in DAY))
    asked = keyed.select(*DAY).distinct().select(*DAY, F.lit(0).cast("long").alias("labels"), F.lit(0.0).alias("total"))
    days = (daily_demand(history).select(*DAY, "labels", "total").unionByName(asked)
            .groupBy(*DAY).agg(F.sum("labels").alias("labels"), F.sum("total").alias("total")))
    past = with_past_demand(days).where("past_labels > 0").select(*DAY, "past_demand")
    error, naive = F.abs(F.col("label") - F.col("prediction")), F.abs(F.col("label") - F.col("past_demand"))
    return keyed.join(past, DAY).groupBy("store_id").agg(
        F.count("*").alias("records"), F.avg(error).alias("mae"), F.avg(naive).alias("naive_mae")).withColumn(
        "skill", 1 - F.try_divide("mae", "naive_mae"))


#: The same in DuckDB SQL. Incoming records are cleaned like the export.
VALUE_ADDED_SQL = f"""
WITH history AS ({CLEAN_INVENTORY_SQL}),
records AS ({CLEAN_INVENTORY_SQL.replace("SELECT", "SELECT DISTINCT record_id,", 1)
             .replace("CAST(demand_forecast AS DOUBLE)", "NULL").replace("FROM inventory_raw", "FROM inventory_incoming")}),
graded AS (
  SELECT DISTINCT r.record_id, r.store_id, r.category, r.date_timestamp, f.yhat AS p, l.demand_forecast AS y
  FROM records r JOIN incoming_forecasts f USING (record_id) JOIN incoming_labels l USING (record_id)
  WHERE f.yhat IS NOT NULL AND NOT isnan(f.yhat) AND l.demand_forecast IS NOT NULL AND NOT isnan(l.demand_forecast)),
both_forecasts AS (
  SELECT g.record_id, g.store_id, g.y, g.p, avg(h.demand_forecast) AS naive
  FROM graded g JOIN history h ON h.store_id = g.store_id AND h.category = g.category
    AND h.date_timestamp BETWEEN g.date_timestamp - {RECENT_DAYS * DAY_S} AND g.date_timestamp - {DAY_S}
  WHERE NOT isnan(h.demand_forecast)
  GROUP BY ALL)
SELECT store_id, count(*) AS records, avg(abs(y - p)) AS mae, avg(abs(y - naive)) AS naive_mae,
       1 - avg(abs(y - p)) / nullif(avg(abs(y - naive)), 0) AS skill
FROM both_forecasts GROUP BY store_id
"""
