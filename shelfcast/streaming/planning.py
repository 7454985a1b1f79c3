"""Stock planning from forecasts of incoming records: margins, worth of the model, transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.intervals import forecast_intervals, with_labels
from shelfcast.operators.transfers import stock_transfers
from shelfcast.operators.value_added import DAY, forecast_value_added
from shelfcast.plans.cleaning_job import clean_table
from shelfcast.plans.workspace import run_dir, write_table
from shelfcast.sources import read_table
from shelfcast.streaming.grading import graded_records
from shelfcast.streaming.incoming import incoming_stream_clean
from shelfcast.streaming.monitoring import stock_shortfall_job


def forecast_interval_job(spark: SparkSession, root: str) -> DataFrame:
    """Every forecast with a range that should hold 90% of outcomes."""
    matched = with_labels(read_table(spark, root, "incoming_forecasts"), read_table(spark, root, "incoming_labels"))
    return forecast_intervals(write_table(matched, run_dir(spark, root, "forecast_intervals")))


def forecast_value_added_job(spark: SparkSession, root: str) -> DataFrame:
    """How much better than recent average demand each store's forecasts are."""
    graded = graded_records(incoming_stream_clean(spark, root), read_table(spark, root, "incoming_forecasts"),
                            read_table(spark, root, "incoming_labels"), keep=DAY)
    return forecast_value_added(graded, clean_table(spark, root))


def stock_transfer_job(spark: SparkSession, root: str) -> DataFrame:
    """Transfers that cover the stores' shortfalls from other stores' stock."""
    return stock_transfers(stock_shortfall_job(spark, root))
