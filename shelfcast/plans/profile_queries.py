"""Profiling reports over a root folder of tables.

Raw-table reports read the export as stored; clean-table reports read the
cleaning projection of it, which costs one narrow pass and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import cleaning, profiling
from shelfcast.plans.cleaning_job import clean_table, raw_table
from shelfcast.sources.tables import stored_table


def table_overview(spark: SparkSession, root: str) -> DataFrame:
    return profiling.table_overview(stored_table(spark, root, "inventory_raw"))


def column_roles(spark: SparkSession, root: str) -> DataFrame:
    return profiling.column_roles(spark, stored_table(spark, root, "inventory_raw"))


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return profiling.distinct_values(raw_table(spark, root))


def missing_summary(spark: SparkSession, root: str) -> DataFrame:
    return profiling.missing_summary(raw_table(spark, root))


def distinct_count_approx(spark: SparkSession, root: str) -> DataFrame:
    return profiling.distinct_count_approx(raw_table(spark, root))


def date_to_epoch(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.date_to_epoch_table(raw_table(spark, root))


def extract_ids(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.extract_ids_table(raw_table(spark, root))


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.normalize_text_table(raw_table(spark, root))


def category_cleanup(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.category_cleanup_table(raw_table(spark, root))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return profiling.duplicate_rows(clean_table(spark, root))


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_table(spark, root)
    return profiling.cleaning_audit(raw, cleaning.clean_inventory(raw))


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return profiling.iqr_outliers(clean_table(spark, root))


def iqr_outliers_approx(spark: SparkSession, root: str) -> DataFrame:
    return profiling.iqr_outliers_approx(clean_table(spark, root))


def quartiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return profiling.quartiles_approx(clean_table(spark, root))


def numeric_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    return profiling.numeric_diagnostics(clean_table(spark, root))


def numeric_histograms(spark: SparkSession, root: str) -> DataFrame:
    return profiling.numeric_histograms(clean_table(spark, root))


def boxplot_stats(spark: SparkSession, root: str) -> DataFrame:
    return profiling.boxplot_stats(clean_table(spark, root))


def category_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return profiling.category_frequencies(clean_table(spark, root))
