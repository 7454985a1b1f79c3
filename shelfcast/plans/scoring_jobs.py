"""Scoring with the stored linear weights table, and feature-table reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import blocks as B
from shelfcast.operators import scoring as S
from shelfcast.plans.workspace import run_dir, write_table
from shelfcast.sources import read_table


def _tables(spark, root):
    return read_table(spark, root, "feature_rows"), read_table(spark, root, "model_weights")


def feature_contract_check(spark: SparkSession, root: str) -> DataFrame:
    features, weights = _tables(spark, root)
    return S.feature_contract(features, weights)


def score_stored_linear_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every feature row with each accepted stored model; writes the
    scored table (all input columns plus model and yhat) and the refusals."""
    features, weights = _tables(spark, root)
    out = run_dir(spark, root, "score_stored_linear_job")
    write_table(S.feature_contract(features, weights).where(~F.col("ok")), f"{out}/refused")
    scored = write_table(S.score_stored(features, weights, keep_all=True), f"{out}/scored")
    return scored.select("row_id", "model", "yhat")


def scoring_summary(spark: SparkSession, root: str) -> DataFrame:
    features, weights = _tables(spark, root)
    return S.scoring_summary(S.score_stored(features, weights))


def pca_overlay_points(spark: SparkSession, root: str) -> DataFrame:
    """Component coordinates of train rows and of test rows standing in for new ones."""
    fr = read_table(spark, root, "feature_rows")
    is_train = F.col("split") == "train"
    return fr.select("row_id", F.when(is_train, F.lit("train")).otherwise(F.lit("new")).alias("origin"),
                     "pc1", "pc2", "pc3", F.when(is_train, F.col("objetivo")).alias("objetivo"))


def detect_binary_columns(spark: SparkSession, root: str) -> DataFrame:
    return B.binary_flags(read_table(spark, root, "feature_rows"))


def nominal_blocks(spark: SparkSession, root: str) -> DataFrame:
    return B.nominal_blocks(read_table(spark, root, "feature_rows"))


def drop_baseline_dummies(spark: SparkSession, root: str) -> DataFrame:
    return B.drop_baseline_dummies(read_table(spark, root, "feature_rows"))
