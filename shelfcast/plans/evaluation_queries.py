"""Evaluation reports over a root folder holding ``model_predictions``.

``model_evaluation_job`` also writes its metrics table and the test summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import evaluation as E
from shelfcast.plans.workspace import run_dir, write_table
from shelfcast.sources import read_table


def predictions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_predictions")


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return E.regression_metrics(predictions(spark, root))


def train_test_metrics(spark: SparkSession, root: str) -> DataFrame:
    return E.train_test_metrics(predictions(spark, root))


def target_prediction_summary(spark: SparkSession, root: str) -> DataFrame:
    return E.target_prediction_summary(predictions(spark, root))


def residual_histogram(spark: SparkSession, root: str) -> DataFrame:
    return E.residual_histogram(predictions(spark, root))


def actual_vs_predicted(spark: SparkSession, root: str) -> DataFrame:
    return E.actual_vs_predicted(predictions(spark, root))


def quality_verdict(spark: SparkSession, root: str) -> DataFrame:
    return E.quality_verdict(predictions(spark, root))


def model_winner(spark: SparkSession, root: str) -> DataFrame:
    return E.model_winner(predictions(spark, root))


def regularization_comparison(spark: SparkSession, root: str) -> DataFrame:
    return E.regularization_comparison(predictions(spark, root))


def best_regularized(spark: SparkSession, root: str) -> DataFrame:
    return E.best_regularized(E.regularization_comparison(predictions(spark, root)))


def r2_gain_vs_base(spark: SparkSession, root: str) -> DataFrame:
    return E.r2_gain_vs_base(E.regularization_comparison(predictions(spark, root)))


def metrics_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return E.metrics_by_segment(predictions(spark, root), read_table(spark, root, "feature_rows"))


def model_evaluation_job(spark: SparkSession, root: str) -> DataFrame:
    """Compare the linear and forest models on test rows; writes the metrics
    table and the test summary, returns the metrics with verdict and winner."""
    out = run_dir(spark, root, "model_evaluation_job")
    preds = predictions(spark, root)
    write_table(E.target_prediction_summary(preds).where("model in ('lineal', 'random_forest')"),
                f"{out}/test_summary")
    return write_table(E.model_evaluation(preds), f"{out}/metrics")
