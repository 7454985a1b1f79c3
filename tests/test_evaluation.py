import pytest

from shelfcast.operators import evaluation as E
from shelfcast.sources import read_table
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def preds(spark, small_root):
    return read_table(spark, small_root, "model_predictions")


@pytest.mark.parametrize("name", ["regression_metrics", "train_test_metrics",
                                  "target_prediction_summary", "residual_histogram",
                                  "actual_vs_predicted", "quality_verdict", "model_winner",
                                  "regularization_comparison"])
def test_matches_duckdb(preds, duck_small, name):
    assert_same_rows(getattr(E, name)(preds), duck_small, getattr(E, name.upper() + "_SQL"))


def test_derived_reports(preds, duck_small):
    comp = E.regularization_comparison(preds)
    assert_same_rows(E.best_regularized(comp), duck_small, E.BEST_REGULARIZED_SQL)
    assert_same_rows(E.r2_gain_vs_base(comp), duck_small, E.R2_GAIN_VS_BASE_SQL)
    assert_same_rows(E.model_evaluation(preds), duck_small, E.MODEL_EVALUATION_JOB_SQL)


def test_metrics_by_segment(spark, small_root, preds, duck_small):
    feats = read_table(spark, small_root, "feature_rows")
    blocks = {}
    for c in feats.columns:
        if "___" in c:
            blocks.setdefault(c.split("___")[0], []).append(c)
    assert_same_rows(E.metrics_by_segment(preds, feats), duck_small,
                     E.metrics_by_segment_sql(blocks))


def _preds(spark, rows):
    return spark.createDataFrame(
        [(i, m, "test", y, p) for i, (m, y, p) in enumerate(rows)],
        "row_id long, model string, split string, label double, prediction double")


def test_small_metric_cases(spark):
    r = E.regression_metrics(_preds(spark, [("a", 10.0, 12.0), ("a", 20.0, 18.0),
                                            ("a", 30.0, 31.0)])).first()
    assert r.r2 == pytest.approx(0.955)
    assert r.rmse == pytest.approx(1.7320508, rel=1e-6)
    assert r.mae == pytest.approx(1.6666667, rel=1e-6)
    assert r.nrmse == pytest.approx(0.0866025, rel=1e-5)
    r = E.regression_metrics(_preds(spark, [("a", 0.0, 1.0), ("a", 10.0, 10.0),
                                            ("a", 20.0, 20.0)])).first()
    assert r.mape == pytest.approx(33.333333, rel=1e-6)
    r = E.regression_metrics(_preds(spark, [("a", 5.0, 5.0), ("a", 5.0, 5.0)])).first()
    assert (r.r2, r.nrmse) == (1.0, None)


def test_verdicts(spark):
    from pyspark.sql import functions as F
    from shelfcast.functions.metrics import verdict
    df = spark.createDataFrame([(0.80, 0.30), (0.55, 0.60), (0.20, 0.90), (0.1, 0.6),
                                (0.5, None), (0.9, None)], "r2 double, nrmse double")
    got = [r[0] for r in df.select(verdict(F.col("r2"), F.col("nrmse"))).collect()]
    assert got == ["VERDE", "AMARILLO", "ROJO", "AMARILLO", "AMARILLO", "ROJO"]


def test_best_regularized_ties(spark):
    comp = spark.createDataFrame([("base", 0.70), ("ridge", 0.72), ("lasso", 0.68),
                                  ("elastic_net", 0.75)], "model string, r2 double")
    assert tuple(E.best_regularized(comp).first()) == ("elastic_net", 0.75)
    comp = spark.createDataFrame([("ridge", 0.75), ("lasso", 0.75), ("elastic_net", 0.75)],
                                 "model string, r2 double")
    assert E.best_regularized(comp).first().model == "ridge"
