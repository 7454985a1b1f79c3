import numpy as np
import pytest

from shelfcast.operators import blocks as B
from shelfcast.plans import model_jobs as M
from shelfcast.sources import read_table


@pytest.fixture(scope="module")
def frame(spark, mid_root):
    return read_table(spark, mid_root, "feature_rows")


@pytest.fixture(scope="module")
def arrays(frame):
    feats = B.feature_columns(frame)
    pdf = frame.where("split = 'train'").toPandas()
    return feats, pdf[feats].to_numpy(float), pdf["objetivo"].to_numpy(float), pdf["fold"].to_numpy()


def test_linear_job_matches_numpy(spark, mid_root, frame):
    terms = {r.term: r.coef for r in M.linear_regression_job(spark, mid_root).collect()}
    kept = M.kept(frame)
    assert len(kept) == 16
    pdf = frame.where("split = 'train'").toPandas()
    xc = np.c_[np.ones(len(pdf)), pdf[kept].to_numpy(float)]
    ref = np.linalg.lstsq(xc, pdf["objetivo"].to_numpy(float), rcond=None)[0]
    got = np.array([terms["Intercept"]] + [terms[f] for f in kept])
    assert np.allclose(got, ref, rtol=1e-6, atol=1e-6)


def test_roundtrip_identical(spark, mid_root):
    from pyspark.ml import PipelineModel
    out = spark.sparkContext.getCheckpointDir() + "/roundtrip-test"
    fitted = M.run_linear_job(spark, mid_root, out)
    test = M.test_rows(read_table(spark, mid_root, "feature_rows"))
    before = {r.row_id: r.yhat for r in fitted["model"].transform(test).select("row_id", "yhat").collect()}
    after = {r.row_id: r.yhat for r in PipelineModel.load(fitted["path"]).transform(test)
             .select("row_id", "yhat").collect()}
    assert before == after


def test_blocks(spark, frame):
    flags = {r.column: r.is_binary for r in B.binary_flags(frame).collect()}
    assert flags["region___east"] and not flags["pc1"]
    layout = {r.column: r for r in B.dummy_layout(frame).collect()}
    assert {r.block: r.block_size for r in layout.values()} == {
        "category": 5, "region": 4, "holiday_promotion": 2, "seasonality": 4}
    assert layout["region___north"].position == 2
    assert len(B.model_features(frame)) == 16 and "region___east" not in B.model_features(frame)
    df = spark.createDataFrame([(0.0, 0.1), (1.0, 0.5), (0.0, 0.9), (None, 0.2)], "a double, b double")
    assert {r.column: r.is_binary for r in B.binary_flags(df).collect()} == {"a": True, "b": False}
