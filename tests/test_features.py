import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.operators import features as FE
from shelfcast.operators.profiling import numeric_diagnostics
from shelfcast.plans.cleaning_job import clean_table


@pytest.fixture(scope="module")
def clean(spark, small_root):
    return clean_table(spark, small_root)


def test_scaling_matches_numpy(clean):
    pdf = clean.select(*schemas.NUMERIC_INPUTS).toPandas().astype(float)
    report = {r.column: r for r in FE.standard_scale_report(clean).collect()}
    for c in schemas.NUMERIC_INPUTS:
        x = pdf[c].fillna(pdf[c].mean()).to_numpy()
        sd = x.std() or 1.0
        assert report[c].mean == pytest.approx(x.mean(), rel=1e-9)
        assert report[c].std == pytest.approx(sd, rel=1e-9)
    z = FE.numeric_features(clean).toPandas()
    assert np.allclose(z.mean().to_numpy(), 0, atol=1e-9)


def test_minmax_constant_and_imputed(spark):
    df = spark.createDataFrame([(5,), (None,), (5,)], "discount long")
    assert [r.discount_scaled for r in FE.minmax_scaled(df).collect()] == [0.0, 0.0, 0.0]
    df = spark.createDataFrame([(0,), (None,), (20,)], "discount long")
    assert [r.discount_scaled for r in FE.minmax_scaled(df).collect()] == [0.0, 0.5, 1.0]


def test_pca_matches_numpy(clean):
    fit = FE.moments_fit(clean, schemas.NUMERIC_INPUTS)
    values, vectors = FE.principal_axes(FE.covariance_fit(clean, schemas.NUMERIC_INPUTS, fit))
    z = FE.numeric_features(clean).toPandas().to_numpy()
    ref = np.sort(np.linalg.eigvalsh(np.cov(z.T, bias=True)))[::-1]
    assert np.allclose(values, ref, atol=1e-10)
    assert np.allclose(vectors.T @ vectors, np.eye(7), atol=1e-10)
    assert all(vectors[np.argmax(np.abs(vectors[:, k])), k] > 0 for k in range(7))


def test_spectrum_rules(spark):
    spectrum = FE.spectrum_frame(spark, [0.4, 0.25, 0.15, 0.1, 0.06, 0.04])
    k = {r.threshold: r.k for r in FE.k_for_variance(spectrum).collect()}
    assert k == {0.9: 4, 0.95: 5}
    assert FE.elbow(spectrum).first().elbow == 4
    assert FE.elbow(FE.spectrum_frame(spark, [0.7, 0.3])).first().elbow == 1


def test_one_hot_levels(spark):
    df = spark.createDataFrame([("b", 1), ("a", 0), (None, 1), ("b", None)],
                               "category string, holiday_promotion long")
    d = FE.one_hot_dictionary(df, ["category", "holiday_promotion"]).collect()
    assert [r.column for r in d] == ["category___a", "category___b", "category___nan",
                                     "holiday_promotion___0", "holiday_promotion___1",
                                     "holiday_promotion___nan"]
    assert [r.rows for r in d] == [1, 2, 1, 1, 2, 1]


def test_model_persists_and_ignores_new_rows(spark, clean, tmp_path):
    model = FE.FeatureBuilder().fit(clean)
    model.write().overwrite().save(str(tmp_path / "fm"))
    back = FE.FeatureModel.load(str(tmp_path / "fm"))
    a = model.transform(clean.limit(50)).collect()
    b = back.transform(clean.limit(50)).collect()
    assert a == b
    unseen = clean.limit(3).withColumn("region", F.lit("atlantis"))
    row = back.transform(unseen).select([c for c in back.dummy_names() if c.startswith("region")]).collect()
    assert all(sum(r) == 0 for r in row)
