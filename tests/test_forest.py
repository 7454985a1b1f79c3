import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfcast.plans import model_jobs


@pytest.fixture(scope="module")
def fitted(spark, small_root, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("forest"))
    settings = {**model_jobs.FOREST_SETTINGS, "numTrees": 20}
    return out, model_jobs.run_forest_job(spark, small_root, out, settings)


def test_no_node_of_fewer_than_20_rows_is_split(spark, fitted):
    out, _ = fitted
    grown, pruned = (spark.read.parquet(f"{out}/forest/{x}/data").select("treeID", "nodeData.*")
                     for x in ("grown", "pruned"))
    small = "leftChild >= 0 and rawCount < 20"
    assert grown.where(small).count() > 0 and pruned.where(small).count() == 0
    large = "leftChild >= 0 and rawCount >= 20"
    assert pruned.where(large).count() == grown.where(large).count()
    # Every tree's leaves still hold all rows of its root.
    for tree in pruned.groupBy("treeID").agg(
            F.sum(F.when(F.col("leftChild") < 0, F.col("rawCount"))).alias("leaves"),
            F.max("rawCount").alias("root")).collect():
        assert tree.leaves == tree.root


def test_importances_and_predictions(spark, small_root, fitted):
    _, job = fitted
    shares = [r.importance for r in job["importance"].collect()]
    assert min(shares) >= 0 and abs(sum(shares) - 1) < 1e-9
    rows = model_jobs.feature_rows(spark, small_root)
    scored = job["model"].transform(rows).select("split", "objetivo", "prediction").toPandas()
    train, test = scored[scored.split == "train"], scored[scored.split == "test"]
    assert train.objetivo.min() <= scored.prediction.min()
    assert scored.prediction.max() <= train.objetivo.max()
    error = np.square(test.objetivo - test.prediction).sum()
    assert 1 - error / np.square(test.objetivo - test.objetivo.mean()).sum() >= 0.6


def test_scoring_sends_no_rows_to_every_machine(spark, small_root, fitted, capsys):
    """Even few rows are joined with their predictions in shuffled parts: their size as files says little."""
    scored = fitted[1]["model"].transform(model_jobs.feature_rows(spark, small_root))
    scored.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
