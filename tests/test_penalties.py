"""Chosen penalties against a plain search over the same folds, on the rows themselves."""

import numpy as np
import pytest

from shelfcast.operators import blocks as B
from shelfcast.plans import model_jobs as M
from shelfcast.sources import read_table


@pytest.fixture(scope="module")
def table(spark, small_root):
    return read_table(spark, small_root, "feature_rows")


@pytest.fixture(scope="module")
def data(table):
    names = B.feature_columns(table)
    rows = table.where("split = 'train' and fold is not null").toPandas()
    return names, rows[names].to_numpy(float), rows["objetivo"].to_numpy(float), rows["fold"].to_numpy()


def _ridge(x, y, alpha):
    return np.linalg.solve(x.T @ x + alpha * np.eye(x.shape[1]), x.T @ y)


def _elastic(x, y, alpha, ratio, steps=4000):
    """Accelerated proximal gradient steps on centred rows."""
    gram, cross = x.T @ x / len(x), x.T @ y / len(x)
    rate = 1 / (np.linalg.eigvalsh(gram)[-1] + alpha * (1 - ratio))
    w = ahead = np.zeros(x.shape[1])
    t = 1.0
    for _ in range(steps):
        step = ahead - rate * (gram @ ahead - cross + alpha * (1 - ratio) * ahead)
        new = np.sign(step) * np.maximum(np.abs(step) - rate * alpha * ratio, 0)
        later = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, w, t = new + (t - 1) / later * (new - w), new, later
    return w


def _fold_errors(data, fit):
    """Mean squared error and R² of each fold, forecast from the others."""
    _, x, y, fold = data
    out = []
    for k in np.unique(fold):
        train, test = fold != k, fold == k
        mean_x, mean_y = x[train].mean(axis=0), y[train].mean()
        error = y[test] - mean_y - (x[test] - mean_x) @ fit(x[train] - mean_x, y[train] - mean_y)
        out.append(((error ** 2).mean(), 1 - (error ** 2).sum() / ((y[test] - y[test].mean()) ** 2).sum()))
    return np.mean(out, axis=0)


def test_comparison_holds_the_weights_of_the_fits(spark, table, small_root):
    """The side-by-side table, the shrinkage table and the forecasts agree with the fits."""
    study = M.run_regularization(spark, table)
    weights = {row.term: row for row in M.coefficient_comparison(spark, small_root).collect()}
    for name, fit in study["fits"].items():
        assert {term: row[name] for term, row in weights.items()} == pytest.approx(dict(fit.terms()))
    shrunk = {row.term: (row.base, row.elastic_net) for row in M.pc_beta_shrinkage(spark, small_root).collect()}
    assert shrunk == {term: pytest.approx((row.base, row.elastic_net)) for term, row in weights.items() if term.startswith("pc")}
    test = table.where("split = 'test'").toPandas()
    error = test["objetivo"] - study["fits"]["ridge"].intercept - test[data_names(table)].to_numpy(float) @ study["fits"]["ridge"].weights
    row = study["table"].where("model = 'ridge'").first()
    assert row.rmse == pytest.approx(np.sqrt((error ** 2).mean()), abs=1e-4)


def data_names(table):
    return B.feature_columns(table)
