"""Forecasts of every month by a model fitted on all months before it.

Imputing, scaling, principal components and least squares depend on the rows only through sums
of products. One pass over the rows sums them up per month; the fit for a month is then solved
on the driver from the running sum of the months before, however many months there are. A second
pass grades the forecasts.

A row stands in the sums as its *basis*: each number with 0 for missing, a mark for missing, and
a mark per level. All features are linear in the basis, whatever means, deviations, components
and levels a month's fit finds, so a fitted model is one row of weights over the basis.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.functions.metrics import metric_aggs
from shelfcast.functions.numbers import number
from shelfcast.operators import features as FE
from shelfcast.operators import linear as L
from shelfcast.operators.recent import label_value

COMPONENTS = 5


class Basis:
    """The basis of clean rows: numbers around an anchor, marks for missing ones, level marks.

    Anchors keep the sums small. They shift no result, as every fit has an intercept.
    """

    def __init__(self, anchors: list[tuple[float, float]], levels: list[tuple[str, str | None]]):
        self.anchors, self.levels = anchors, levels
        numbers = len(schemas.NUMERIC_INPUTS)
        self.names = [f"b{i}" for i in range(2 * numbers + len(levels))]

    def columns(self) -> list[Column]:
        """One column per name."""
        values = [number(c) for c in schemas.NUMERIC_INPUTS]
        numbers = [F.coalesce((v - F.lit(a)) / F.lit(s), F.lit(0.0)) for v, (a, s) in zip(values, self.anchors)]
        missing = [v.isNull().cast("double") for v in values]
        return [c.alias(name) for c, name in zip(
            [*numbers, *missing, *(FE.dummy(block, level) for block, level in self.levels)], self.names)]

    def feature_map(self, train: np.ndarray) -> np.ndarray:
        """Weights of 1 and the basis for each feature, as fitted on the products ``train``."""
        numbers, rows = len(schemas.NUMERIC_INPUTS), train[0, 0]
        scores = np.zeros((numbers, len(self.names) + 1))
        for j in range(numbers):
            value, missing = 1 + j, 1 + numbers + j
            filled = rows - train[0, missing]
            mean = train[0, value] / filled if filled else 0.0
            scores[j, [0, value, missing]] = -mean, 1.0, mean
            spread = max(scores[j] @ train[:-1, :-1] @ scores[j] / rows, 0.0)
            # A deviation within rounding of the anchored values is none.
            scores[j] /= np.sqrt(spread) if spread > 1e-18 else 1.0
        _, axes = FE.principal_axes(scores @ train[:-1, :-1] @ scores.T / rows)
        first = 1 + 2 * numbers
        found = [first + i for i in range(len(self.levels)) if train[0, first + i] > 0]
        return np.vstack([axes[:, :COMPONENTS].T @ scores, np.eye(len(self.names) + 1)[found]])


def _products(m: L.Moments) -> np.ndarray:
    """Sums of products of 1, the basis and the label."""
    edge = np.concatenate([[m.n], m.sx, [m.sy]])
    inner = np.vstack([np.column_stack([m.sxx, m.sxy]), np.append(m.sxy, m.syy)])
    return np.vstack([edge, np.column_stack([edge[1:], inner])])


def fit_weights(basis: Basis, train: np.ndarray) -> np.ndarray:
    """Least squares on the features of the rows summed up in ``train``, as weights of 1 and
    the basis."""
    features = basis.feature_map(train)
    sums, label = features @ train[:-1, :-1], train[:-1, -1]
    moments = L.Moments(train[0, 0], sums[:, 0], label[0], sums @ features.T, features @ label, train[-1, -1])
    intercept, weights = L.fit_ols(moments)
    found = weights @ features
    found[0] += intercept
    return found


def month_number() -> Column:
    """Months since year 0 of a row's UTC day."""
    day = F.to_date(F.timestamp_seconds("date_timestamp"))
    return (F.year(day) * 12 + F.month(day) - 1).cast("long")


def monthly_fits(rows: DataFrame) -> tuple[Basis | None, dict[int, tuple[int, np.ndarray]]]:
    """Train rows and weights for every month of ``rows`` (with ``month``) but the first."""
    first = rows.agg(F.min("month")).first()[0]
    if first is None:
        return None, {}
    # Anchors come from the first month alone, so later rows can't touch earlier results.
    start = FE.moments_fit(rows.where(F.col("month") == first), schemas.NUMERIC_INPUTS)
    levels = FE.level_counts(rows)
    basis = Basis([(start[c]["mean"] or 0.0, start[c]["scale"]) for c in schemas.NUMERIC_INPUTS],
                  [(block, level) for block in schemas.NOMINAL_INPUTS for level, _ in levels[block]])
    months = L.moments_by_group(rows.select("month", *basis.columns(), label_value().alias("label")),
                                basis.names, "label", "month")
    fits, train = {}, 0.0
    for month in sorted(months):
        if month != first:
            fits[month] = int(train[0, 0]), fit_weights(basis, train)
        train = train + _products(months[month])
    return basis, fits


def monthly_backtest(clean: DataFrame) -> DataFrame:
    """How well each month's rows are forecast by a fit on all rows of earlier months.

    Rows without a label or a date are left out; repeated rows count each time. The first month
    has nothing to be fitted on and no row. Levels that earlier months lack have no weight.
    """
    rows = clean.where(label_value().isNotNull() & F.col("date_timestamp").isNotNull()).withColumn("month", month_number())
    basis, fits = monthly_fits(rows)
    spark = clean.sparkSession
    schema = "month long, train_rows long, weights array<double>"
    weights = spark.createDataFrame([(m, n, w.tolist()) for m, (n, w) in fits.items()], schema)
    terms = basis.columns() if basis else []
    forecast = sum((F.col("weights")[i + 1] * term for i, term in enumerate(terms)), F.col("weights")[0])
    scored = rows.join(F.broadcast(weights), "month").select(
        "month", "train_rows", label_value().alias("label"), forecast.alias("prediction"))
    aggs = metric_aggs()
    name = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return scored.groupBy("month", "train_rows").agg(
        F.count("*").alias("test_rows"), *(aggs[m].alias(m) for m in ("r2", "rmse", "mae"))).select(
        name.alias("month"), "train_rows", "test_rows", "r2", "rmse", "mae")
