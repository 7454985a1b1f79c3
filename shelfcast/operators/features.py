"""Feature fitting: mean imputation, z-scores, principal components, one-hot.

Every statistic is fitted on the rows given (the train split in the feature
job) and reused unchanged for any other rows. Fitting takes three scans of
the fit rows, each a single aggregate with map-side combining: means and
deviations, the covariance of the z-scores, and the level counts of the
nominal columns. Only those few numbers reach the driver, where a 7 x 7
eigen-decomposition gives the components. Applying the fit is one narrow
projection with the fitted numbers as literals, so it runs inside whole-stage
code generation and never shuffles.

The fit is an MLlib ``Estimator`` / ``Model`` pair that saves and loads with
the standard ML persistence, so a later job applies it without refitting.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.functions.numbers import number

SEP = "___"
NULL_LEVEL = "nan"


def _rows(df: DataFrame, structs: list) -> DataFrame:
    return df.agg(F.array(*structs).alias("_r")).select(F.inline("_r"))


# ------------------------------------------------------------------ numeric fits


def moments_fit(df: DataFrame, cols: list[str]) -> dict:
    """Per column: mean of non-null values, null count, population deviation
    after mean imputation, min and max; one scan.

    Imputing with the mean adds nothing to the squared deviations, so the
    imputed population variance is the non-null variance times
    ``non_null / rows``.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        v = number(c)
        aggs += [F.avg(v).alias(f"m{i}"), F.count(v).alias(f"k{i}"),
                 F.var_pop(v).alias(f"v{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    n = row["_n"]
    out = {}
    for i, c in enumerate(cols):
        mean, k, var = row[f"m{i}"], row[f"k{i}"], row[f"v{i}"]
        std = math.sqrt(var * k / n) if var is not None and n else None
        out[c] = {"mean": mean, "filled": n - k, "rows": n, "std": std,
                  "scale": std if std else 1.0, "min": row[f"lo{i}"], "max": row[f"hi{i}"]}
    return out


def imputed(c: str, mean: float | None):
    """Column ``c`` with missing values replaced by ``mean``."""
    return F.coalesce(number(c), F.lit(mean).cast("double"))


def zscore(c: str, mean: float | None, scale: float):
    """(x - mean) / scale after imputation; an imputed value scores 0."""
    return (imputed(c, mean) - F.lit(mean).cast("double")) / F.lit(scale)


def impute_mean_report(df: DataFrame, cols: list[str] = schemas.NUMERIC_INPUTS) -> DataFrame:
    """Mean of each column's non-null values and the number of nulls it fills."""
    structs = [F.struct(F.lit(c).alias("column"), F.avg(number(c)).alias("mean"),
                        F.count_if(number(c).isNull()).alias("filled")) for c in cols]
    return _rows(df, structs)


def standard_scale_report(df: DataFrame, cols: list[str] = schemas.NUMERIC_INPUTS) -> DataFrame:
    """Mean and population deviation after imputation (zero reported as 1)."""
    structs = []
    for c in cols:
        v = number(c)
        std = F.sqrt(F.var_pop(v) * F.count(v) / F.count(F.lit(1)))
        structs.append(F.struct(F.lit(c).alias("column"), F.avg(v).alias("mean"),
                                F.when(std == 0, F.lit(1.0)).otherwise(std).alias("std")))
    return _rows(df, structs)


def minmax_scaled(df: DataFrame, col: str = "discount") -> DataFrame:
    """The column and its 0-1 scaling by fitted min and max after imputation.

    A constant column scales to 0; new values are not clipped.
    """
    fit = moments_fit(df, [col])[col]
    lo, hi, mean = fit["min"], fit["max"], fit["mean"]
    span = (hi - lo) if lo is not None and hi is not None else None
    x = imputed(col, mean)
    scaled = (x - F.lit(lo)) / F.lit(span) if span else F.lit(0.0) * x
    return df.select(F.col(col), scaled.cast("double").alias(f"{col}_scaled"))


def numeric_features(df: DataFrame, cols: list[str] = schemas.NUMERIC_INPUTS) -> DataFrame:
    """The numeric inputs as imputed z-scores, in model order."""
    fit = moments_fit(df, cols)
    return df.select(*[zscore(c, fit[c]["mean"], fit[c]["scale"]).alias(c) for c in cols])


# --------------------------------------------------------------------------- PCA


def covariance_fit(df: DataFrame, cols: list[str], fit: dict) -> np.ndarray:
    """Population covariance matrix of the imputed z-scores, in one scan."""
    p = len(cols)
    z = [zscore(c, fit[c]["mean"], fit[c]["scale"]) for c in cols]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(z[i] * z[j]).alias(f"s{i}_{j}"))
    row = df.agg(*aggs).first()
    n = row["_n"] or 1
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = (row[f"s{i}_{j}"] or 0.0) / n
    return cov


def principal_axes(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (largest first) and unit loadings, each component's largest
    absolute loading made positive."""
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values = np.clip(values[order], 0.0, None)
    vectors = vectors[:, order]
    for k in range(vectors.shape[1]):
        if vectors[np.argmax(np.abs(vectors[:, k])), k] < 0:
            vectors[:, k] = -vectors[:, k]
    return values, vectors


def spectrum_frame(spark, ratios: list[float]) -> DataFrame:
    """(component, explained_ratio, cumulative) from fitted ratios."""
    df = spark.createDataFrame([(k + 1, float(r)) for k, r in enumerate(ratios)],
                               "component int, explained_ratio double")
    return with_cumulative(df)


def with_cumulative(spectrum: DataFrame) -> DataFrame:
    # A spectrum has one row per component (a handful), so one ordered window is fine.
    w = Window.orderBy("component").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spectrum.withColumn("cumulative", F.sum("explained_ratio").over(w))


def k_for_variance(spectrum: DataFrame, thresholds=(0.90, 0.95)) -> DataFrame:
    """Smallest component count whose cumulative ratio reaches each threshold.

    A cumulative value within 1e-12 below the threshold counts as reaching it,
    so that a spectrum summing exactly to the threshold is not lost to rounding.
    """
    structs = [F.struct(F.lit(float(t)).alias("threshold"),
                        F.min(F.when(F.col("cumulative") >= F.lit(t - 1e-12),
                                     F.col("component"))).cast("int").alias("k"))
               for t in thresholds]
    return _rows(spectrum, structs)


def elbow(spectrum: DataFrame) -> DataFrame:
    """The interior component with the smallest second difference of the
    ratios (the most concave point), the smallest on ties; 1 with fewer than
    three components."""
    w = Window.orderBy("component")
    r = F.col("explained_ratio")
    d = spectrum.select(
        "component",
        (F.lag(r).over(w) - 2 * r + F.lead(r).over(w)).alias("d2"))
    best = d.where(F.col("d2").isNotNull()).agg(
        F.min_by("component", F.struct("d2", "component")).alias("elbow"))
    return best.select(F.coalesce("elbow", F.lit(1)).cast("int").alias("elbow"))


# ------------------------------------------------------------------------ one-hot


def level_text(c: str):
    """A nominal value as level text (integers without decimals)."""
    return F.col(c).cast("string")


def level_counts(df: DataFrame, cols: list[str] = schemas.NOMINAL_INPUTS) -> dict:
    """Per nominal column, its levels in order (code-point sort, null last as
    ``nan``) with their row counts; one grouped scan."""
    long = df.select(*[level_text(c).alias(c) for c in cols]).unpivot([], cols, "block", "level")
    counted = long.groupBy("block", "level").agg(F.count(F.lit(1)).alias("rows"))
    rows = counted.collect()  # one per column of the feature table
    out = {c: [] for c in cols}
    for r in rows:
        out[r["block"]].append((r["level"], r["rows"]))
    for c in cols:
        out[c].sort(key=lambda lr: (lr[0] is None, lr[0] or ""))
    return out


def level_name(level):
    """A level's name in columns: ``nan`` for null, so texts like it get an underscore more."""
    own = F.when(level.rlike(f"^{NULL_LEVEL}_*$"), F.concat(level, F.lit("_"))).otherwise(level)
    return F.coalesce(own, F.lit(NULL_LEVEL))


def dummy_name(block: str, level: str | None) -> str:
    """The column of a level, named as :func:`level_name` names it."""
    if level is not None and level.rstrip("_") == NULL_LEVEL:
        level += "_"
    return f"{block}{SEP}{NULL_LEVEL if level is None else level}"


def dummy(block: str, level: str | None):
    """1.0 where the row's value equals the level (null matches ``nan``)."""
    text = level_text(block)
    hit = text.isNull() if level is None else (text == F.lit(level))
    return F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0))


def one_hot_dictionary(df: DataFrame, cols: list[str] = schemas.NOMINAL_INPUTS) -> DataFrame:
    """(block, level, position, column, rows) of the fitted level dictionary."""
    long = df.select(*[level_text(c).alias(c) for c in cols]).unpivot([], cols, "block", "level")
    counted = long.groupBy("block", "level").agg(F.count(F.lit(1)).alias("rows"))
    block_order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("block"))
    w = Window.partitionBy("block").orderBy(F.col("level").asc_nulls_last())
    return counted.select(
        "block",
        level_name(F.col("level")).alias("level"),
        F.row_number().over(w).cast("int").alias("position"),
        F.concat("block", F.lit(SEP), level_name(F.col("level"))).alias("column"),
        "rows",
        block_order.alias("_b"),
    ).orderBy("_b", "position").drop("_b")


# -------------------------------------------------------------- the fitted model


class _FeatureParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric inputs in model order",
                        TypeConverters.toListString)
    nominalCols = Param(Params._dummy(), "nominalCols", "nominal inputs in block order",
                        TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    outputLabelCol = Param(Params._dummy(), "outputLabelCol", "label name in the output",
                           TypeConverters.toString)
    components = Param(Params._dummy(), "components", "number of components kept",
                       TypeConverters.toInt)


class FeatureBuilder(Estimator, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits imputation, scaling, principal components and one-hot levels."""

    @keyword_only
    def __init__(self, *, numericCols=None, nominalCols=None, labelCol=schemas.LABEL,
                 outputLabelCol=schemas.TARGET, components=5):
        super().__init__()
        self._setDefault(numericCols=schemas.NUMERIC_INPUTS, nominalCols=schemas.NOMINAL_INPUTS,
                         labelCol=schemas.LABEL, outputLabelCol=schemas.TARGET, components=5)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, df: DataFrame) -> "FeatureModel":
        num = self.getOrDefault("numericCols")
        nom = self.getOrDefault("nominalCols")
        fit = moments_fit(df, num)
        values, vectors = principal_axes(covariance_fit(df, num, fit))
        total = float(values.sum()) or 1.0
        levels = level_counts(df, nom)
        model = FeatureModel(
            numericCols=num, nominalCols=nom,
            labelCol=self.getOrDefault("labelCol"),
            outputLabelCol=self.getOrDefault("outputLabelCol"),
            components=self.getOrDefault("components"),
            means=[fit[c]["mean"] for c in num],
            scales=[fit[c]["scale"] for c in num],
            loadings=vectors.tolist(),
            explainedRatio=(values / total).tolist(),
            levels=[[lv for lv, _ in levels[c]] for c in nom],
            levelRows=[[n for _, n in levels[c]] for c in nom])
        return model


class FeatureModel(Model, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies a fitted :class:`FeatureBuilder` as one projection."""

    means = Param(Params._dummy(), "means", "fitted means", TypeConverters.identity)
    scales = Param(Params._dummy(), "scales", "fitted deviations (zero as 1)",
                   TypeConverters.identity)
    loadings = Param(Params._dummy(), "loadings", "component loadings, one row per input",
                     TypeConverters.identity)
    explainedRatio = Param(Params._dummy(), "explainedRatio", "explained-variance ratios",
                           TypeConverters.identity)
    levels = Param(Params._dummy(), "levels", "levels per nominal column (null = nan)",
                   TypeConverters.identity)
    levelRows = Param(Params._dummy(), "levelRows", "fit rows per level",
                      TypeConverters.identity)

    @keyword_only
    def __init__(self, *, numericCols=None, nominalCols=None, labelCol=None, outputLabelCol=None,
                 components=None, means=None, scales=None, loadings=None, explainedRatio=None,
                 levels=None, levelRows=None):
        super().__init__()
        self._setDefault(numericCols=schemas.NUMERIC_INPUTS, nominalCols=schemas.NOMINAL_INPUTS,
                         labelCol=schemas.LABEL, outputLabelCol=schemas.TARGET, components=5)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    # names -------------------------------------------------------------------
    def component_names(self) -> list[str]:
        return [f"pc{k + 1}" for k in range(self.getOrDefault("components"))]

    def dummy_names(self) -> list[str]:
        return [dummy_name(c, lv) for c, lvs in zip(self.getOrDefault("nominalCols"),
                                                    self.getOrDefault("levels")) for lv in lvs]

    def feature_names(self) -> list[str]:
        return self.component_names() + self.dummy_names()

    # columns -----------------------------------------------------------------
    def component_columns(self) -> list:
        num = self.getOrDefault("numericCols")
        means, scales = self.getOrDefault("means"), self.getOrDefault("scales")
        z = [zscore(c, m, s) for c, m, s in zip(num, means, scales)]
        v = self.getOrDefault("loadings")
        out = []
        for k, name in enumerate(self.component_names()):
            expr = None
            for j in range(len(num)):
                term = z[j] * F.lit(float(v[j][k]))
                expr = term if expr is None else expr + term
            out.append(expr.alias(name))
        return out

    def dummy_columns(self) -> list:
        return [dummy(c, lv).alias(dummy_name(c, lv))
                for c, lvs in zip(self.getOrDefault("nominalCols"), self.getOrDefault("levels"))
                for lv in lvs]

    def _transform(self, df: DataFrame) -> DataFrame:
        keep = [F.col(c) for c in ("split", "fold", "row_id") if c in df.columns]
        cols = keep + self.component_columns() + self.dummy_columns()
        label = self.getOrDefault("labelCol")
        if label in df.columns:
            cols.append(F.col(label).cast("double").alias(self.getOrDefault("outputLabelCol")))
        return df.select(*cols)

    def spectrum(self, spark) -> DataFrame:
        return spectrum_frame(spark, self.getOrDefault("explainedRatio"))
