"""Model jobs over the labelled feature table.

* ``linear_regression_job``: MLlib least squares (normal equations, one pass)
  on the features left after dropping each block's baseline dummy; stored as
  a ``PipelineModel`` with a manifest.
* ``random_forest_job``: regression forest with the study's settings.
* ``regularization_job``: base, ridge, lasso and elastic net cross-validated
  over 50 penalties from per-fold moments (one pass over the train rows),
  compared on test, the winner stored as linear weights.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast import schemas
from shelfcast.functions.metrics import metric_aggs
from shelfcast.functions.names import quoted
from shelfcast.operators import blocks as B
from shelfcast.operators import evaluation as E
from shelfcast.operators import linear as L
from shelfcast.operators import regularization as R
from shelfcast.operators.forest import ForestModel, fit_forest
from shelfcast.operators.scoring import LinearScorer, stored_models
from shelfcast.plans.workspace import recall, remember, run_dir, write_table
from shelfcast.sources import read_table

TARGET = schemas.TARGET

#: The study's forest: 100 trees, depth at most 20, at least 3 rows per leaf,
#: a square-root share of features per split, seed 42.
FOREST_SETTINGS = dict(numTrees=100, maxDepth=20, minInstancesPerNode=3,
                       featureSubsetStrategy="sqrt", seed=42)
#: Nodes of fewer rows aren't split.
FOREST_SPLIT_ROWS = 20


def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feature_rows")


def train_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "train")


def test_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "test")


def kept(df: DataFrame) -> list[str]:
    """The 16 model features: all features minus each block's baseline."""
    return B.model_features(df)


def _terms_frame(spark, fit: R.Fit, extra: dict | None = None) -> DataFrame:
    extra = extra or {}
    cols = "term string, coef double" + "".join(f", {k} double" for k in extra)
    rows = [(t, c, *extra.values()) for t, c in fit.terms()]
    return spark.createDataFrame(rows, cols)


def _long_predictions(df: DataFrame, fits: list[R.Fit]) -> DataFrame:
    structs = [F.struct(F.lit(f.model).alias("model"),
                        _expr(f).alias("prediction")) for f in fits]
    return df.select(F.col(TARGET).alias("label"), F.inline(F.array(*structs)))


def _expr(fit: R.Fit):
    from shelfcast.operators.scoring import linear_expr
    return linear_expr(fit.intercept, list(zip(fit.features, map(float, fit.weights))))


def _metrics(long: DataFrame, keys: list[str], names=("r2", "rmse", "mae")) -> DataFrame:
    aggs = metric_aggs()
    return long.groupBy(*keys).agg(*[aggs[n].alias(n) for n in names])


# ------------------------------------------------------------ linear (MLlib)


def _input_names(features: list[str]) -> list[str]:
    """Feature names as the assembler reads them: quoted where they hold a dot."""
    return [quoted(name) if "." in name else name for name in features]


def fit_linear(train: DataFrame, features: list[str]) -> PipelineModel:
    assembler = VectorAssembler(inputCols=_input_names(features), outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol=TARGET, predictionCol="yhat",
                          solver="normal", regParam=0.0, elasticNetParam=0.0,
                          standardization=False, fitIntercept=True)
    return Pipeline(stages=[assembler, lr]).fit(train)


def linear_terms(spark, model: PipelineModel, features: list[str]) -> DataFrame:
    lr = model.stages[-1]
    rows = [("Intercept", float(lr.intercept))] + [
        (f, float(c)) for f, c in zip(features, lr.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coef double")


def run_linear_job(spark: SparkSession, root: str, out: str, fr: DataFrame | None = None) -> dict:
    """Fit, report, store and evaluate the least-squares model under ``out``."""
    fr = fr if fr is not None else feature_rows(spark, root)
    feats = kept(fr)
    model = fit_linear(train_rows(fr), feats)
    model.write().overwrite().save(f"{out}/linear_model")
    comps = [c for c in B.feature_columns(fr) if c.startswith("pc")]
    dummies = [c for c in B.feature_columns(fr) if B.SEP in c]
    manifest = spark.createDataFrame(
        [("lineal", TARGET, comps, dummies, feats, dt.datetime.now(dt.timezone.utc))],
        "model string, label string, components array<string>, dummies array<string>, "
        "expected_columns array<string>, saved_at timestamp")
    manifest.coalesce(1).write.mode("overwrite").json(f"{out}/linear_model_manifest")
    scored = model.transform(fr).select("split", F.col(TARGET).alias("label"),
                                        F.col("yhat").alias("prediction"))
    write_table(_metrics(scored, ["split"]), f"{out}/linear_metrics")
    return {"model": model, "features": feats, "path": f"{out}/linear_model",
            "manifest_path": f"{out}/linear_model_manifest",
            "terms": linear_terms(spark, model, feats)}


def linear_regression_job(spark: SparkSession, root: str) -> DataFrame:
    """(term, coef) of least squares with intercept on the 16 kept features."""
    return run_linear_job(spark, root, run_dir(spark, root, "linear_regression_job"))["terms"]


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Store the linear model, load it back and score the test rows."""
    fitted = run_linear_job(spark, root, run_dir(spark, root, "model_roundtrip"))
    loaded = PipelineModel.load(fitted["path"])
    return loaded.transform(test_rows(feature_rows(spark, root))).select("row_id", "yhat")


def model_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The stored linear model's feature contract, read back from storage."""
    fitted = run_linear_job(spark, root, run_dir(spark, root, "model_manifest"))
    schema = ("model string, label string, components array<string>, dummies array<string>, "
              "expected_columns array<string>, saved_at timestamp")
    return spark.read.schema(schema).json(fitted["manifest_path"])


def cv_fold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per fold, least squares on the other folds scored on this one."""
    fr = feature_rows(spark, root)
    feats = kept(fr)
    train = train_rows(fr)
    folds = L.moments_by_group(train, feats, TARGET, "fold")
    whole = L.total(folds)
    pred = None
    for k in sorted(k for k in folds if k is not None):
        b0, w = L.fit_ols(whole - folds[k])
        fit = R.Fit(f"fold{k}", b0, w, feats)
        pred = (F.when(F.col("fold") == k, _expr(fit)) if pred is None
                else pred.when(F.col("fold") == k, _expr(fit)))
    long = train.where(F.col("fold").isNotNull()).select(
        F.col("fold"), F.col(TARGET).alias("label"), pred.alias("prediction"))
    return _metrics(long, ["fold"], ("rows", "r2", "rmse", "mae"))


# ------------------------------------------------------------------ forest


#: Train rows per partition; fixed, so a forest doesn't depend on the machines.
FOREST_PARTITION_ROWS = 25_000


def run_forest_job(spark: SparkSession, root: str, out: str, settings: dict | None = None,
                   fr: DataFrame | None = None) -> dict:
    fr = fr if fr is not None else feature_rows(spark, root)
    feats = kept(fr)
    train = train_rows(fr)
    # Fixed partitioning and row order make the forest repeatable.
    order = ["row_id"] if "row_id" in train.columns else [*map(quoted, feats), TARGET]
    train = train.repartition(1 + train.count() // FOREST_PARTITION_ROWS, *order) \
        .sortWithinPartitions(*order)
    model = fit_forest(train, feats, TARGET, settings or FOREST_SETTINGS, FOREST_SPLIT_ROWS, f"{out}/forest")
    spark.createDataFrame([("random_forest", feats)], "model string, expected_columns array<string>") \
        .coalesce(1).write.mode("overwrite").json(f"{out}/forest_model_manifest")
    scored = model.transform(fr.select("split", *map(quoted, feats), TARGET)).select(
        "split", F.col(TARGET).alias("label"), "prediction")
    write_table(_metrics(scored, ["split"]), f"{out}/forest_metrics")
    rows = sorted(zip(feats, map(float, model.importances(spark))), key=lambda fi: (-fi[1], fi[0]))
    importance = spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(rows)],
                                       "feature string, importance double, rank int")
    return {"model": model, "features": feats, "path": model.path, "importance": importance}


def random_forest_job(spark: SparkSession, root: str) -> DataFrame:
    """(feature, importance, rank) of the stored forest."""
    out = run_dir(spark, root, "random_forest_job")
    importance = run_forest_job(spark, root, out)["importance"]
    remember(spark, root, "random_forest_job", out)
    return importance


def score_forest_job(spark: SparkSession, root: str) -> DataFrame:
    """Score test rows with the stored forest after checking its columns."""
    out = run_dir(spark, root, "score_forest_job")
    stored = recall(spark, root, "random_forest_job", random_forest_job)
    model = ForestModel.load(spark, f"{stored}/forest/pruned")
    test = test_rows(feature_rows(spark, root))
    absent = [c for c in model.features if c not in test.columns]
    if absent:
        raise ValueError(f"cannot score: expected columns absent: {absent}")
    expected = ["row_id", *map(quoted, model.features)]
    written = write_table(model.transform(test.select(*expected)).select(*expected, "prediction"), f"{out}/scored")
    return written.select("row_id", "prediction")


# ---------------------------------------------------------- regularization


def run_regularization(spark: SparkSession, fr: DataFrame, out: str | None = None) -> dict:
    """All four fits, their test metrics and the tables of the study."""
    feats = B.feature_columns(fr)
    folds = R.fold_moments(train_rows(fr), feats, TARGET)
    fits = [R.baseline(folds, feats), R.ridge_cv(folds, feats), R.lasso_cv(folds, feats),
            R.elastic_net_cv(folds, feats)]
    metrics = {r["model"]: r.asDict() for r in _metrics(
        _long_predictions(test_rows(fr), fits), ["model"]).collect()}
    table = spark.createDataFrame(
        [(f.model, f.alpha, f.l1_ratio,
          *[None if metrics.get(f.model, {}).get(k) is None else round(metrics[f.model][k], 4)
            for k in ("r2", "rmse", "mae")]) for f in fits],
        "model string, alpha double, l1_ratio double, r2 double, rmse double, mae double")
    coef = coefficient_frame(spark, fits)
    result = {"fits": {f.model: f for f in fits}, "table": table, "coefficients": coef,
              "features": feats}
    if out:
        comparison = table.select("model", "r2", "rmse", "mae")
        best = E.best_regularized(comparison).first()
        winner = result["fits"][best.model] if best else fits[1]
        m = metrics.get(winner.model, {})
        scorer = LinearScorer(modelName=winner.model, features=feats,
                              coefficients=[float(x) for x in winner.weights],
                              intercept=float(winner.intercept),
                              details={"alpha": winner.alpha, "l1_ratio": winner.l1_ratio,
                                       "r2": m.get("r2"), "rmse": m.get("rmse"),
                                       "mae": m.get("mae"),
                                       "saved_at": dt.datetime.now(dt.timezone.utc).isoformat()})
        scorer.write().overwrite().save(f"{out}/winner")
        write_table(table, f"{out}/metrics")
        write_table(coef, f"{out}/coefficients")
        write_table(coef.where(F.col("term").startswith("pc"))
                    .select("term", "base", "elastic_net"), f"{out}/pc_betas")
        write_table(E.r2_gain_vs_base(comparison), f"{out}/r2_gain")
        result.update(winner=winner, winner_path=f"{out}/winner")
    return result


def coefficient_frame(spark, fits: list[R.Fit]) -> DataFrame:
    by = {f.model: dict(f.terms()) for f in fits}
    terms = [t for t, _ in fits[0].terms()]
    rows = [(t, i, *[by[m].get(t) for m in ("base", "ridge", "lasso", "elastic_net")])
            for i, t in enumerate(terms)]
    return spark.createDataFrame(rows, "term string, position int, base double, ridge double, "
                                       "lasso double, elastic_net double")


def _folds(spark, root):
    fr = feature_rows(spark, root)
    feats = B.feature_columns(fr)
    return R.fold_moments(train_rows(fr), feats, TARGET), feats


def baseline_ols(spark: SparkSession, root: str) -> DataFrame:
    folds, feats = _folds(spark, root)
    return _terms_frame(spark, R.baseline(folds, feats))


def ridge_cv(spark: SparkSession, root: str) -> DataFrame:
    folds, feats = _folds(spark, root)
    fit = R.ridge_cv(folds, feats)
    return _terms_frame(spark, fit, {"alpha": fit.alpha})


def lasso_cv(spark: SparkSession, root: str) -> DataFrame:
    folds, feats = _folds(spark, root)
    fit = R.lasso_cv(folds, feats)
    return _terms_frame(spark, fit, {"alpha": fit.alpha})


def elastic_net_cv(spark: SparkSession, root: str) -> DataFrame:
    folds, feats = _folds(spark, root)
    fit = R.elastic_net_cv(folds, feats)
    return _terms_frame(spark, fit, {"alpha": fit.alpha, "l1_ratio": fit.l1_ratio})


def coefficient_comparison(spark: SparkSession, root: str) -> DataFrame:
    return run_regularization(spark, feature_rows(spark, root))["coefficients"]


def pc_beta_shrinkage(spark: SparkSession, root: str) -> DataFrame:
    coef = run_regularization(spark, feature_rows(spark, root))["coefficients"]
    return coef.where(F.col("term").startswith("pc")).select("term", "base", "elastic_net")


def regularization_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit, compare on test and store the winner; returns the metrics table."""
    out = run_dir(spark, root, "regularization_job")
    table = run_regularization(spark, feature_rows(spark, root), out)["table"]
    remember(spark, root, "regularization_job", out)
    return table


def regularized_fit_at_stored_alpha(spark: SparkSession, root: str) -> DataFrame:
    """Refit each stored penalised model at its stored penalty on the train rows.

    Models sharing a feature set share one moments pass.
    """
    fr = feature_rows(spark, root)
    train = train_rows(fr)
    have = set(fr.columns)
    models = {n: m for n, m in stored_models(read_table(spark, root, "model_weights")).items()
              if m["kind"] in ("ridge", "lasso", "elastic_net")
              and all(f in have for f, _ in m["weights"])}
    by_features: dict[tuple, list[str]] = {}
    for n, m in models.items():
        by_features.setdefault(tuple(f for f, _ in m["weights"]), []).append(n)
    rows = []
    for feats, names in by_features.items():
        mom = L.moments_by_group(train, list(feats), TARGET)[None]
        for n in names:
            m = models[n]
            fit = R.refit(mom, m["kind"], m["alpha"], m["l1_ratio"], list(feats), n)
            rows += [(n, t, c) for t, c in fit.terms()]
    return spark.createDataFrame(rows, "model string, term string, coef double")


def score_best_regularized_job(spark: SparkSession, root: str) -> DataFrame:
    """Score test rows with the stored regularized winner."""
    out = run_dir(spark, root, "score_best_regularized_job")
    fr = feature_rows(spark, root)
    stored = recall(spark, root, "regularization_job", regularization_job)
    scorer = LinearScorer.load(f"{stored}/winner")
    test = test_rows(fr)
    absent = scorer.missing(test)
    if absent:
        raise ValueError(f"cannot score: expected columns absent: {absent}")
    scored = write_table(scorer.transform(test).withColumn(
        "model", F.lit(scorer.getOrDefault("modelName"))), f"{out}/scored")
    write_table(scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"), F.min("yhat").alias("yhat_min"),
        F.max("yhat").alias("yhat_max"), F.avg("yhat").alias("yhat_mean")), f"{out}/summary")
    return scored.select("row_id", "model", "yhat")
