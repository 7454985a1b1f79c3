"""Model evaluation over a long table of (model, split, label, prediction).

Every report is one grouped aggregate with map-side combining, so the shuffle
carries one partial row per model and task. Repeated identical prediction
rows count once: rows equal in (model, row_id) are copies, so they are
de-duplicated on that key (a shuffle keyed by row, evenly spread) after the
split and null-prediction filters have been pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.metrics import metric_aggs, verdict

LINEAR, FOREST = "lineal", "random_forest"
REGULARIZED = ["ridge", "lasso", "elastic_net"]
REGULARIZED_ALL = ["base", *REGULARIZED]
RESIDUAL_BINS = 50
GRID_BINS = 20


def usable_rows(predictions: DataFrame, split: str | None = "test",
                models: list[str] | None = None) -> DataFrame:
    """Prediction rows of a split and of some models, without null predictions."""
    df = predictions.where(F.col("prediction").isNotNull())
    if split is not None:
        df = df.where(F.col("split") == split)
    if models is not None:
        df = df.where(F.col("model").isin(models))
    return df


def scored_rows(predictions: DataFrame, split: str | None = "test",
                models: list[str] | None = None) -> DataFrame:
    """The usable rows, copies once."""
    return usable_rows(predictions, split, models).dropDuplicates(["model", "row_id"])


def _metrics(df: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    aggs = metric_aggs()
    return df.groupBy(*keys).agg(*[aggs[n].alias(n) for n in names])


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """rows, R², RMSE, NRMSE, MAE and MAPE of every model on test rows."""
    return _metrics(scored_rows(predictions), ["model"],
                    ["rows", "r2", "rmse", "nrmse", "mae", "mape"])


def train_test_metrics(predictions: DataFrame, models=(LINEAR, FOREST)) -> DataFrame:
    """rows, R², RMSE and MAE per model and split, for models scored on both."""
    rows = scored_rows(predictions, split=None, models=list(models))
    return _metrics(rows, ["model", "split"], ["rows", "r2", "rmse", "mae"])


def target_prediction_summary(predictions: DataFrame) -> DataFrame:
    """Label min, max, mean and prediction min, max per model on test rows."""
    return scored_rows(predictions).groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"), F.min("label").alias("label_min"),
        F.max("label").alias("label_max"), F.avg("label").alias("label_mean"),
        F.min("prediction").alias("pred_min"), F.max("prediction").alias("pred_max"))


def residual_histogram(predictions: DataFrame, bins: int = RESIDUAL_BINS) -> DataFrame:
    """Test residuals (label - prediction) per model in equal-width bins."""
    residual = (F.col("label") - F.col("prediction")).alias("r")
    # Copies don't change a range, so ranges need no de-duplication.
    ranges = (usable_rows(predictions).select("model", residual).where("r is not null")
              .groupBy("model").agg(F.min("r").alias("low"), F.max("r").alias("high")))
    widen = F.when(F.col("low") == F.col("high"), 0.5).otherwise(0.0)
    ranges = (ranges.select("model", (F.col("low") - widen).alias("low"), (F.col("high") + widen).alias("high"))
              .withColumn("width", (F.col("high") - F.col("low")) / bins))
    place = F.floor((F.col("r") - F.col("low")) / F.col("width")).cast("int") + 1
    counts = (scored_rows(predictions).select("model", residual).where("r is not null").join(ranges, "model")
              .groupBy("model", F.least(place, F.lit(bins)).alias("bin")).agg(F.count("*").alias("rows")))
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return grid.join(counts, ["model", "bin"], "left").select(
        "model", "bin", (F.col("low") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        (F.col("low") + F.col("bin") * F.col("width")).alias("upper"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def actual_vs_predicted(predictions: DataFrame, bins: int = GRID_BINS) -> DataFrame:
    """Label-by-prediction cell counts per model on a bins x bins grid."""
    rows = scored_rows(predictions).select("model", "label", "prediction")
    ranges = rows.groupBy("model").agg(
        F.least(F.min("label"), F.min("prediction")).alias("lo0"),
        F.greatest(F.max("label"), F.max("prediction")).alias("hi0"),
        F.min("label").alias("label_min"), F.max("label").alias("label_max"))
    ranges = ranges.select(
        "model", "label_min", "label_max",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    # One range row per model: the broadcast side is bounded by the model count.
    joined = rows.join(F.broadcast(ranges), "model")
    w = (F.col("hi") - F.col("lo")) / bins

    def cell(v):
        return F.least(F.floor((F.col(v) - F.col("lo")) / w).cast("int") + 1, F.lit(bins))

    return (joined.groupBy("model", cell("label").alias("label_bin"),
                           cell("prediction").alias("pred_bin"))
            .agg(F.count(F.lit(1)).alias("rows"), F.first("label_min").alias("label_min"),
                 F.first("label_max").alias("label_max")))


def quality_verdict(predictions: DataFrame) -> DataFrame:
    """Unrounded R² and NRMSE per model on test rows, and the traffic-light verdict."""
    m = _metrics(scored_rows(predictions), ["model"], ["r2", "nrmse"])
    return m.withColumn("verdict", verdict(F.col("r2"), F.col("nrmse")))


def model_winner(predictions: DataFrame, first=LINEAR, second=FOREST) -> DataFrame:
    """Better of two models by R² (higher), RMSE and MAE (lower); ties to ``first``."""
    m = _metrics(scored_rows(predictions, models=[first, second]), ["model"], ["r2", "rmse", "mae"])
    prio = F.when(F.col("model") == first, F.lit(0)).otherwise(F.lit(1))
    structs = []
    for metric, sign in (("r2", -1.0), ("rmse", 1.0), ("mae", 1.0)):
        best = F.min_by(F.struct(F.col("model"), F.col(metric)),
                        F.struct((F.col(metric) * sign).alias("k"), prio.alias("p")))
        structs.append(F.struct(F.lit(metric).alias("metric"),
                                best["model"].alias("best_model"),
                                best[metric].alias("value")))
    return m.agg(F.array(*structs).alias("_r")).select(F.inline("_r"))


def regularization_comparison(predictions: DataFrame, models=tuple(REGULARIZED_ALL)) -> DataFrame:
    """Test R², RMSE and MAE of base and the regularized models, 4 decimals."""
    m = _metrics(scored_rows(predictions, models=list(models)), ["model"], ["r2", "rmse", "mae"])
    return m.select("model", *[F.round(c, 4).alias(c) for c in ("r2", "rmse", "mae")])


def best_regularized(comparison: DataFrame, order=tuple(REGULARIZED)) -> DataFrame:
    """The regularized model with the highest rounded R², ties in ``order``."""
    prio = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("model"))
    best = comparison.where(F.col("model").isin(list(order))).agg(
        F.min_by(F.struct("model", "r2"), F.struct((-F.col("r2")).alias("k"), prio.alias("p")))
        .alias("b"))
    return best.where(F.col("b").isNotNull()).select("b.model", "b.r2")


def r2_gain_vs_base(comparison: DataFrame, order=tuple(REGULARIZED)) -> DataFrame:
    """(rounded R² - base's rounded R²) x 100 per regularized model."""
    # One row per model (four at most), so one window over all rows is bounded.
    base = F.max(F.when(F.col("model") == "base", F.col("r2"))).over(Window.partitionBy())
    return (comparison.withColumn("_base", base)
            .where(F.col("model").isin(list(order)))
            .select("model", ((F.col("r2") - F.col("_base")) * 100.0).alias("gain_points")))


def metrics_by_segment(predictions: DataFrame, features: DataFrame,
                       sep: str = "___") -> DataFrame:
    """Test error per model, nominal block and level (``none`` for an all-zero block)."""
    blocks: dict[str, list[str]] = {}
    for c in features.columns:
        if sep in c:
            blocks.setdefault(c.split(sep, 1)[0], []).append(c)
    level_cols = []
    for block, cols in blocks.items():
        level = F.coalesce(*[F.when(F.col(c) == 1.0, F.lit(c.split(sep, 1)[1])) for c in cols],
                           F.lit("none"))
        level_cols.append(F.struct(F.lit(block).alias("block"), level.alias("level")))
    seg = features.where("split = 'test'").select("row_id", F.array(*level_cols).alias("segments"))
    rows = scored_rows(predictions).join(seg, "row_id")
    long = rows.select("model", "label", "prediction", F.inline("segments"))
    return _metrics(long, ["model", "block", "level"], ["rows", "r2", "rmse", "mae"])


def model_evaluation(predictions: DataFrame, models=(LINEAR, FOREST)) -> DataFrame:
    """Five metrics per model on test rows, the verdict and the winner by R²."""
    m = _metrics(scored_rows(predictions, models=list(models)), ["model"],
                 ["r2", "rmse", "nrmse", "mae", "mape"])
    first = models[0]
    prio = F.when(F.col("model") == first, F.lit(0)).otherwise(F.lit(1))
    key = F.struct((-F.col("r2")).alias("k"), prio.alias("p"))
    # One row per model (two), so one window over all rows is bounded.
    best = F.min(key).over(Window.partitionBy())
    return (m.withColumn("verdict", verdict(F.col("r2"), F.col("nrmse")))
            .withColumn("is_winner", F.coalesce(key == best, F.lit(False))))


# ----------------------------------------------------------- DuckDB checks (SQL)


def _sql_rows(split: str | None = "test", models=None) -> str:
    where = ["prediction IS NOT NULL"]
    if split:
        where.append(f"split = '{split}'")
    if models:
        where.append("model IN (" + ", ".join(f"'{m}'" for m in models) + ")")
    return ("WITH s AS (SELECT DISTINCT model, row_id, split, label, prediction "
            "FROM model_predictions WHERE " + " AND ".join(where) + ")\n")


_E = "(label - prediction)"
SQL_METRICS = {
    "rows": "count(*)::BIGINT",
    "r2": (f"CASE WHEN var_pop(label) * count(*) = 0 THEN CASE WHEN sum({_E} * {_E}) = 0 "
           f"THEN 1.0 ELSE 0.0 END ELSE 1 - sum({_E} * {_E}) / (var_pop(label) * count(*)) END"),
    "rmse": f"sqrt(avg({_E} * {_E}))",
    "nrmse": f"CASE WHEN max(label) - min(label) <> 0 THEN sqrt(avg({_E} * {_E})) / (max(label) - min(label)) END",
    "mae": f"avg(abs({_E}))",
    "mape": f"100 * avg(abs({_E} / CASE WHEN label = 0 THEN 1 ELSE label END))",
}


def _sql_select(names) -> str:
    return ", ".join(f"{SQL_METRICS[n]} AS {n}" for n in names)


#: Test metrics of every model.
REGRESSION_METRICS_SQL = _sql_rows() + (
    "SELECT model, " + _sql_select(["rows", "r2", "rmse", "nrmse", "mae", "mape"])
    + " FROM s GROUP BY model")

#: Train and test metrics of the two models scored on both splits.
TRAIN_TEST_METRICS_SQL = _sql_rows(None, [LINEAR, FOREST]) + (
    "SELECT model, split, " + _sql_select(["rows", "r2", "rmse", "mae"])
    + " FROM s GROUP BY model, split")

#: Test label and prediction summary per model.
TARGET_PREDICTION_SUMMARY_SQL = _sql_rows() + """
SELECT model, count(*)::BIGINT AS rows, min(label) AS label_min, max(label) AS label_max,
       avg(label) AS label_mean, min(prediction) AS pred_min, max(prediction) AS pred_max
FROM s GROUP BY model"""

#: Residual histogram per model (50 bins).
RESIDUAL_HISTOGRAM_SQL = _sql_rows() + """, r AS (SELECT model, label - prediction AS v FROM s),
g0 AS (SELECT model, min(v) AS a, max(v) AS b FROM r GROUP BY model),
g AS (SELECT model, CASE WHEN a = b THEN a - 0.5 ELSE a END AS lo,
             CASE WHEN a = b THEN b + 0.5 ELSE b END AS hi FROM g0),
c AS (SELECT r.model, least(floor((v - lo) / ((hi - lo) / 50))::INTEGER + 1, 50) AS bin, count(*) AS rows
      FROM r JOIN g USING (model) GROUP BY ALL)
SELECT g.model, t.b::INTEGER AS bin, lo + (t.b - 1) * ((hi - lo) / 50) AS lower,
       lo + t.b * ((hi - lo) / 50) AS upper, coalesce(c.rows, 0)::BIGINT AS rows
FROM g CROSS JOIN range(1, 51) t(b) LEFT JOIN c ON c.model = g.model AND c.bin = t.b"""

#: Label-by-prediction grid counts per model (20 x 20).
ACTUAL_VS_PREDICTED_SQL = _sql_rows() + """, g0 AS (
  SELECT model, least(min(label), min(prediction)) AS a, greatest(max(label), max(prediction)) AS b,
         min(label) AS label_min, max(label) AS label_max FROM s GROUP BY model),
g AS (SELECT *, CASE WHEN a = b THEN a - 0.5 ELSE a END AS lo,
             CASE WHEN a = b THEN b + 0.5 ELSE b END AS hi FROM g0)
SELECT s.model, least(floor((label - lo) / ((hi - lo) / 20))::INTEGER + 1, 20) AS label_bin,
       least(floor((prediction - lo) / ((hi - lo) / 20))::INTEGER + 1, 20) AS pred_bin,
       count(*)::BIGINT AS rows, any_value(label_min) AS label_min, any_value(label_max) AS label_max
FROM s JOIN g USING (model) GROUP BY ALL"""

_VERDICT_SQL = ("CASE WHEN r2 >= 0.70 AND nrmse <= 0.50 THEN 'VERDE' "
                "WHEN (r2 >= 0.40 AND r2 < 0.70) OR (nrmse > 0.50 AND nrmse <= 0.80) "
                "THEN 'AMARILLO' ELSE 'ROJO' END")

#: Verdict per model.
QUALITY_VERDICT_SQL = _sql_rows() + (
    "SELECT model, r2, nrmse, " + _VERDICT_SQL + " AS verdict FROM (SELECT model, "
    + _sql_select(["r2", "nrmse"]) + " FROM s GROUP BY model)")

#: Winner of the linear and forest models per metric.
MODEL_WINNER_SQL = _sql_rows("test", [LINEAR, FOREST]) + """, m AS (
  SELECT model, """ + _sql_select(["r2", "rmse", "mae"]) + """ FROM s GROUP BY model)
SELECT 'r2' AS metric, arg_min(model, (-r2, model <> 'lineal')) AS best_model,
       arg_min(r2, (-r2, model <> 'lineal')) AS value FROM m
UNION ALL SELECT 'rmse', arg_min(model, (rmse, model <> 'lineal')), arg_min(rmse, (rmse, model <> 'lineal')) FROM m
UNION ALL SELECT 'mae', arg_min(model, (mae, model <> 'lineal')), arg_min(mae, (mae, model <> 'lineal')) FROM m"""

_COMPARISON_CTE = _sql_rows("test", REGULARIZED_ALL) + (
    ", c AS (SELECT model, round(r2, 4) AS r2, round(rmse, 4) AS rmse, round(mae, 4) AS mae FROM "
    "(SELECT model, " + _sql_select(["r2", "rmse", "mae"]) + " FROM s GROUP BY model))\n")

#: Rounded test metrics of base, ridge, lasso and elastic net.
REGULARIZATION_COMPARISON_SQL = _COMPARISON_CTE + "SELECT * FROM c"

#: Best regularized model by rounded R², ties ridge, lasso, elastic net.
BEST_REGULARIZED_SQL = _COMPARISON_CTE + """
SELECT model, r2 FROM c WHERE model IN ('ridge', 'lasso', 'elastic_net')
ORDER BY r2 DESC, CASE model WHEN 'ridge' THEN 1 WHEN 'lasso' THEN 2 ELSE 3 END LIMIT 1"""

#: R² gain over base in points.
R2_GAIN_VS_BASE_SQL = _COMPARISON_CTE + """
SELECT model, (r2 - (SELECT r2 FROM c WHERE model = 'base')) * 100 AS gain_points
FROM c WHERE model IN ('ridge', 'lasso', 'elastic_net')"""

#: Linear and forest evaluation with verdict and winner.
MODEL_EVALUATION_JOB_SQL = _sql_rows("test", [LINEAR, FOREST]) + """, m AS (
  SELECT model, """ + _sql_select(["r2", "rmse", "nrmse", "mae", "mape"]) + """ FROM s GROUP BY model)
SELECT model, r2, rmse, nrmse, mae, mape, """ + _VERDICT_SQL + """ AS verdict,
       model = (SELECT arg_min(model, (-r2, model <> 'lineal')) FROM m) AS is_winner
FROM m"""


def metrics_by_segment_sql(blocks: dict[str, list[str]]) -> str:
    """Error per model, block and level; ``blocks`` maps block to dummy columns."""
    parts = []
    for block, cols in blocks.items():
        level = "coalesce(" + ", ".join(
            f"CASE WHEN f.{c} = 1.0 THEN '{c.split('___', 1)[1]}' END" for c in cols) + ", 'none')"
        parts.append(f"SELECT s.model, s.label, s.prediction, '{block}' AS block, {level} AS level "
                     f"FROM s JOIN feature_rows f USING (row_id)")
    return (_sql_rows() + ", x AS (" + " UNION ALL ".join(parts) + ")\n"
            "SELECT model, block, level, " + _sql_select(["rows", "r2", "rmse", "mae"])
            + " FROM x GROUP BY model, block, level")


#: Segment metrics over the standard feature table's four nominal blocks.
METRICS_BY_SEGMENT_SQL = metrics_by_segment_sql({
    "category": ["category___clothing", "category___electronics", "category___furniture",
                 "category___groceries", "category___toys"],
    "region": ["region___east", "region___north", "region___south", "region___west"],
    "holiday_promotion": ["holiday_promotion___0", "holiday_promotion___1"],
    "seasonality": ["seasonality___autumn", "seasonality___spring", "seasonality___summer",
                    "seasonality___winter"],
})
