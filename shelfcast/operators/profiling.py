"""Profiling and data-quality reports over the raw and clean tables.

Every report is a small long-format DataFrame keyed by column. Statistics of
many columns are taken in one aggregate (one scan) and then turned into rows
with ``inline``; where a second pass needs fitted numbers (IQR fences, bin
widths), those few numbers are fitted first and folded in as literals, the
same way an MLlib estimator fits and then transforms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast import schemas
from shelfcast.functions.formatting import double_text
from shelfcast.functions.names import quoted
from shelfcast.functions.numbers import number
from shelfcast.operators.quantiles import exact_quantiles

#: Bins of the numeric histograms.
HISTOGRAM_BINS = 30
#: Size of the distinct-count sketches, as a power of two: exact below about that many
#: values, within 2% above.
SKETCH_POWER = 14
#: Accuracy of the approximate percentiles (rank error about 1/accuracy).
APPROX_ACCURACY = 10000


def _is_missing(df: DataFrame, name: str):
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _rows(df: DataFrame, structs: list) -> DataFrame:
    """One aggregate row of per-column structs, turned into one row per column."""
    return df.agg(F.array(*structs).alias("_r")).select(F.inline("_r"))


def _collect_rows(df: DataFrame, structs: list) -> list:
    return [r.asDict() for r in _rows(df, structs).collect()]


# --------------------------------------------------------------------------- shape


def table_overview(raw: DataFrame) -> DataFrame:
    """Row count, column count and column names of a table, in one row."""
    return raw.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(len(raw.columns)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in raw.columns]).alias("column_names"))


def column_roles(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Each column with its 1-based position and role: text is categorical,
    every other type (booleans, dates, timestamps included) numeric."""
    rows = [(f.name, i + 1, "categorical" if isinstance(f.dataType, T.StringType) else "numeric")
            for i, f in enumerate(df.schema.fields)]
    schema = "column string, position int, role string"
    return spark.createDataFrame(rows, schema)


# ------------------------------------------------------------------ values, missing


def _value_text(df: DataFrame, name: str):
    kind = df.schema[name].dataType
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return double_text(F.col(name).cast("double"))
    return F.col(name).cast("string")


def distinct_values(raw: DataFrame) -> DataFrame:
    """Every distinct value of every column with its row count, null included.

    Values are compared exactly as stored and shown as text. The count runs as
    one ``groupBy(column, value)`` with map-side combining, so a value held by
    a large share of rows costs no more than any other.
    """
    cols = raw.columns
    texts = raw.select(*[_value_text(raw, c).alias(c) for c in cols])
    long = texts.unpivot([], list(map(quoted, cols)), "column", "value")
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))


def missing_summary(raw: DataFrame) -> DataFrame:
    """Missing count and percent of rows per column (NaN counts as missing)."""
    total = F.count(F.lit(1))
    structs = []
    for c in raw.columns:
        miss = F.count_if(_is_missing(raw, c))
        structs.append(F.struct(
            F.lit(c).alias("column"),
            miss.alias("missing"),
            F.round(F.try_divide(miss * 100.0, total), 2).alias("missing_pct")))
    return _rows(raw, structs).orderBy(F.desc("missing"), "column")


# ----------------------------------------------------------------------- duplicates


def duplicate_rows(clean: DataFrame) -> DataFrame:
    """Groups of two or more identical rows (null equal to null) and their size."""
    groups = clean.groupBy(*clean.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2)


def cleaning_audit(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Shapes before and after cleaning, rows in duplicate groups, final columns.

    The rows before are counted in the raw table itself, so rows lost on the way show.
    """
    before = raw.agg(F.count(F.lit(1)).alias("rows_before")).scalar()
    groups = clean.groupBy(*clean.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_after"),
        F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0)).cast("long")
        .alias("duplicate_rows"),
    ).select(
        before.alias("rows_before"), F.lit(len(raw.columns)).cast("int").alias("columns_before"),
        "rows_after", F.lit(len(clean.columns)).cast("int").alias("columns_after"),
        "duplicate_rows",
        F.array(*[F.lit(c) for c in clean.columns]).alias("final_columns"))


# ------------------------------------------------------------------------ quartiles


def _quartile_fit(clean: DataFrame, cols: list[str], approx: bool = False) -> dict:
    """Per column: non-null count, q1, median, q3, mean and outliers."""
    shares = [0.25, 0.5, 0.75]
    if not approx:
        values = clean.select(*(number(c).alias(c) for c in cols)).unpivot([], list(map(quoted, cols)), "column", "value")
        found = exact_quantiles(values, shares, _quartile_fences)
    else:
        structs = [F.struct(F.lit(c).alias("column"), F.count(number(c)).alias("rows"), F.avg(number(c)).alias("mean"),
                            F.percentile_approx(number(c), shares, APPROX_ACCURACY).alias("quantiles")) for c in cols]
        found = {r["column"]: r for r in _collect_rows(clean, structs) if r["rows"]}
        outside = clean.agg(*(F.count_if(_outside(c, *_quartile_fences(found[c]["quantiles"]))) for c in found)).first() if found else ()
        for column, outliers in zip(found, outside):
            found[column]["outliers"] = outliers
    out = {}
    for c in cols:
        r = found.get(c, {"rows": 0, "mean": None, "quantiles": [None] * 3, "outliers": 0})
        out[c] = dict(zip(("q1", "median", "q3"), r["quantiles"]), non_null=r["rows"], mean=r["mean"], outliers=r["outliers"])
    return out


def _quartile_fences(quartiles: list[float]) -> tuple[float, float]:
    return _fences({"q1": quartiles[0], "q3": quartiles[2]})


def _fences(stat: dict) -> tuple:
    q1, q3 = stat["q1"], stat["q3"]
    if q1 is None or q3 is None:
        return None, None
    iqr = q3 - q1
    return q1 - 1.5 * iqr, q3 + 1.5 * iqr


def _outside(c: str, lo: float | None, hi: float | None):
    v = number(c)
    if lo is None:
        return F.lit(False)
    return (v < F.lit(lo)) | (v > F.lit(hi))


def _outlier_report(clean: DataFrame, cols: list[str], approx: bool) -> DataFrame:
    rows = [(c, s["non_null"], s["q1"], s["q3"], s["outliers"], s["outliers"] / s["non_null"] if s["non_null"] else 0.0)
            for c, s in _quartile_fit(clean, cols, approx).items()]
    return clean.sparkSession.createDataFrame(
        rows, "column string, non_null long, q1 double, q3 double, outliers long, outlier_share double")


def iqr_outliers(clean: DataFrame, cols: list[str] = schemas.CLEAN_NUMERIC) -> DataFrame:
    """Values strictly outside the 1.5 IQR fences per column, exact quartiles.

    Quartiles interpolate linearly between sorted values. :func:`iqr_outliers_approx` takes
    fewer passes over the rows.
    """
    return _outlier_report(clean, cols, approx=False)


def text_profile(texts: DataFrame) -> DataFrame:
    """What a table whose columns are all text holds: per column its non-null texts, how many of
    them are no numbers, and quartiles and outliers of the rest."""
    filled = _rows(texts, [F.struct(F.lit(c).alias("column"), F.count(quoted(c)).alias("filled")) for c in texts.columns])
    return (_outlier_report(texts, texts.columns, approx=False).join(filled, "column")
            .select("column", "filled", (F.col("filled") - F.col("non_null")).alias("unreadable"), "q1", "q3",
                    "outliers", "outlier_share"))


def as_text(table: DataFrame) -> DataFrame:
    """Every column as text; NaN becomes null."""
    return table.select(*(F.when(~_is_missing(table, c), F.col(c).cast("string")).alias(c) for c in table.columns))


def iqr_outliers_approx(clean: DataFrame, cols: list[str] = schemas.CLEAN_NUMERIC) -> DataFrame:
    """As :func:`iqr_outliers` with sketch quartiles (bounded memory per column)."""
    return _outlier_report(clean, cols, approx=True)


def quartiles_approx(clean: DataFrame, cols: list[str] = schemas.CLEAN_NUMERIC) -> DataFrame:
    """Sketch quartiles and median of each column, in one scan."""
    structs = []
    for c in cols:
        v = number(c)
        q = F.percentile_approx(v, [0.25, 0.5, 0.75], APPROX_ACCURACY)
        structs.append(F.struct(F.lit(c).alias("column"), F.count(v).alias("non_null"),
                                q[0].alias("p25"), q[1].alias("p50"), q[2].alias("p75")))
    return _rows(clean, structs)


def distinct_count_approx(raw: DataFrame) -> DataFrame:
    """Estimated distinct non-null values per column, from one sketch each in a single scan.

    Sketches pass over empty text, so it is counted apart.
    """
    structs = []
    for c in raw.columns:
        text = F.col(f"`{c}`").cast("string")
        sketch = F.call_function("theta_sketch_agg", text, F.lit(SKETCH_POWER))
        found = F.call_function("theta_sketch_estimate", sketch) + F.max(
            F.when(text == "", 1).otherwise(0))
        structs.append(F.struct(F.lit(c).alias("column"),
                                F.coalesce(found, F.lit(0)).cast("long").alias("approx_distinct")))
    return _rows(raw, structs)


def numeric_diagnostics(clean: DataFrame, cols: list[str] = schemas.DIAGNOSTIC_INPUTS) -> DataFrame:
    """Missing percent, IQR outlier count and outlier percent per model input."""
    stats = _quartile_fit(clean, cols)
    total = F.count(F.lit(1))
    structs = []
    for c in cols:
        s = stats[c]
        outl = F.lit(s["outliers"]).cast("long")
        nn = F.lit(s["non_null"]).cast("double")
        structs.append(F.struct(
            F.lit(c).alias("column"),
            F.round(F.try_divide((total - F.lit(s["non_null"])) * 100.0, total), 2)
            .alias("missing_pct"),
            outl.alias("outliers"),
            F.round(F.coalesce(F.try_divide(outl * 100.0, nn), F.lit(0.0)), 2).alias("outlier_pct")))
    return _rows(clean, structs)


# ------------------------------------------------------------------ shapes of values


def _range_fit(df: DataFrame, cols: list[str]) -> dict:
    rows = _collect_rows(df, [F.struct(F.lit(c).alias("column"), F.min(number(c)).alias("lo"),
                                       F.max(number(c)).alias("hi")) for c in cols])
    return {r["column"]: (r["lo"], r["hi"]) for r in rows}


def _bin_expr(v, lo: float, width: float, bins: int):
    """Bin 1..bins of ``v``; null stays null (``least`` alone would skip it)."""
    raw_bin = F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1
    return F.when(v.isNotNull(), F.least(raw_bin, F.lit(bins)))


def equal_width_histogram(df: DataFrame, cols: list[str], bins: int,
                          value_of=None) -> DataFrame:
    """Counts in ``bins`` equal-width bins per column, every bin listed.

    Per column the range is [min, max] (widened by 0.5 each way when constant);
    bin b covers [lo + (b-1)w, lo + bw) and the last bin also holds the maximum.
    """
    value_of = value_of or number
    spark = df.sparkSession
    ranges = _range_fit(df.select(*[value_of(c).alias(c) for c in cols]), cols)
    grid, cases = [], []
    for c in cols:
        lo, hi = ranges[c]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        w = (hi - lo) / bins
        grid += [(c, b, lo + (b - 1) * w, lo + b * w) for b in range(1, bins + 1)]
        cases.append((c, lo, w))
    schema = "column string, bin int, lower double, upper double"
    if not cases:
        return spark.createDataFrame([], schema + ", rows long")
    binned = df.select(*[_bin_expr(value_of(c), lo, w, bins).alias(c) for c, lo, w in cases])
    names = [c for c, _, _ in cases]
    counts = (binned.unpivot([], names, "column", "bin").where(F.col("bin").isNotNull())
              .groupBy("column", "bin").agg(F.count(F.lit(1)).alias("rows")))
    frame = spark.createDataFrame(grid, schema)
    return (frame.join(counts, ["column", "bin"], "left")
            .select("column", "bin", "lower", "upper",
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def numeric_histograms(clean: DataFrame, cols: list[str] = schemas.CLEAN_NUMERIC) -> DataFrame:
    """30 equal-width bins per numeric column; columns without values give no rows."""
    return equal_width_histogram(clean, cols, HISTOGRAM_BINS)


def boxplot_stats(clean: DataFrame, cols: list[str] = schemas.CLEAN_NUMERIC) -> DataFrame:
    """Quartiles, median, mean, whiskers and outlier count per numeric column."""
    stats = _quartile_fit(clean, cols)
    structs = []
    for c in cols:
        s = stats[c]
        if not s["non_null"]:
            continue
        lo, hi = _fences(s)
        v = number(c)
        structs.append(F.struct(
            F.lit(c).alias("column"),
            F.lit(s["q1"]).cast("double").alias("q1"),
            F.lit(s["median"]).cast("double").alias("median"),
            F.lit(s["q3"]).cast("double").alias("q3"),
            F.lit(s["mean"]).cast("double").alias("mean"),
            F.min(F.when(v >= F.lit(lo), v)).alias("whisker_low"),
            F.max(F.when(v <= F.lit(hi), v)).alias("whisker_high"),
            F.lit(s["outliers"]).cast("long").alias("outliers")))
    if not structs:
        return clean.sparkSession.createDataFrame(
            [], "column string, q1 double, median double, q3 double, mean double, "
                "whisker_low double, whisker_high double, outliers long")
    return _rows(clean, structs)


def category_frequencies(clean: DataFrame, cols: list[str] = schemas.CLEAN_TEXT) -> DataFrame:
    """Row count per non-null level of each text column."""
    long = clean.select(*cols).unpivot([], cols, "column", "level")
    return (long.where(F.col("level").isNotNull())
            .groupBy("column", "level").agg(F.count(F.lit(1)).alias("rows")))


# ----------------------------------------------------------- DuckDB checks (SQL)

from shelfcast.operators.cleaning import CLEAN_INVENTORY_SQL  # noqa: E402

_CLEAN_CTE = "WITH clean AS (" + CLEAN_INVENTORY_SQL + ")\n"
_NUMERIC = ", ".join(schemas.CLEAN_NUMERIC)
_LONG_NUMERIC = (
    "long AS (SELECT \"column\", value FROM (UNPIVOT (SELECT "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in schemas.CLEAN_NUMERIC)
    + " FROM clean) ON " + _NUMERIC + " INTO NAME \"column\" VALUE value))")

#: Row count, column count and names of the raw table.
TABLE_OVERVIEW_SQL = """
SELECT count(*)::BIGINT AS row_count,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'inventory_raw')::INTEGER
         AS column_count,
       (SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns
         WHERE table_name = 'inventory_raw') AS column_names
FROM inventory_raw
"""

#: Column roles from the raw table's schema.
COLUMN_ROLES_SQL = """
SELECT column_name AS "column", ordinal_position::INTEGER AS position,
       CASE WHEN data_type = 'VARCHAR' THEN 'categorical' ELSE 'numeric' END AS role
FROM information_schema.columns WHERE table_name = 'inventory_raw'
"""

#: Missing count and percent per raw column.
MISSING_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS \"column\", count(*) FILTER (WHERE {n} IS NULL"
    + (f" OR isnan({n})" if k == T.DoubleType() else "")
    + f")::BIGINT AS missing, round(100.0 * count(*) FILTER (WHERE {n} IS NULL"
    + (f" OR isnan({n})" if k == T.DoubleType() else "")
    + ") / count(*), 2) AS missing_pct FROM inventory_raw"
    for n, k in schemas.RAW_FIELDS)

#: Every distinct raw value as text with its row count.
DISTINCT_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS \"column\", CAST({n} AS VARCHAR) AS value, count(*)::BIGINT AS rows "
    f"FROM inventory_raw GROUP BY {n}"
    for n, _ in schemas.RAW_FIELDS)

_ALL_CLEAN = ", ".join(schemas.CLEAN_COLUMNS)

#: Groups of identical clean rows.
DUPLICATE_ROWS_SQL = _CLEAN_CTE + f"""
SELECT {_ALL_CLEAN}, count(*)::BIGINT AS copies FROM clean
GROUP BY ALL HAVING count(*) >= 2
"""

#: Cleaning audit: shapes, duplicate total, final columns.
CLEANING_AUDIT_SQL = _CLEAN_CTE + f""", g AS (SELECT count(*) AS n FROM clean GROUP BY {_ALL_CLEAN})
SELECT (SELECT count(*) FROM inventory_raw)::BIGINT AS rows_before, 15 AS columns_before,
       (SELECT count(*) FROM clean)::BIGINT AS rows_after, 14 AS columns_after,
       coalesce(sum(n) FILTER (WHERE n >= 2), 0)::BIGINT AS duplicate_rows,
       {[c for c in schemas.CLEAN_COLUMNS]} AS final_columns
FROM g
"""

_QUART = (_CLEAN_CTE + ", " + _LONG_NUMERIC + """,
cols AS (SELECT unnest(""" + str(list(schemas.CLEAN_NUMERIC)) + """) AS "column"),
q AS (SELECT "column", count(value) AS non_null, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
             avg(value) AS mean
      FROM long GROUP BY "column"),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
""")

#: IQR outliers per numeric clean column.
IQR_OUTLIERS_SQL = _QUART + """
SELECT c."column", coalesce(f.non_null, 0)::BIGINT AS non_null, f.q1, f.q3,
       coalesce((SELECT count(*) FROM long l WHERE l."column" = c."column"
                 AND (l.value < f.lo OR l.value > f.hi)), 0)::BIGINT AS outliers,
       coalesce((SELECT count(*) FROM long l WHERE l."column" = c."column"
                 AND (l.value < f.lo OR l.value > f.hi)) / f.non_null, 0.0) AS outlier_share
FROM cols c LEFT JOIN f USING ("column")
"""

#: Box-plot numbers per numeric clean column.
BOXPLOT_STATS_SQL = _QUART + """
SELECT f."column", f.q1, f.median, f.q3, f.mean,
       min(l.value) FILTER (WHERE l.value >= f.lo) AS whisker_low,
       max(l.value) FILTER (WHERE l.value <= f.hi) AS whisker_high,
       count(*) FILTER (WHERE l.value < f.lo OR l.value > f.hi)::BIGINT AS outliers
FROM f JOIN long l USING ("column")
GROUP BY f."column", f.q1, f.median, f.q3, f.mean
"""

#: Missing percent and outliers of the nine numeric model inputs.
NUMERIC_DIAGNOSTICS_SQL = _QUART + """
SELECT f."column",
       round(100.0 - 100.0 * f.non_null / (SELECT count(*) FROM clean), 2) AS missing_pct,
       count(*) FILTER (WHERE l.value < f.lo OR l.value > f.hi)::BIGINT AS outliers,
       round(coalesce(100.0 * count(*) FILTER (WHERE l.value < f.lo OR l.value > f.hi)
                      / f.non_null, 0), 2) AS outlier_pct
FROM f JOIN long l USING ("column")
WHERE f."column" IN """ + str(tuple(schemas.DIAGNOSTIC_INPUTS)) + """
GROUP BY f."column", f.non_null
"""

#: 30 equal-width bins per numeric clean column.
NUMERIC_HISTOGRAMS_SQL = _CLEAN_CTE + ", " + _LONG_NUMERIC + """,
r AS (SELECT "column",
             CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
             CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
      FROM long GROUP BY "column"),
g AS (SELECT "column", lo, (hi - lo) / 30 AS w, b AS bin FROM r, range(1, 31) t(b)),
c AS (SELECT l."column", least(floor((l.value - r.lo) / ((r.hi - r.lo) / 30))::INTEGER + 1, 30) AS bin,
             count(*) AS rows
      FROM long l JOIN r USING ("column") GROUP BY ALL)
SELECT g."column", g.bin::INTEGER AS bin, g.lo + (g.bin - 1) * g.w AS lower, g.lo + g.bin * g.w AS upper,
       coalesce(c.rows, 0)::BIGINT AS rows
FROM g LEFT JOIN c ON g."column" = c."column" AND g.bin = c.bin
"""

#: Rows per level of each clean text column.
CATEGORY_FREQUENCIES_SQL = _CLEAN_CTE + """
SELECT "column", level, count(*)::BIGINT AS rows
FROM (UNPIVOT (SELECT category, region, seasonality FROM clean)
      ON category, region, seasonality INTO NAME "column" VALUE level)
GROUP BY ALL
"""
