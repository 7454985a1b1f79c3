import pytest
from pyspark.sql import functions as F

from shelfcast.operators import profiling as P
from shelfcast.operators.cleaning import clean_inventory
from shelfcast.sources import read_table
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def raw(spark, small_root):
    return read_table(spark, small_root, "inventory_raw")


@pytest.fixture(scope="module")
def clean(raw):
    return clean_inventory(raw)


def test_table_overview(raw, duck_small):
    assert_same_rows(P.table_overview(raw), duck_small, P.TABLE_OVERVIEW_SQL)


def test_column_roles(spark, raw, duck_small):
    assert_same_rows(P.column_roles(spark, raw), duck_small, P.COLUMN_ROLES_SQL)


def test_missing_summary(raw, duck_small):
    assert_same_rows(P.missing_summary(raw), duck_small, P.MISSING_SUMMARY_SQL)


def test_distinct_values(raw, duck_small):
    assert_same_rows(P.distinct_values(raw), duck_small, P.DISTINCT_VALUES_SQL)


def test_duplicates_and_audit(raw, clean, duck_small):
    assert_same_rows(P.duplicate_rows(clean), duck_small, P.DUPLICATE_ROWS_SQL)
    assert_same_rows(P.cleaning_audit(raw, clean), duck_small, P.CLEANING_AUDIT_SQL)


@pytest.mark.parametrize("name", ["iqr_outliers", "boxplot_stats", "numeric_diagnostics",
                                  "numeric_histograms", "category_frequencies"])
def test_clean_reports(clean, duck_small, name):
    assert_same_rows(getattr(P, name)(clean), duck_small, getattr(P, name.upper() + "_SQL"))


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x double")


@pytest.mark.parametrize("values,expected", [
    ([1, 2, 3, 4, 5, 100], (2.25, 4.75, 1, 1 / 6)),
    ([1] * 20 + [1000], (1.0, 1.0, 1, 1 / 21)),
    ([10, 11, 12, 11.5, 10.5], (10.5, 11.5, 0, 0.0)),
    (list(range(50)) + [9999], (12.5, 37.5, 1, 1 / 51)),
])
def test_iqr_small_cases(spark, values, expected):
    r = P.iqr_outliers(_one_column(spark, [float(v) for v in values]), ["x"]).first()
    assert (r.q1, r.q3, r.outliers) == expected[:3]
    assert r.outlier_share == pytest.approx(expected[3])


def test_iqr_empty_and_all_missing(spark):
    for values in ([], [None, None]):
        r = P.iqr_outliers(_one_column(spark, values), ["x"]).first()
        assert (r.non_null, r.q1, r.q3, r.outliers, r.outlier_share) == (0, None, None, 0, 0.0)


def test_iqr_text_input_is_coerced(spark):
    df = spark.createDataFrame([(v,) for v in ["1", "2", "3", "abc", "100"]], "x string")
    df = df.select(F.col("x").try_cast("double").alias("x"))
    r = P.iqr_outliers(df, ["x"]).first()
    assert (r.non_null, r.outliers, r.outlier_share) == (4, 1, 0.25)


def test_approx_reports(raw, clean):
    exact = {r.column: r for r in P.iqr_outliers(clean).collect()}
    quart = {r.column: r for r in P.quartiles_approx(clean).collect()}
    for c, e in exact.items():
        assert quart[c].non_null == e.non_null
    approx = {r.column: r.approx_distinct for r in P.distinct_count_approx(raw).collect()}
    true = raw.agg(*[F.count_distinct(c).alias(c) for c in raw.columns]).first().asDict()
    for c, n in true.items():
        if n <= 100:
            assert approx[c] == n
        assert abs(approx[c] - n) <= 0.05 * n
    apx = {r.column: r for r in P.iqr_outliers_approx(clean).collect()}
    assert set(apx) == set(exact)


def test_histogram_constant_column(spark):
    rows = P.numeric_histograms(_one_column(spark, [3.0, 3.0, None]), ["x"]).orderBy("bin").collect()
    assert len(rows) == 30 and sum(r.rows for r in rows) == 2
    assert rows[0].lower == 2.5 and rows[-1].upper == pytest.approx(3.5)
