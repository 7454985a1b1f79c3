import pytest

from shelfcast import schemas
from shelfcast.plans import cleaning_job as J
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def clean(spark, small_root):
    return J.clean_table(spark, small_root)


def _rows(df):
    return rows_of([r.asDict() for r in df.collect()], schemas.CLEAN_COLUMNS)


def test_csv_roundtrip(spark, small_root):
    back = J.csv_roundtrip_table(spark, small_root)
    assert _rows(back) == _rows(J.clean_table(spark, small_root))


def test_csv_roundtrip_odd_text(spark, tmp_path):
    from shelfcast.sources import read_csv, write_csv
    # made-up awkward text (commas, quotes, newline, empty) for the test
    schema = "a string, b double"
    rows = [("x, y", 0.1 + 0.2), ('say "hi"', None), ("", 1e-300), (None, -0.0), (" ñ\n", 3.0)]
    df = spark.createDataFrame(rows, schema)
    write_csv(df, str(tmp_path / "t"))
    back = read_csv(spark, str(tmp_path / "t"), df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_clean_job_writes_all_tables(spark, small_root):
    tables = J.run_clean_job(spark, small_root,
                             spark.sparkContext.getCheckpointDir() + "/clean-job-test")
    n = tables["clean"].count()
    assert tables["holdout"].count() == min(100, n)
    assert tables["training"].count() == n - min(100, n)
    assert "demand_forecast" not in tables["holdout_unlabelled"].columns
    audit = tables["audit"].first()
    assert audit.rows_before == audit.rows_after == n
