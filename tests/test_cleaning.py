import pytest
from pyspark.sql import functions as F

from shelfcast.operators import cleaning as C
from shelfcast.sources import read_table
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def raw(spark, small_root):
    return read_table(spark, small_root, "inventory_raw")


@pytest.mark.parametrize("fn,sql", [
    (C.clean_inventory, C.CLEAN_INVENTORY_SQL),
    (C.date_to_epoch_table, C.DATE_TO_EPOCH_SQL),
    (C.extract_ids_table, C.EXTRACT_IDS_SQL),
    (C.normalize_text_table, C.NORMALIZE_TEXT_SQL),
    (C.category_cleanup_table, C.CATEGORY_CLEANUP_SQL),
])
def test_matches_duckdb(raw, duck_small, fn, sql):
    assert_same_rows(fn(raw), duck_small, sql)


def test_small_cases(spark):
    # made-up dirty category texts for the test
    rows = [("electronicsx",), ("Furniturex ",), (" CLOTHINGX\t",), ("toysx",),
            ("groceriesx",), ("electronics123",), ("furniture!",), ("Toys_1!",),
            ("Furnitüre",), (None,), ("boxx",)]
    df = spark.createDataFrame(rows, "category string")
    got = [r[0] for r in df.select(C.clean_category_expr("category")).collect()]
    assert got == ["electronics", "furniture", "clothing", "toys", "groceries",
                   "electronics", "furniture", "toys", "furnitre", None, "boxx"]


def test_dates(spark):
    # made-up date texts, valid and invalid, for the test
    rows = [("05/03/2024",), ("5/3/2024",), (" 2024-03-05\n",), ("31/02/2024",),
            ("29/02/2023",), ("29/02/2024",), ("1/13/2024",), ("N/A",), ("",), (None,)]
    df = spark.createDataFrame(rows, "date string")
    got = [r[0] for r in C.date_to_epoch_table(df).orderBy("date_text").collect()]
    out = dict(C.date_to_epoch_table(df).select("date_text", "date_timestamp").collect())
    assert out["05/03/2024"] == out["5/3/2024"] == out[" 2024-03-05\n"] == 1709596800
    assert out["29/02/2024"] == 1709164800
    for bad in ("31/02/2024", "29/02/2023", "1/13/2024", "N/A", "", None):
        assert out[bad] is None
    assert len(got) == len(rows)


def test_ids(spark):
    # made-up store and product codes for the test
    rows = [("S00042", "p-0000123"), ("s00042", "P0000123"), (" UNKNOWN ", "N/A"), (None, "x9y8")]
    df = spark.createDataFrame(rows, "store_id string, product_id string")
    out = {(r["column"], r["raw_value"]): r["id"] for r in C.extract_ids_table(df).collect()}
    assert out[("store_id", "S00042")] == 42 and out[("store_id", "s00042")] == 42
    assert out[("product_id", "p-0000123")] == 123
    assert out[("store_id", " UNKNOWN ")] is None and out[("store_id", None)] is None
    assert out[("product_id", "x9y8")] == 9


def test_clean_keeps_every_row(raw):
    clean = C.clean_inventory(raw)
    assert clean.count() == raw.count()
    assert clean.columns[-1] == "date_timestamp" and "weather_condition" not in clean.columns


def test_normalize_idempotent(raw):
    from shelfcast.functions.text import normalize_text
    df = raw.select(normalize_text(F.col("region")).alias("a"))
    assert df.filter(normalize_text(F.col("a")) != F.col("a")).count() == 0
