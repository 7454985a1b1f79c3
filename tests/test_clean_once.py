"""Cleaning is the costliest part of reading the raw export, so every text is cleaned once."""

from pyspark.sql import functions as F

from shelfcast.functions.dates import date_to_epoch
from shelfcast.functions.text import clean_category
from shelfcast.plans import cleaning_job


def files(df):
    return " ".join(df.inputFiles())


def test_a_category_is_cleaned_by_one_expression(spark):
    # Made-up categories with known typos and odd white space.
    rows = spark.createDataFrame([(x,) for x in ("　ToysX \n", "toysxx", "Gro-ceries", "x", "", None)], "c string")
    assert str(clean_category(F.col("c"))).count("REGEXP_REPLACE".lower()) <= 2
    assert [r[0] for r in rows.select(clean_category(F.col("c"))).collect()] == ["toys", "toysxx", "groceries", "x", "", None]
    dates = spark.createDataFrame([(x,) for x in (" 5/3/2024 ", "2024-3-5", "31/02/2024", "5/3/24", None)], "d string")
    assert [r[0] for r in dates.select(date_to_epoch(F.col("d"))).collect()] == [1709596800, 1709596800, None, None, None]


def test_the_remainder_is_taken_from_written_rows(spark, small_root, monkeypatch):
    seen, real = [], cleaning_job.training_remainder
    monkeypatch.setattr(cleaning_job, "training_remainder", lambda clean, held: seen.append(files(clean)) or real(clean, held))
    cleaning_job.remainder_table(spark, small_root)
    assert "inventory_raw" not in seen[0]
