"""Scoring reads what the fitting jobs stored; profiles read tables as they are stored."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import profiling
from shelfcast.plans import model_jobs
from shelfcast.plans.workspace import read_marker, write_marker


def test_scoring_starts_no_fit(spark, small_root, monkeypatch):
    model_jobs.regularization_job(spark, small_root)

    def fit(*_):
        raise AssertionError("fitted again")
    monkeypatch.setattr(model_jobs, "run_regularization", fit)
    first = model_jobs.score_best_regularized_job(spark, small_root)
    second = model_jobs.score_best_regularized_job(spark, small_root)
    assert first.count() == second.count() > 0


def test_numbers_in_text(spark):
    rows = spark.createDataFrame([(x,) for x in ("1", "2", "3", "abc", "100")], "x string")
    row = profiling.iqr_outliers(rows, ["x"]).first()
    assert row.outliers == 1


def test_only_plain_numbers_count(spark):
    texts = ["1", " 2\u00a0", "3.", ".5", "-1e2", "+7E-1", "5d", "0x1p3", "nan", "inf", "1,299", "1e999", "", "1 2", "S00042",
             "١", "1e", ".", None]
    rows = spark.createDataFrame([(x, "1") for x in texts], "x string, `y.z` string")
    found = {row["column"]: row for row in profiling.text_profile(rows).collect()}
    assert (found["x"].filled, found["x"].unreadable) == (18, 12)
    assert (found["y.z"].filled, found["y.z"].unreadable, found["y.z"].outliers) == (19, 0, 0)
    example = spark.createDataFrame([(x,) for x in ("1", "2", "3", "abc", "100")], "x string")
    assert tuple(profiling.text_profile(example).first()) == ("x", 5, 1, 1.75, 27.25, 1, 0.25)


def test_audit_shows_lost_rows(spark):
    raw = spark.range(5)
    audit = profiling.cleaning_audit(raw, raw.where(F.col("id") > 1)).first()
    assert (audit.rows_before, audit.rows_after) == (5, 3)


def test_newest_whole_marker_counts(spark, tmp_path):
    place = str(tmp_path / "m")
    assert read_marker(spark, place) is None
    write_marker(spark, place, "one")
    write_marker(spark, place, "two")
    (tmp_path / "m" / "99999999999999999999-unfinished").mkdir()
    assert read_marker(spark, place) == "two"
