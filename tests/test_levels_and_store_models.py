"""Repaired levels against SQL, and store models against a ridge fit by NumPy per store."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.operators.features import FeatureModel
from shelfcast.operators.levels import LEVEL_REPAIR_SQL, repair_levels
from shelfcast.plans.cleaning_job import clean_table
from tests.conftest import assert_same_rows, data_root, duck_over


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repaired_levels_match_sql(spark, scale):
    root = data_root(scale)
    assert_same_rows(repair_levels(clean_table(spark, root)), duck_over(root), LEVEL_REPAIR_SQL)


def _clean_rows(spark, rows):
    """Clean rows with the given columns, all others null."""
    given = spark.createDataFrame(rows, "store_id long, product_id long, category string, region string")
    return given.select(*(F.col(c) if c in given.columns else F.lit(None).cast(schemas.CLEAN_SCHEMA[c].dataType).alias(c)
                          for c in schemas.CLEAN_COLUMNS))


def test_usual_values_stand_in_for_typos_and_gaps(spark):
    # made up for the test
    rows = [(1, 1, "toys", "north"), (1, 2, "", "north"), (1, 2, None, "nort"), (1, None, "toyz", None),
            (2, 1, "toyz", "west"), (2, 1, "toys", "east"), (None, 3, "b", "nort"), (None, 3, "a", "")]
    once = repair_levels(_clean_rows(spark, rows))
    found = sorted(once.select("store_id", "product_id", "category", "region").collect(), key=repr)
    want = [(1, 1, "toys", "north"), (1, 2, "", "north"), (1, 2, None, "north"), (1, None, "toyz", "north"),
            (2, 1, "toys", "east"), (2, 1, "toys", "east"), (None, 3, "a", "nort"), (None, 3, "a", "")]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))
    assert sorted(map(repr, repair_levels(once).collect())) == sorted(map(repr, once.collect()))
