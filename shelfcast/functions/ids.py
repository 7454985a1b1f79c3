"""Numeric ids from store and product codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_digit_run(col: Column) -> Column:
    """The first run of ASCII digits read as a long; null when there is none.

    ``S00042`` and ``s00042`` give 42, ``p-0000123`` gives 123. A run too long
    for a long gives null rather than an error.
    """
    return F.regexp_extract(col, r"([0-9]+)", 1).try_cast("long")
