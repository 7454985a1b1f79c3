"""Numbers as written in text and as stored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.names import quoted
from shelfcast.functions.text import WHITE_SPACE

#: A sign, digits with at most one decimal point, and a whole exponent; only the digits are needed.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def read_number(text: Column) -> Column:
    """The number that a text is, apart from white space around it; null for any other text.

    A cast alone would also read ``5d``, ``0x1p3``, ``NaN`` and ``Infinity``. Numbers too large
    for a double are no numbers.
    """
    # Each step names the one before it once, so that a text is read once. An infinite number leaves
    # no remainder, a finite one leaves itself.
    found = F.regexp_extract(text, f"^[{WHITE_SPACE}]*({NUMBER})[{WHITE_SPACE}]*$", 1).try_cast("double")
    return F.nanvl(found % F.lit(float("inf")), F.lit(None).cast("double"))


def number(name: str) -> Column:
    """A column as double, with NaN and text that is no number as missing."""
    column = F.col(quoted(name))
    # The type is known when the query is planned, so only one of the two ways is left in it.
    value = F.when(F.typeof(column) == "string", read_number(column.cast("string"))).otherwise(column.try_cast("double"))
    return F.nanvl(value, F.lit(None).cast("double"))
