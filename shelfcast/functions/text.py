"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Unicode white space (the White_Space property): space, tab, newline, no-break space and the
#: other space separators.
WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b))) + "\u2028\u2029\u202f\u205f\u3000"

#: Categories of which a known typo has a trailing x.
TYPO_CATEGORIES = ("electronics", "furniture", "clothing", "toys", "groceries")


def strip_outer_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner space stays."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def normalize_text(col: Column) -> Column:
    """Trim outer Unicode white space and lower-case; null stays null."""
    return F.lower(strip_outer_space(col))


def letters_only(col: Column) -> Column:
    """Delete every character outside a-z (run after lower-casing)."""
    return F.regexp_replace(col, "[^a-z]", "")


def repair_category_typos(col: Column) -> Column:
    """Map the known trailing-x typos to their names; other values pass."""
    # One expression, so that the text is cleaned once rather than for each comparison.
    return F.regexp_replace(col, f"^({'|'.join(TYPO_CATEGORIES)})x$", "$1")


def clean_category(col: Column) -> Column:
    """Normalise, keep letters a-z only, then repair trailing-x typos."""
    return repair_category_typos(letters_only(normalize_text(col)))
