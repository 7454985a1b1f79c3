"""Day-first date parsing to UTC epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.text import strip_outer_space

#: day/month/year with one- or two-digit day and month and a four-digit year.
DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
#: year-month-day with a four-digit year.
YEAR_FIRST = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_day_first(col: Column) -> Column:
    """Date of a day-first or ISO text; null for impossible dates or other text.

    ``05/03/2024`` is 5 March. The text is first trimmed of outer white space.
    Parsing is strict, so 31/02/2024, and month 13 give null.
    """
    text = strip_outer_space(col)
    year_first = F.concat_ws("-", F.substring_index(text, "/", -1),
                             F.substring_index(F.substring_index(text, "/", 2), "/", -1),
                             F.substring_index(text, "/", 1))
    return F.when(text.rlike(DAY_FIRST), year_first).when(text.rlike(YEAR_FIRST), text).try_cast("date")


def date_to_epoch(col: Column) -> Column:
    """UTC epoch seconds of midnight of the parsed day, as a long."""
    return (F.unix_date(parse_day_first(col)).cast("long") * F.lit(86400))
