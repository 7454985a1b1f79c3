"""Cleaning the raw inventory export.

Cleaning is one narrow projection: every row is kept, the weather note is
dropped, the date becomes epoch seconds, codes become numeric ids and the
text columns are normalised. No shuffle, no row is removed or added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.functions.dates import date_to_epoch
from shelfcast.functions.ids import first_digit_run
from shelfcast.functions.text import clean_category, normalize_text


def clean_inventory(raw: DataFrame) -> DataFrame:
    """Raw export (or incoming records) to the clean column set.

    Columns present in the input are cleaned; delivery columns in front of
    them (record, batch, arrival time) pass through first, and a missing label
    column is simply absent from the output.
    """
    cols = set(raw.columns)
    out = [F.col(c) for c in ("record_id", "batch_id", "received_at") if c in cols]
    for name, kind in schemas.CLEAN_FIELDS:
        if name == "date_timestamp":
            expr = date_to_epoch(F.col("date")) if "date" in cols else F.lit(None).cast("long")
        elif name not in cols:
            continue
        elif name in ("store_id", "product_id"):
            expr = first_digit_run(F.col(name))
        elif name == "category":
            expr = clean_category(F.col(name))
        elif name in ("region", "seasonality"):
            expr = normalize_text(F.col(name))
        else:
            expr = F.col(name)
        out.append(expr.cast(kind).alias(name))
    return raw.select(*out)


# Unicode white space, written as an RE2 class for the DuckDB check.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

#: DuckDB expression text used by the SQL checks; ``{c}`` is a column.
DUCK_STRIP = "regexp_replace({c}, '^" + _WS + "+|" + _WS + "+$', '', 'g')"
DUCK_NORMALIZE = "lower(" + DUCK_STRIP + ")"
DUCK_CATEGORY = (
    "CASE regexp_replace(" + DUCK_NORMALIZE + ", '[^a-z]', '', 'g') "
    "WHEN 'electronicsx' THEN 'electronics' WHEN 'furniturex' THEN 'furniture' "
    "WHEN 'clothingx' THEN 'clothing' WHEN 'toysx' THEN 'toys' "
    "WHEN 'groceriesx' THEN 'groceries' "
    "ELSE regexp_replace(" + DUCK_NORMALIZE + ", '[^a-z]', '', 'g') END")
DUCK_ID = "TRY_CAST(NULLIF(regexp_extract({c}, '([0-9]+)', 1), '') AS BIGINT)"
_T = DUCK_STRIP
DUCK_EPOCH = (
    "(CASE WHEN regexp_full_match(" + _T + ", '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN "
    "TRY_CAST(regexp_extract(" + _T + ", '^([0-9]+)/([0-9]+)/([0-9]+)$', 3) || '-' || "
    "lpad(regexp_extract(" + _T + ", '^([0-9]+)/([0-9]+)/([0-9]+)$', 2), 2, '0') || '-' || "
    "lpad(regexp_extract(" + _T + ", '^([0-9]+)/([0-9]+)/([0-9]+)$', 1), 2, '0') AS DATE) "
    "WHEN regexp_full_match(" + _T + ", '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN "
    "TRY_CAST(regexp_extract(" + _T + ", '^([0-9]+)-([0-9]+)-([0-9]+)$', 1) || '-' || "
    "lpad(regexp_extract(" + _T + ", '^([0-9]+)-([0-9]+)-([0-9]+)$', 2), 2, '0') || '-' || "
    "lpad(regexp_extract(" + _T + ", '^([0-9]+)-([0-9]+)-([0-9]+)$', 3), 2, '0') AS DATE) "
    "END - DATE '1970-01-01')::BIGINT * 86400")


def _duck(template: str, col: str) -> str:
    return template.replace("{c}", col).replace("{{", "{").replace("}}", "}")


#: The clean table in DuckDB SQL over a view ``inventory_raw``: a check of
#: :func:`clean_inventory` written independently in another engine.
CLEAN_INVENTORY_SQL = f"""
SELECT {_duck(DUCK_ID, 'store_id')} AS store_id,
       {_duck(DUCK_ID, 'product_id')} AS product_id,
       {_duck(DUCK_CATEGORY, 'category')} AS category,
       {_duck(DUCK_NORMALIZE, 'region')} AS region,
       CAST(inventory_level AS DOUBLE) AS inventory_level,
       CAST(units_sold AS DOUBLE) AS units_sold,
       CAST(units_ordered AS DOUBLE) AS units_ordered,
       CAST(demand_forecast AS DOUBLE) AS demand_forecast,
       CAST(price AS DOUBLE) AS price,
       CAST(discount AS BIGINT) AS discount,
       CAST(holiday_promotion AS BIGINT) AS holiday_promotion,
       CAST(competitor_pricing AS DOUBLE) AS competitor_pricing,
       {_duck(DUCK_NORMALIZE, 'seasonality')} AS seasonality,
       {_duck(DUCK_EPOCH, 'date')} AS date_timestamp
FROM inventory_raw
"""

#: Distinct raw dates and their epoch seconds.
DATE_TO_EPOCH_SQL = f"""
SELECT date AS date_text, {_duck(DUCK_EPOCH, 'date')} AS date_timestamp
FROM (SELECT DISTINCT date FROM inventory_raw)
"""

#: Distinct raw codes and their numeric ids.
EXTRACT_IDS_SQL = f"""
SELECT 'store_id' AS "column", store_id AS raw_value, {_duck(DUCK_ID, 'store_id')} AS id
FROM (SELECT DISTINCT store_id FROM inventory_raw)
UNION ALL
SELECT 'product_id', product_id, {_duck(DUCK_ID, 'product_id')}
FROM (SELECT DISTINCT product_id FROM inventory_raw)
"""

#: Distinct raw texts of the four text columns and their normalised form.
NORMALIZE_TEXT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {c} AS raw_value, {_duck(DUCK_NORMALIZE, c)} AS normalized "
    f"FROM (SELECT DISTINCT {c} FROM inventory_raw)"
    for c in ("category", "region", "weather_condition", "seasonality"))

#: Distinct raw category texts and their cleaned category.
CATEGORY_CLEANUP_SQL = f"""
SELECT category AS raw_value, {_duck(DUCK_CATEGORY, 'category')} AS category
FROM (SELECT DISTINCT category FROM inventory_raw)
"""


def date_to_epoch_table(raw: DataFrame) -> DataFrame:
    """Each distinct raw date text (null included) with its epoch seconds."""
    return (raw.select(F.col("date").alias("date_text")).distinct()
            .select("date_text", date_to_epoch(F.col("date_text")).alias("date_timestamp")))


def extract_ids_table(raw: DataFrame) -> DataFrame:
    """Each distinct raw store and product code with its numeric id."""
    codes = raw.select(F.col("store_id"), F.col("product_id")).unpivot(
        [], ["store_id", "product_id"], "column", "raw_value").distinct()
    return codes.select("column", "raw_value",
                        first_digit_run(F.col("raw_value")).alias("id"))


def normalize_text_table(raw: DataFrame) -> DataFrame:
    """Each distinct raw text of the four text columns with its normalised form."""
    cols = ["category", "region", "weather_condition", "seasonality"]
    texts = raw.select(*cols).unpivot([], cols, "column", "raw_value").distinct()
    return texts.select("column", "raw_value",
                        normalize_text(F.col("raw_value")).alias("normalized"))


def category_cleanup_table(raw: DataFrame) -> DataFrame:
    """Each distinct raw category text with its cleaned category."""
    return (raw.select(F.col("category").alias("raw_value")).distinct()
            .select("raw_value", clean_category(F.col("raw_value")).alias("category")))


def clean_category_expr(name: str):
    """The cleaned-category expression of column ``name``."""
    return clean_category(F.col(name)).alias(name)
