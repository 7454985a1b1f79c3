"""One category per product and one region per store.

Typos and gaps in the export would otherwise become feature levels of their own. The most frequent
value of a product or store stands in for all its rows. Values are counted before they are compared,
so a store with very many rows sends only a few counts to one task; the clean rows are then joined
with one row per product and per store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.operators.cleaning import CLEAN_INVENTORY_SQL

#: Each repaired column and whose it is.
OWNERS = {"category": "product_id", "region": "store_id"}


def most_frequent(clean: DataFrame, owner: str, column: str) -> DataFrame:
    """The most frequent ``column`` of every ``owner``, the first in code point order if several are.

    Null and empty text are no values; owners without any have no row.
    """
    counts = (clean.where(F.col(owner).isNotNull() & (F.col(column) != "")).groupBy(owner, column)
              .agg(F.count("*").alias("rows")))
    return counts.groupBy(owner).agg(F.min_by(column, F.struct(-F.col("rows"), column)).alias("usual"))


def repair_levels(clean: DataFrame) -> DataFrame:
    """Clean rows with their product's category and their store's region.

    Rows without a product or store, or whose product or store has no value at all, keep what they
    have. Every row stays, and repairing again changes nothing.
    """
    repaired = clean
    for column, owner in OWNERS.items():
        repaired = (repaired.join(most_frequent(clean, owner, column), owner, "left")
                    .withColumn(column, F.coalesce("usual", column)).drop("usual"))
    return repaired.select(*schemas.CLEAN_COLUMNS)


def _usual_sql(column: str, owner: str) -> str:
    return (f"SELECT {owner}, {column} AS usual FROM clean WHERE {owner} IS NOT NULL AND {column} <> '' "
            f"GROUP BY {owner}, {column} QUALIFY row_number() OVER (PARTITION BY {owner} ORDER BY count(*) DESC, {column}) = 1")


#: The repaired table in DuckDB SQL.
LEVEL_REPAIR_SQL = f"""
WITH clean AS ({CLEAN_INVENTORY_SQL}),
categories AS ({_usual_sql("category", "product_id")}),
regions AS ({_usual_sql("region", "store_id")})
SELECT clean.* REPLACE (coalesce(c.usual, category) AS category, coalesce(r.usual, region) AS region)
FROM clean LEFT JOIN categories c USING (product_id) LEFT JOIN regions r USING (store_id)
"""
