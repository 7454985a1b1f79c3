"""Transfers that cover shortfalls from stores with more stock than they need.

Per product, the amounts that stores can spare are laid end to end, largest first, and so are the
amounts that stores lack. Where two stretches overlap, units go from one store to the other. All
starts of stretches cut the line into pieces with one sender and one receiver each, so the pieces
follow from one ordered pass; stores are never compared pair by pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def spare_and_lacking(stock: DataFrame) -> DataFrame:
    """Whole ``units`` that each store can spare or ``lacks`` of a product.

    A forecast below 0 needs nothing. Lacking amounts are rounded up, spare ones down; stores
    without a stock figure or a forecast take no part.
    """
    over = F.col("inventory_level") - F.greatest("yhat", F.lit(0.0))
    units = F.when(over < 0, F.ceil(-over)).otherwise(F.floor(over))
    return (stock.where("inventory_level is not null and yhat is not null")
            .select("product_id", "store_id", (over < 0).alias("lacks"), units.alias("units")).where("units > 0"))


def stock_transfers(stock: DataFrame) -> DataFrame:
    """``units`` of every product that go ``from_store`` ``to_store``.

    ``stock`` has one row per store and product with ``inventory_level`` and ``yhat``. No store sends
    more than it can spare or gets more than it lacks.
    """
    line = Window.partitionBy("product_id", "lacks").orderBy(F.desc("units"), "store_id")
    stretches = spare_and_lacking(stock).withColumn("start", F.sum("units").over(line) - F.col("units"))
    lacks = F.col("lacks")
    cuts = stretches.groupBy("product_id", "start").agg(
        F.max(F.when(~lacks, F.col("store_id"))).alias("sender"), F.max(F.when(lacks, F.col("store_id"))).alias("receiver"),
        F.sum(F.when(lacks, 0).otherwise(F.col("units"))).alias("spare"), F.sum(F.when(lacks, F.col("units")).otherwise(0)).alias("lacking"))
    product = Window.partitionBy("product_id")
    along = product.orderBy("start")
    moved = F.least(F.sum("spare").over(product), F.sum("lacking").over(product))
    pieces = cuts.select(
        "product_id", F.last("sender", ignorenulls=True).over(along).alias("from_store"),
        F.last("receiver", ignorenulls=True).over(along).alias("to_store"),
        (F.least(F.lead("start").over(along), moved) - F.col("start")).alias("units"))
    return pieces.where("units > 0")
