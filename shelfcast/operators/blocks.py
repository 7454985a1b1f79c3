"""Binary-column detection and nominal blocks of a feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.names import quoted

SEP = "___"
#: Columns of a feature table that are not model features.
NON_FEATURES = ("row_id", "split", "fold", "objetivo")


def feature_columns(df: DataFrame) -> list[str]:
    """Model feature columns in table order."""
    return [c for c in df.columns if c not in NON_FEATURES]


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]


def _flags(df: DataFrame, cols: list[str] | None) -> DataFrame:
    cols = cols if cols is not None else double_columns(df)
    structs = [F.struct(F.lit(i).alias("place"), F.lit(c).alias("column"),
                        (F.count_if(F.col(quoted(c)).isNotNull() & ~F.col(quoted(c)).isin(0.0, 1.0)) == 0)
                        .alias("is_binary")) for i, c in enumerate(cols)]
    return df.agg(F.array(*structs).alias("_r")).select(F.inline("_r"))


def binary_flags(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(column, is_binary): true when every non-null value is 0 or 1, so an
    all-null column counts as binary. One scan for all columns."""
    return _flags(df, cols).select("column", "is_binary")


def dummy_layout(df: DataFrame) -> DataFrame:
    """(block, position, column, block_size) of every 0/1 column named ``block___level``."""
    in_block = Window.partitionBy("block")
    return (_flags(df, None).where(F.col("is_binary") & F.contains("column", F.lit(SEP)))
            .withColumn("block", F.substring_index("column", SEP, 1))
            .select("block", F.row_number().over(in_block.orderBy("place")).alias("position"), "column",
                    F.count("*").over(in_block).alias("block_size")))


def nominal_blocks(df: DataFrame) -> DataFrame:
    """(block, position, column) of the nominal blocks."""
    return dummy_layout(df).select("block", "position", "column")


def drop_baseline_dummies(df: DataFrame) -> DataFrame:
    """(position, feature) of the model features. A block's first column follows from its
    others, so it is left out."""
    features = df.sparkSession.createDataFrame(list(enumerate(feature_columns(df))), "place int, feature string")
    implied = dummy_layout(df).where("position = 1 and block_size > 1").select(F.col("column").alias("feature"))
    return features.join(implied, "feature", "left_anti").select(
        F.row_number().over(Window.orderBy("place")).alias("position"), "feature")


def model_features(df: DataFrame) -> list[str]:
    """The features of :func:`drop_baseline_dummies`, in order."""
    return [row.feature for row in drop_baseline_dummies(df).orderBy("position").collect()]
