"""Table access: Parquet tables by name and headed CSV folders.

Tables are read with their declared schema where one exists, so a column
stored with a narrower type (an int written as int32, say) is widened by the
reader rather than guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast import schemas
from shelfcast.session import apply_defaults

DECLARED = {
    "inventory_raw": schemas.RAW_SCHEMA,
    "inventory_incoming": schemas.INCOMING_SCHEMA,
    "model_predictions": schemas.PREDICTIONS_SCHEMA,
    "model_weights": schemas.WEIGHTS_SCHEMA,
}


#: Text standing for null in written CSV (clean text is lower case, so the
#: capital N cannot occur in it).
NULL_MARK = "\\N"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under folder ``root`` with the columns and types it is stored with."""
    apply_defaults(spark)
    return spark.read.parquet(table_path(root, name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``root``, cast to its declared schema."""
    df = stored_table(spark, root, name)
    schema = DECLARED.get(name)
    if schema is None:
        return df
    return conform(df, schema)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, each cast to its declared type."""
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a headed CSV folder.

    Null is written as ``\\N`` and empty text as a quoted empty string, so that
    a read with :func:`read_csv` tells them apart (Spark's reader would take a
    bare or quoted empty field for null).
    """
    (df.write.mode("overwrite")
     .option("header", True)
     .option("nullValue", NULL_MARK)
     .option("escapeQuotes", True)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder with a declared schema (no inference)."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("multiLine", True)
            .option("nullValue", NULL_MARK)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))
