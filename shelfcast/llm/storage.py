"""Intermediate tables in the shared folder, so that lost executors lose no work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.session import fresh_tag, workspace


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` under the folder in ``spark.checkpoint.dir`` and read it back."""
    path = workspace(df.sparkSession, "steps", fresh_tag())
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
