"""Bounded, repeatable samples to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Of the values of ``crc32(id) mod FOLDS``, 0 is held out of every fit.
FOLDS = 5


def held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0


def sample_by_class(rows: DataFrame, label: str, per_class: int, doc_id: str = "doc_id") -> DataFrame:
    """About ``per_class`` fitting rows of every label (all, where there are fewer).

    Rows are picked by a hash of the id, so no class has to meet in one task.
    """
    rows = rows.where(~held_out(doc_id) & F.col(label).isNotNull())
    share = F.lit(0.0)
    for value, count in rows.groupBy(label).count().collect():
        share = F.when(F.col(label) == value, min(1.0, per_class / count)).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(doc_id, F.lit("fit")), F.lit(1_000_000)) < share * 1_000_000)
