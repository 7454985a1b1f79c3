"""Classes of linked documents, by passing smallest labels along links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.storage import stored


def connected_classes(links: DataFrame) -> DataFrame:
    """``doc`` and ``class`` (its smallest member) of every document in ``links`` (a, b).

    Each round points both ends of a link at the smaller of their labels, then lets every
    label follow its own label, so paths shorten by half a round. It ends when no label
    changes. Sums and minima are taken before the shuffle, so a document with very many
    links is no single task's burden.
    """
    edges = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"),
                                                            F.col("a").alias("b")))
    labels = stored(edges.groupBy(F.col("a").alias("doc"))
                    .agg(F.min("b").alias("other"))
                    .select("doc", F.least("doc", "other").alias("class")))
    while True:
        near = (edges.join(labels.select(F.col("doc").alias("b"), "class"), "b")
                .groupBy(F.col("a").alias("doc")).agg(F.min("class").alias("near")))
        better = labels.join(near, "doc").select("doc", F.col("class").alias("old"),
                                                 F.least("class", "near").alias("class"))
        jump = labels.select(F.col("doc").alias("class"), F.col("class").alias("further"))
        moved = stored(better.join(jump, "class").select(
            "doc", "old", F.least("class", "further").alias("class")))
        labels = moved.select("doc", "class")
        if moved.where("class <> old").isEmpty():
            return labels
