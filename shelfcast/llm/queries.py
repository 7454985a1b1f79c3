"""The operators applied to whole tables: ``documents``, ``embeddings``, ``pages`` and others.

Each function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (blocklist, bpe, decontamination, language_id, license_scan, main_text, manifest, near_dedup,
                           phrases, sharding, topk_search, toxicity, url_filter)

#: Rank file in the folder that TOKENIZER_DIR names.
RANKS = "byte_bpe_50k.tiktoken"


#: Rows sent to Python at a time. Each holds a whole text, so Spark's 10,000 would be too many.
TEXTS_AT_ONCE = 500


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of texts or vectors. The session then sends fewer rows to Python at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)
    return spark.read.parquet(f"{root}/{name}.parquet")


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every vector whose id is divisible by 20."""
    return topk_search.top_k(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_dedup.near_duplicates(table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every place in a document that holds a benchmark item."""
    return decontamination.contaminated_places(table(spark, root, "documents"),
                                               table(spark, root, "benchmark"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity.toxicity_scores(table(spark, root, "documents"), table(spark, root, "labels"))


def judged_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, by the rules and the published block list."""
    pages = table(spark, root, "pages")
    return url_filter.judge_urls(pages, blocklist.blocked_hosts(pages, table(spark, root, "host_blocklist")))


def block_list_effects(spark: SparkSession, root: str) -> DataFrame:
    """How many pages each listed host affects, and how many only it does."""
    return blocklist.affected_pages(table(spark, root, "pages"), table(spark, root, "host_blocklist"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place in eight shuffled shards."""
    return sharding.shard_assignment(table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document."""
    return language_id.document_languages(table(spark, root, "documents"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence wording in each document."""
    return license_scan.license_notices(table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of each document's encoding."""
    return bpe.token_digests(table(spark, root, "documents"), ranks_path())


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep together most."""
    return phrases.collocations(table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.main_texts(table(spark, root, "pages"))


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Each document's proof in the Merkle manifest of the table.

    Every third document is checked with its text lower-cased, which must not pass for the stored one.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return manifest.merkle_proofs(table(spark, root, "documents"),
                                  F.when(changed, F.translate("text", capitals, capitals.lower())))
