"""Build a tokenised training corpus from raw documents.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; it is written as
Parquet and read back before the next stage starts, so a failed stage can be rerun alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import byte_bpe, exact_dedup, mixing, simhash, toxicity
from strata.llm.tables import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that a classifier trained on the folder's labels calls toxic."""
    return toxicity.without_toxic(docs, table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked."""
    return simhash.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sort all documents so that every stretch holds the sources in their target proportions."""
    return mixing.in_mix_order(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and its place in the mix; training reads them by ``mix_position``."""
    return byte_bpe.tokenize(mixing.with_mix_position(docs), byte_bpe.read_ranks(), kept=("mix_position",))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
