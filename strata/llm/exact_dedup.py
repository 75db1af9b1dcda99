"""Exact duplicates, found by merging sorted runs of text digests up a tree.

Every input partition gives one run: its digests in order, one row for each
distinct text.  In each round the runs whose numbers differ in one digit (base
``fan_in``) are merged, so after a few rounds one run is left, itself spread
over all partitions.  A text that fills a third of the corpus is thus one row
per run after the first step and never a group of rows in one task.  Digests
only merge where the texts' lengths and a second hash agree as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import stored, table, whole_text

RUNS = 256
FAN_IN = 16
_SAME_TEXT = ["digest", "n_bytes", "second_hash"]


def merge_runs(runs: DataFrame, n_runs: int, fan_in: int) -> DataFrame:
    """One row per distinct text with the largest id and the number of rows.

    ``runs`` has a ``run`` number below ``n_runs``, the columns that identify a
    text, ``doc_id`` and ``n_rows``.  The id travels in a struct, for which Spark
    merges by sorting, so each level merges sorted runs and can spill.
    """
    def merged(level: DataFrame) -> DataFrame:
        return (level.groupBy("run", *_SAME_TEXT)
                .agg(F.max(F.struct("doc_id")).alias("last"), F.sum("n_rows").alias("n_rows"))
                .select("run", *_SAME_TEXT, F.col("last.doc_id").alias("doc_id"), "n_rows"))

    level = merged(runs)
    while n_runs > 1:
        n_runs = -(-n_runs // fan_in)
        level = merged(level.withColumn("run", F.floor(F.col("run") / fan_in)))
    return level.drop("run")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     n_runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """Say for every row which row of its group of equal texts stays.

    Returns ``doc_id``, ``keep_id`` (the largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``; other columns of ``docs`` are ignored.  A NULL
    text equals the empty text.  A NULL id never displaces another id; a group
    of NULL ids keeps all its rows.  Rows equal in id and text share one verdict.
    """
    text = whole_text(text_column)
    digests = stored(docs.select(
        F.col(id_column).alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("n_bytes"), F.xxhash64(text).alias("second_hash"),
        F.pmod(F.spark_partition_id(), F.lit(n_runs)).cast("long").alias("run")), "digests")
    groups = merge_runs(digests.withColumn("n_rows", F.lit(1).cast("long")), n_runs, fan_in)
    # Most texts occur once and need no partner, so only true groups are joined back.
    repeated = groups.where("n_rows > 1").withColumnRenamed("doc_id", "last_id")
    return (digests.join(repeated, _SAME_TEXT, "left")
            .withColumn("keep_id", F.when(F.col("n_rows").isNull(), F.col("doc_id")).otherwise(F.col("last_id")))
            .select("doc_id", "keep_id", F.coalesce("n_rows", F.lit(1).cast("long")).alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with all its columns, less the rows that :func:`exact_duplicates` does not keep."""
    dropped = (exact_duplicates(docs, id_column, text_column).where(~F.col("kept"))
               .select(F.col("doc_id").alias("_dropped_id"), F.unhex("text_sha256").alias("_dropped_digest")))
    same = (docs[id_column].eqNullSafe(F.col("_dropped_id"))
            & (F.unhex(F.sha2(F.coalesce(docs[text_column].cast("string"), F.lit("")), 256)) == F.col("_dropped_digest")))
    return docs.join(dropped, same, "left_anti")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_duplicates(table(spark, folder, "documents"))
