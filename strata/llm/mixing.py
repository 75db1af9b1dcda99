"""Mix sources in the proportions of their target weights, by Pfair scheduling.

Each source is cut into blocks of equally many rows.  With a target weight w,
its j-th block is released at slot floor((j - 1) / w) and due by slot
ceil(j / w).  Giving every slot to the released block that is due first keeps
every source within one block of its target at every point of the mix.

Weights are whole shares, so the pattern repeats after as many slots as there
are shares.  Only this pattern is worked out slot by slot; its length depends on
the shares, not on the data.  Every row then finds its slot by arithmetic and a
join with the pattern.  When a source runs out, a new pattern starts for those
that are left, so the mix holds every row.
"""

from __future__ import annotations

import heapq
import re
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import stored, table

BLOCK_ROWS = 64
SHARES = 1000
BUCKET_ROWS = 2_000
_NO_SOURCE = ""


def pfair_pattern(shares: dict[str, int]) -> list[str]:
    """The source of each slot over one period of ``sum(shares)`` slots."""
    total = sum(shares.values())
    releases = sorted(((j * total // share, -(-(j + 1) * total // share), source)
                       for source, share in shares.items() for j in range(share)))
    pattern, due, at = [], [], 0
    for slot in range(total):
        while at < len(releases) and releases[at][0] <= slot:
            heapq.heappush(due, releases[at][1:])
            at += 1
        pattern.append(heapq.heappop(due)[1])
    return pattern


def phases(blocks: dict[str, int], shares: dict[str, int]) -> list[tuple]:
    """Slots for all blocks: one entry per source and place in the period of each phase.

    An entry is (source, first block of the phase, end block, share, place,
    first slot of the phase, period, slot in the period).  A phase ends with the
    last block of the source that runs out first; one that is shorter than its
    period lists only the slots it reaches.
    """
    done, start, entries = dict.fromkeys(blocks, 0), 0, []
    while left := {s: n - done[s] for s, n in blocks.items() if n > done[s]}:
        active = {s: shares[s] for s in left}
        pattern = pfair_pattern(active)
        slots: dict[str, list[int]] = {s: [] for s in active}
        for slot, source in enumerate(pattern):
            slots[source].append(slot)
        length = 1 + min((n - 1) // active[s] * len(pattern) + slots[s][(n - 1) % active[s]] for s, n in left.items())
        periods, rest = divmod(length, len(pattern))
        for source, share in active.items():
            end = done[source] + periods * share + sum(slot < rest for slot in slots[source])
            if end > done[source]:
                entries += [(source, done[source], end, share, place, start, len(pattern), slot)
                            for place, slot in enumerate(slots[source]) if slot < length]
            done[source] = end
        start += length
    return entries


def square_root_shares(rows: dict[str, int], total: int = SHARES) -> dict[str, int]:
    """Shares in proportion to the square root of each source's size: large sources are toned down, none vanishes."""
    roots = {s: n ** 0.5 for s, n in rows.items()}
    scale = total / max(sum(roots.values()), 1)
    return {s: max(1, round(r * scale)) for s, r in roots.items()}


def _source(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(_NO_SOURCE))


def mix(docs: DataFrame, weights: dict[str, int] | None = None, id_column: str = "doc_id",
        source_column: str = "source", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Give every row its place in the mix.

    Returns ``doc_id``, ``source``, ``block`` (number within the source, from 0),
    ``slot`` (the block's place in the mix, from 0) and ``position`` (the row's
    place within its source).  Reading blocks by ``slot`` follows the weights:
    whole shares per source, by default from :func:`square_root_shares`; a source
    without a weight gets one share.  Within a source, rows come in hash order.
    NULL sources count as one source named ''.  Repeated rows each get a place.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), _source(source_column).alias("source"))
    # A source's rows are numbered within hash buckets of bounded size, so a
    # source with a third of all rows is spread over as many tasks as it needs.
    order = F.xxhash64("doc_id")
    buckets = max(1, docs.count() // BUCKET_ROWS)
    rows = stored(rows.withColumn("bucket", F.pmod(order, F.lit(buckets))), "mix-rows")
    sizes = rows.groupBy("source", "bucket").agg(F.count("*").alias("n"))
    before = F.expr("coalesce(sum(n) OVER (PARTITION BY source ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)")
    offsets = sizes.select("source", "bucket", before.alias("offset"))
    # One row per source reaches the driver.
    counts = {r["source"]: r["n"] for r in sizes.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    shares = square_root_shares(counts) if weights is None else {s: weights.get(s, 1) for s in counts}
    pattern = docs.sparkSession.createDataFrame(
        phases({s: -(-n // block_rows) for s, n in counts.items()}, shares),
        "source string, first long, end long, share long, place long, start long, period long, pattern_slot long")
    numbered = (rows.withColumn("at", F.expr("row_number() OVER (PARTITION BY source, bucket ORDER BY xxhash64(doc_id), doc_id)"))
                .join(offsets, ["source", "bucket"])
                .withColumn("position", F.col("offset") + F.col("at") - 1)
                .withColumn("block", F.floor(F.col("position") / block_rows)))
    phase = pattern.select("source", "first", "end", "share", "start", "period").distinct()
    placed = (numbered.join(F.broadcast(phase), "source").where("block >= first and block < `end`")
              .withColumn("place", F.expr("(block - first) % share")))
    return (placed.join(F.broadcast(pattern.select("source", "first", "place", "pattern_slot")), ["source", "first", "place"])
            .select("doc_id", "source", "block",
                    F.expr("start + (block - first) div share * period + pattern_slot").alias("slot"), "position"))


def in_mix_order(docs: DataFrame, weights: dict[str, int] | None = None, id_column: str = "doc_id",
                 source_column: str = "source", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All rows and columns of ``docs``, sorted by their place in the mix."""
    places = (mix(docs, weights, id_column, source_column, block_rows)
              .groupBy("doc_id").agg(F.min(F.struct("slot", "position")).alias("_mix_place"))
              .withColumnRenamed("doc_id", "_mix_id"))
    return (docs.join(places, docs[id_column].eqNullSafe(places["_mix_id"]))
            .orderBy("_mix_place").drop("_mix_id", "_mix_place"))


def with_mix_position(mixed: DataFrame) -> DataFrame:
    """Rows read from the Parquet files of one sorted write, with their place in its order as ``mix_position`` (from 0).

    Spark reads large files first and splits them, so the order of the rows read
    says nothing.  The files' names are numbered in the order of the write.
    """
    rows = mixed.select("*", F.col("_metadata.file_name").alias("_mix_file"), F.col("_metadata.row_index").alias("_mix_row"))
    # One row per file reaches the driver.
    files = sorted(((r["_mix_file"], r["n"]) for r in rows.groupBy("_mix_file").agg(F.count("*").alias("n")).collect()),
                   key=lambda file: [int(n) for n in re.search(r"^part-(\d+)-.*-c(\d+)\.", file[0]).groups()])
    starts = accumulate((n for _, n in files), initial=0)
    offsets = mixed.sparkSession.createDataFrame([(name, start) for (name, _), start in zip(files, starts, strict=False)],
                                                 "_mix_file string, _mix_start long")
    return (rows.join(F.broadcast(offsets), "_mix_file").withColumn("mix_position", F.col("_mix_start") + F.col("_mix_row"))
            .drop("_mix_file", "_mix_row", "_mix_start"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix of all sources."""
    return mix(table(spark, folder, "documents"))
