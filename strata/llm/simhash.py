"""Near duplicates by SimHash, searched with a generalised pigeonhole filter.

Two fingerprints within ``distance`` bits must agree closely on some part of
the bits: if part *i* gets threshold t_i and the thresholds add up to
``distance - parts + 1``, at least one part differs in at most t_i bits (-1
leaves a part out).  The search uses this in five steps:

1. Count over all fingerprints how bits move together, and line them up so that
   correlated bits fall into the same part.
2. Count how often each value of each 8-bit unit occurs.  From these counts
   follows how many candidates a value would meet in a part at each threshold.
3. For every fingerprint, dynamic programming picks the thresholds that promise
   the fewest probes and candidates: parts with a common value are left out,
   selective parts are searched more widely.
4. Every fingerprint is filed under its own value of each part, and looks for others
   where its thresholds say so.  A bucket holds those filed under a value and those
   that look there, and verifies the full distance between the two.  Values that nobody
   looks for cost nothing.  A bucket returns links that connect what it holds, not all
   pairs; large buckets are cut into blocks.
5. Connected components of the links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import component_roots
from strata.llm.tables import stored, table

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BLOCK_ROWS = 4096
_UNITS, _UNIT_BITS = 8, 8
_CHUNK = 1 << 16
# Cost of comparing one candidate, in units of sending one probe through a shuffle.
_CANDIDATE_COST = 0.02


# -- fingerprints ----------------------------------------------------------------

def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased (A-Z) text's word shingles as a signed 64-bit number.

    A bit is set if more than half of the shingles' hashes have it.  A text with
    fewer words is one shingle; a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for start in range(0, total, _CHUNK):
        part = words[start:start + _CHUNK + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size)), strict=False))
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    @F.pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       of_text(F.col(text_column).cast("string")).alias("bits"), _text_hash(F.col(text_column)).alias("text_hash"))


def _text_hash(text: Column) -> Column:
    """Tells apart rows that share an id."""
    return F.xxhash64(text.cast("string"))


# -- bit order and candidate counts ------------------------------------------------

def _bit_matrix(bits: np.ndarray) -> np.ndarray:
    return np.unpackbits(bits.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _unit_values(bits: np.ndarray, order: list[int]) -> np.ndarray:
    """The fingerprints' bits in the given order, as eight 8-bit units."""
    return np.packbits(_bit_matrix(bits)[:, order], axis=1, bitorder="little")


def _summed(prints: DataFrame, count, length: int) -> np.ndarray:
    """Sum a fixed-length vector of counts over all fingerprints; only its ``length`` sums reach the driver."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, np.int64)
        for batch in batches:
            total += count(batch.column(0).to_numpy(zero_copy_only=False))
        yield pa.record_batch({"at": np.arange(length), "n": total})

    result = np.zeros(length)
    for at, n in prints.select("bits").mapInArrow(partial, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        result[at] = n
    return result


def correlated_order(together: np.ndarray, n: float) -> list[int]:
    """Line up 64 bits so that each unit collects the bits that move together.

    ``together[i, j]`` counts the fingerprints with both bits set, out of ``n``.
    """
    share = together / max(n, 1)
    mean = share.diagonal()
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    strength = np.abs(share - np.outer(mean, mean)) / np.outer(spread, spread)
    np.fill_diagonal(strength, 0)
    free, order = set(range(64)), []
    while free:
        unit = [max(sorted(free), key=lambda b: strength[b, sorted(free)].sum())]
        free.remove(unit[0])
        while len(unit) < _UNIT_BITS:
            unit.append(max(sorted(free), key=lambda b: strength[b, unit].sum()))
            free.remove(unit[-1])
        order += unit
    return order


def _distance_shares(histogram: np.ndarray, distance: int) -> np.ndarray:
    """[unit, value, d]: share of fingerprints whose unit differs from the value in exactly d bits."""
    values = np.arange(1 << _UNIT_BITS)
    apart = np.bitwise_count(values[:, None] ^ values[None, :])
    share = histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1)
    return np.stack([share @ (apart == d) for d in range(distance + 1)], axis=2)


def _masks(width: int, radius: int) -> np.ndarray:
    """All numbers of ``width`` bits with at most ``radius`` bits set, 0 first."""
    found = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    return np.array(found, np.uint64)


def allocate(costs: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Cheapest thresholds per row with the given sum, and their cost.

    ``costs[row, part, t + 1]`` is the cost of threshold t (from -1) in a part.
    """
    rows, parts, choices = costs.shape
    budget = total + parts  # thresholds counted from 0
    best = np.full((rows, budget + 1), np.inf)
    best[:, 0] = 0
    picked = np.zeros((parts, rows, budget + 1), np.int64)
    for part in range(parts):
        after = np.full_like(best, np.inf)
        for t in range(min(choices, budget + 1)):
            cost = best[:, :budget + 1 - t] + costs[:, part, t, None]
            better = cost < after[:, t:]
            after[:, t:] = np.where(better, cost, after[:, t:])
            picked[part][:, t:][better] = t
        best = after
    left, thresholds = np.full(rows, budget), np.zeros((rows, parts), np.int64)
    for part in reversed(range(parts)):
        t = picked[part][np.arange(rows), left]
        thresholds[:, part], left = t - 1, left - t
    return thresholds, best[:, budget]


class ProbePlan:
    """The bit order, the parts and the counts from which thresholds are chosen."""

    def __init__(self, order: list[int], histogram: np.ndarray, n: float, distance: int):
        self.order, self.n, self.distance = order, n, distance
        self.shares = _distance_shares(histogram, distance)
        average = np.einsum("uv,uvd->ud", histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1), self.shares)
        # Fewer, wider parts pay off as the corpus grows: compare by expected cost.
        options = [np.array_split(np.arange(_UNITS), m) for m in range(1, min(distance + 1, _UNITS) + 1)]
        self.parts = min(options, key=lambda parts: allocate(self._costs(average[None], parts), distance - len(parts) + 1)[1][0])

    def _costs(self, shares: np.ndarray, parts: list[np.ndarray]) -> np.ndarray:
        """[row, part, t + 1] from the units' distance shares [row, unit, d], taken as independent."""
        costs = np.zeros((len(shares), len(parts), self.distance + 2))
        for i, units in enumerate(parts):
            exact = shares[:, units[0]]
            for u in units[1:]:
                exact = np.stack([sum(exact[:, k] * shares[:, u, d - k] for k in range(d + 1))
                                  for d in range(self.distance + 1)], axis=1)
            width = len(units) * _UNIT_BITS
            probes = np.cumsum([comb(width, t) for t in range(self.distance + 1)])
            costs[:, i, 1:] = probes + _CANDIDATE_COST * self.n * exact.cumsum(axis=1)
        return costs

    def probes(self, bits: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool, np.ndarray]]:
        """Part number, part values, the rows they come from, whether these look there, and which are filed there."""
        units = _unit_values(bits, self.order)
        thresholds, _ = allocate(self._costs(self.shares[np.arange(_UNITS), units], self.parts),
                                 self.distance - len(self.parts) + 1)
        for i, part in enumerate(self.parts):
            values = sum(units[:, u].astype(np.uint64) << np.uint64(_UNIT_BITS * k) for k, u in enumerate(part))
            for t in range(-1, self.distance + 1):
                rows = np.flatnonzero(thresholds[:, i] == t)
                if len(rows):
                    masks = _masks(len(part) * _UNIT_BITS, max(t, 0))
                    yield i, (values[rows, None] ^ masks).ravel(), np.repeat(rows, len(masks)), t >= 0, np.tile(masks == 0, len(rows))


def probe_plan(prints: DataFrame, distance: int) -> ProbePlan:
    """Two counting passes over all fingerprints (``bits``)."""
    def pairs(bits: np.ndarray) -> np.ndarray:
        ones = _bit_matrix(bits).astype(np.float64)
        return (ones.T @ ones).astype(np.int64).ravel()

    n = prints.count()
    order = correlated_order(_summed(prints, pairs, 64 * 64).reshape(64, 64), n)

    def units(bits: np.ndarray) -> np.ndarray:
        at = _unit_values(bits, order).astype(np.int64) + 256 * np.arange(_UNITS)
        return np.bincount(at.ravel(), minlength=256 * _UNITS)

    return ProbePlan(order, _summed(prints, units, 256 * _UNITS).reshape(_UNITS, 256), n, distance)


# -- links ---------------------------------------------------------------------------

def connecting_links(lookers: np.ndarray, filed: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Fingerprints linked within ``distance`` bits, one of ``lookers`` and one of ``filed`` each: enough to connect what is connected."""
    # Of a signed number, numpy counts the bits of the absolute value.
    sides, links = [lookers.view(np.uint64), filed.view(np.uint64)], []
    while len(sides[0]) and len(sides[1]):
        front, sides[0] = [(0, sides[0][0])], sides[0][1:]
        while front:
            side, at = front.pop()
            other = sides[1 - side]
            near = np.bitwise_count(other ^ at) <= distance
            if near.any():
                found = other[near]
                links += [(int(at), int(f)) for f in found]
                front += [(1 - side, f) for f in found]
                sides[1 - side] = other[~near]
    return links


def _cells(blocks: Column) -> Column:
    """Where a probe of a large bucket goes: lookers and filed ones are cut into blocks, and every two blocks meet in a cell."""
    def own(count: Column) -> Column:
        return F.pmod(F.xxhash64("bits"), count)

    def upto(count: Column) -> Column:
        return F.sequence(F.lit(0).cast("long"), count - 1)

    looks = F.transform(upto(blocks["filed"]), lambda j: F.struct(own(blocks["lookers"]).alias("i"), j.alias("j"), F.lit(True).alias("looks"), F.lit(False).alias("filed")))
    files = F.transform(upto(blocks["lookers"]), lambda i: F.struct(i.alias("i"), own(blocks["filed"]).alias("j"), F.lit(False).alias("looks"), F.lit(True).alias("filed")))
    none = F.filter(files, lambda _: F.lit(False))
    cells = F.concat(F.when(F.col("looks"), looks).otherwise(none), F.when(F.col("filed"), files).otherwise(none))
    return F.when((blocks["lookers"] > 0) & (blocks["filed"] > 0), cells)


def candidate_buckets(prints: DataFrame, distance: int = MAX_DISTANCE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The fingerprints to compare: each row's ``lookers`` with its ``filed`` ones."""
    plan = probe_plan(prints, distance)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False)
            for part, values, rows, looks, filed in plan.probes(bits):
                yield pa.record_batch({"part": np.full(len(rows), part, np.int32), "value": values.view(np.int64), "bits": bits[rows],
                                       "looks": np.full(len(rows), looks), "filed": filed})

    probes = stored(prints.select("bits").mapInArrow(probe, "part int, value long, bits long, looks boolean, filed boolean"), "probes")
    large = (probes.groupBy("part", "value").agg(F.count("*").alias("n"), F.count_if("looks").alias("lookers"), F.count_if("filed").alias("filed"))
             .where(F.col("n") > block_rows)
             .select("part", "value", F.struct(*(F.ceil(F.col(c) / block_rows).alias(c) for c in ("lookers", "filed"))).alias("blocks")))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j"), "looks", "filed"))
    return (probes.join(large, ["part", "value"], "left")
            .select("part", "value", "bits", F.explode(F.when(F.col("blocks").isNull(), whole).otherwise(_cells(F.col("blocks")))).alias("cell"))
            .groupBy("part", "value", "cell.i", "cell.j")
            .agg(F.collect_list(F.when(F.col("cell.looks"), F.col("bits"))).alias("lookers"),
                 F.collect_list(F.when(F.col("cell.filed"), F.col("bits"))).alias("filed"))
            .where((F.size("lookers") > 0) & (F.size("filed") > 0))
            .where((F.size("lookers") + F.size("filed") > 2) | (F.col("lookers")[0] != F.col("filed")[0]))
            .select("lookers", "filed"))


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits.

    ``prints`` has one row per distinct fingerprint (``bits``).
    """
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for column in ("lookers", "filed"):
                lists = batch.column(column)
                bits = lists.values.to_numpy(zero_copy_only=False)
                ends = lists.offsets.to_numpy()
                sides.append([bits[start:end] for start, end in zip(ends[:-1], ends[1:], strict=True)])
            links = [link for lookers, filed in zip(*sides, strict=True) for link in connecting_links(lookers, filed, distance)]
            at = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch({"a": at[:, 0], "b": at[:, 1]})

    return candidate_buckets(prints, distance, block_rows).mapInArrow(verify, "a long, b long").where("a <> b")


def _grouped(docs: DataFrame, id_column: str, text_column: str, shingle_words: int, distance: int) -> DataFrame:
    """``doc_id``, ``bits``, ``text_hash`` and ``component_id`` of every row."""
    found = stored(with_fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    prints = stored(found.groupBy("bits").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = component_roots(fingerprint_links(prints, distance))
    linked = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    least = (linked.join(prints, linked["node"] == prints["bits"]).groupBy("root")
             .agg(F.min("least").alias("component_id")))
    groups = (prints.join(linked.join(least, "root"), prints["bits"] == F.col("node"), "left")
              .select("bits", F.coalesce("component_id", "least").alias("component_id")))
    return found.join(groups, "bits")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id in the group; other columns are
    ignored.  NULL and blank texts have fingerprint zero and are linked like any
    other.  Rows without an id link others too; their component is NULL if no row
    of the group has an id.  Rows that share an id are grouped by their own texts.
    """
    return (_grouped(docs, id_column, text_column, shingle_words, distance)
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with all its columns, keeping the smallest id of each group; rows without an id stay."""
    dropped = (_grouped(docs, id_column, text_column, SHINGLE_WORDS, MAX_DISTANCE).where("component_id <> doc_id")
               .select(F.col("doc_id").alias("_dropped_id"), F.col("text_hash").alias("_dropped_text")))
    same = (docs[id_column].cast("long") == F.col("_dropped_id")) & (_text_hash(docs[text_column]) == F.col("_dropped_text"))
    return docs.join(dropped, same, "left_anti")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return near_duplicates(table(spark, folder, "documents"))
