"""Near duplicates by shared word shingles: MinHash bands, odd sketches and an exact check.

1. Every distinct set of shingles gets MinHash samples.  Sets that agree on all
   samples of a band are candidates.  There are as many bands as it takes for a
   pair at the wanted similarity to meet with all but ``MISS`` certainty.
2. The samples are also folded into an odd sketch, a bitmap in which each sample
   flips one bit.  Where two sketches differ, samples differ, so the population
   count of their XOR tells how similar the sets are.  Candidates whose sketches
   differ in more bits than similar sets ever do are dropped.
3. What is left forms small clusters.  Their texts are read again, and shared
   shingles counted on the full sets decide which documents are linked.

Buckets and clusters report links that connect their members, never all pairs, and
large ones are cut into blocks that different tasks compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import block_pairs, component_roots, connecting_links
from strata.llm.tables import stored, table
from strata.operators.joins import lookup_join

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BAND_ROWS = 6
SKETCH_BITS = 512
# Chance to miss one pair at exactly the wanted similarity, in the bands and again in the sketches.
MISS = 1e-9
BLOCK_ROWS = 4096
BLOCK_SHINGLES = 2_000_000
_CHUNK = 512
_MIX = np.uint64(0x9E3779B97F4A7C15)


# -- sets and sketches -------------------------------------------------------------

def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of the lower-cased (A-Z) text.

    A text with fewer words is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    size = min(shingle_words, len(words))
    of_word = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        hashes = _mixed(hashes + of_word[i:i + len(hashes)])
    return np.unique(hashes)


class Sketcher:
    """MinHash band keys and odd sketches for one wanted similarity."""

    def __init__(self, similarity: float, band_rows: int = BAND_ROWS, sketch_bits: int = SKETCH_BITS, miss: float = MISS):
        self.band_rows, self.sketch_bits = band_rows, sketch_bits
        self.bands = ceil(log(miss) / log(1 - similarity ** band_rows)) if similarity < 1 else 1
        self.samples = self.bands * band_rows
        rng = np.random.default_rng(42)
        self._factors = rng.integers(1 << 31, size=self.samples, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self._offsets = rng.integers(1 << 32, size=self.samples, dtype=np.uint32)
        self.max_differing_bits = self._most_differing_bits(similarity, miss)

    def _most_differing_bits(self, similarity: float, miss: float) -> int:
        """Bits in which the sketches of two sets this similar differ at most, but for a chance of ``miss``."""
        n, k, counts = self.sketch_bits, self.samples, np.arange(self.sketch_bits + 1)
        odd, total = (counts == 0).astype(float), np.zeros(n + 1)
        for differing in range(k + 1):
            total += comb(k, differing) * (1 - similarity) ** differing * similarity ** (k - differing) * odd
            for _ in range(2):  # a sample that differs flips one bit in either sketch
                up, down = odd * (n - counts) / n, odd * counts / n
                odd = np.concatenate([[0], up[:-1]]) + np.concatenate([down[1:], [0]])
        above = total[::-1].cumsum()[::-1]
        return int(np.flatnonzero(above > miss).max())

    def sketch(self, hashes: np.ndarray) -> tuple[np.ndarray, bytes]:
        """The band keys and the odd sketch of a set that is not empty."""
        values, least = (hashes >> np.uint64(32)).astype(np.uint32), np.full(self.samples, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(values), _CHUNK):
            np.minimum(least, (values[start:start + _CHUNK, None] * self._factors + self._offsets).min(axis=0), out=least)
        at = np.arange(self.samples, dtype=np.uint64)
        marked = _mixed(least + (at << np.uint64(32)))
        keys = np.zeros(self.bands, np.uint64)
        for column in marked.reshape(self.bands, self.band_rows).T:
            keys = _mixed(keys + column)
        odd = np.bincount((marked % np.uint64(self.sketch_bits)).astype(np.int64), minlength=self.sketch_bits) & 1
        return keys.view(np.int64), np.packbits(odd.astype(np.uint8)).tobytes()


def _text_hash(column: str) -> Column:
    """Finds a row's text again, also where rows share an id."""
    return F.xxhash64(F.col(column).cast("string"))


def _sketched(rows: DataFrame, sketcher: Sketcher, shingle_words: int) -> DataFrame:
    """Per row its set's size and digest, and for sets with a shingle the band keys and the sketch."""
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys, bitmaps = [], [], [], []
            for text in batch.column("text"):
                hashes = shingle_set(text.as_py(), shingle_words)
                band_keys, bitmap = sketcher.sketch(hashes) if len(hashes) else (None, None)
                sizes.append(len(hashes))
                digests.append(xxhash.xxh3_128_digest(hashes.tobytes()))
                keys.append(band_keys)
                bitmaps.append(bitmap)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"),
                "n_shingles": pa.array(sizes, pa.int64()), "set_id": pa.array(digests, pa.binary()),
                "band_keys": pa.array(keys, pa.list_(pa.int64())), "sketch": pa.array(bitmaps, pa.binary())})

    return rows.mapInArrow(sketches, "doc_id long, text_hash long, n_shingles long, set_id binary, "
                                     "band_keys array<long>, sketch binary")


# -- candidates ----------------------------------------------------------------------

def candidate_links(sets: DataFrame, max_differing_bits: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all sets which share a band and have close sketches.

    ``sets`` has ``node``, ``band_keys`` and ``sketch``.
    """
    probes = sets.select("node", F.explode("band_keys").alias("key"))
    shared = (probes.groupBy("key").count().where("count > 1")
              .select("key", F.ceil(F.col("count") / block_rows).alias("blocks")))
    members = probes.join(shared, "key").withColumn("pair", F.explode(block_pairs(F.xxhash64("node"), F.col("blocks"))))
    buckets = (members.join(sets.select("node", "sketch"), "node").groupBy("key", "pair")
               .agg(F.collect_list("node").alias("nodes"), F.collect_list("sketch").alias("sketches"))
               .where(F.size("nodes") > 1).select("nodes", "sketches"))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for nodes, sketches in zip(batch.column("nodes"), batch.column("sketches"), strict=True):
                ids = nodes.values.to_numpy()
                bitmaps = np.frombuffer(b"".join(sketches.values.to_pylist()), np.uint64).reshape(len(ids), -1)

                def near(at: int, rest: np.ndarray, bitmaps=bitmaps) -> np.ndarray:
                    return np.bitwise_count(bitmaps[rest] ^ bitmaps[at]).sum(axis=1) <= max_differing_bits

                found += [(ids[a], ids[b]) for a, b in connecting_links(len(ids), near)]
            links = np.array(found, np.int64).reshape(-1, 2)
            yield pa.record_batch({"a": links[:, 0], "b": links[:, 1]})

    return buckets.mapInArrow(screen, "a long, b long")


# -- exact check ---------------------------------------------------------------------

def similar_sets(sets: list[np.ndarray], min_percent: int) -> list[tuple[int, int]]:
    """Positions linked by ``100 * intersection >= min_percent * union``: enough links to connect what is connected."""
    sizes = np.array([len(s) for s in sets])
    number = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own = np.split(number, sizes.cumsum()[:-1])
    owner, marked = np.repeat(np.arange(len(sets)), sizes), np.zeros(number.max() + 1, bool)
    left = len(sets)

    def near(at: int, rest: np.ndarray) -> np.ndarray:
        nonlocal number, owner, left
        if 2 * len(rest) < left:  # forget the sets that have found their place
            still = np.isin(owner, rest)
            number, owner, left = number[still], owner[still], len(rest)
        marked[own[at]] = True
        common = np.bincount(owner[marked[number]], minlength=len(sets))[rest]
        marked[own[at]] = False
        return 100 * common >= min_percent * (sizes[rest] + sizes[at] - common)

    return connecting_links(len(sets), near)


def confirmed_links(texts: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Links ``a``, ``b`` between the ``node`` numbers of each ``cluster`` whose full shingle sets are similar enough.

    ``texts`` has ``cluster``, ``blocks`` (into how many blocks the cluster is cut), ``node`` and ``text``.
    """
    pair = block_pairs(F.xxhash64("node"), F.col("blocks"))
    spread = texts.withColumn("pair", F.explode(pair)).select("cluster", "pair.*", "node", "text")

    def confirm(cluster: pa.Table) -> pa.Table:
        nodes = cluster.column("node").to_numpy()
        links = np.array(similar_sets([shingle_set(t.as_py(), shingle_words) for t in cluster.column("text")], min_percent),
                         np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[links[:, 0]], "b": nodes[links[:, 1]]})

    return spread.groupBy("cluster", "low", "high").applyInArrow(confirm, "a long, b long").where("a <> b")


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Group documents that share at least ``min_percent`` of their distinct word shingles, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id in the group) and ``kept`` (whether that is the row's own id);
    other columns are ignored.  Texts that are NULL or have no words are linked with
    nothing.  Rows without an id link others too; their component is NULL, and they are kept,
    if no row of the group has an id.  Repeated rows get equal results.
    """
    sketcher = Sketcher(min_percent / 100)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"),
                       _text_hash(text_column).alias("text_hash"))
    found = stored(_sketched(rows, sketcher, shingle_words), "shingle-sketches")
    sets = stored(found.where("n_shingles > 0").groupBy("set_id")
                  .agg(F.min("doc_id").alias("least"), F.min(F.struct("doc_id", "text_hash")).alias("sample"), F.count("*").alias("n_rows"),
                       F.first("n_shingles").alias("n_shingles"), F.first("band_keys").alias("band_keys"), F.first("sketch").alias("sketch"))
                  .withColumn("node", F.monotonically_increasing_id()), "shingle-sets")

    clusters = component_roots(candidate_links(sets, sketcher.max_differing_bits))
    members = clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct()).join(sets, "node")
    blocks = members.groupBy("root").agg(F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_ROWS)).alias("blocks"))
    wanted = stored(members.join(blocks, "root").select(F.col("root").alias("cluster"), "blocks", "node", F.col("sample.doc_id").alias("_id"),
                                                        F.col("sample.text_hash").alias("_hash")), "similar-candidates")
    # Candidates grow with the corpus, so their number gives no ground to broadcast them.
    texts = rows.hint("merge").join(wanted, (F.col("text_hash") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    links = component_roots(confirmed_links(texts, shingle_words, min_percent))

    linked = links.unionByName(links.select(F.col("root").alias("node"), "root").distinct()).join(sets.select("node", "set_id", "least"), "node")
    groups = linked.join(linked.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("set_id", "component_id")
    # Sets that only one row has and nothing links need no partner.
    copies = sets.where("n_rows > 1").join(groups, "set_id", "left_anti").select("set_id", F.col("least").alias("component_id"))
    partners = stored(groups.unionByName(copies).select(F.col("set_id").alias("_set"), "component_id", F.lit(True).alias("_grouped")), "similar-groups")
    component = F.when(F.col("_grouped"), F.col("component_id")).otherwise(F.col("doc_id"))
    return (lookup_join(found.select("doc_id", "n_shingles", "set_id"), partners, "set_id", "_set")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 85 % of their three-word shingles, in groups."""
    return similar_documents(table(spark, folder, "documents"), shingle_words=3, min_percent=85)
