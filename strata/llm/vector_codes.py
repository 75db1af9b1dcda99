"""Compress vectors to short codes, with whole-number arithmetic that gives the same result on every machine.

Vectors are scaled to integers and cut into parts.  Each part position has a small codebook,
refined over a few rounds: every part goes to its nearest entry, and every entry
moves to the middle of its parts.  A code lists the nearest entry of each part.

Distances need dot products of all parts with all entries.  Floating-point matrix
products are fast but only exact below 2^53, so integers are broken into limbs short
enough for that, and the products of limbs are put together in 64-bit integers.
Tasks send back sums per entry, so neither the driver nor a task holds the vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import stored, table
from strata.operators.joins import lookup_join

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
_EXACT_BITS = 53


# -- exact products --------------------------------------------------------------------

def _limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """``x`` as digits in base ``2 ** bits``, lowest first; the last carries the sign."""
    found = []
    while x.size and (x.max() >= 1 << bits or x.min() < -(1 << bits)):
        found.append((x & ((1 << bits) - 1)).astype(np.float64))
        x = x >> bits
    return [*found, x.astype(np.float64)]


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of two integer matrices, exact as long as it fits into 64 bits."""
    bits = (_EXACT_BITS - int(a.shape[1]).bit_length()) // 2
    result = np.zeros((a.shape[0], b.shape[1]), np.int64)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(_limbs(b, bits)):
            result += (x @ y).astype(np.int64) << (bits * (i + j))
    return result


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row the index of its nearest entry, the lower one on ties, and the squared distance."""
    distances = (parts ** 2).sum(axis=1)[:, None] - 2 * exact_product(parts, entries.T) + (entries ** 2).sum(axis=1)
    at = distances.argmin(axis=1)
    return at, distances[np.arange(len(parts)), at]


def largest_component(dims: int) -> int:
    """Components beyond this count as this, so that squared distances fit into 64 bits."""
    return isqrt((1 << 62) // dims) // 2


def _cut(components: np.ndarray, parts: int, dims: int) -> np.ndarray:
    """[vector, part, component] from the components of whole vectors in a row."""
    bound = largest_component(dims)
    return components.astype(np.int64).clip(-bound, bound).reshape(-1, parts, dims // parts)


def _vectors(column: pa.Array, parts: int, dims: int) -> np.ndarray:
    return _cut(column.flatten().to_numpy(zero_copy_only=False), parts, dims)


# -- codebooks -------------------------------------------------------------------------

def refined(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks [part, entry, component] after one more round over all ``vectors``."""
    parts, entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            cut = _vectors(batch.column(0), parts, parts * width)
            for part in range(parts):
                at, _ = nearest(cut[:, part], codebooks[part])
                chosen = (at == np.arange(entries)[:, None]).astype(np.int64)
                total[part, :, :width] += exact_product(chosen, cut[:, part])
                total[part, :, width] += chosen.sum(axis=1)
        yield pa.record_batch({"at": np.arange(total.size), "total": total.ravel()})

    summed = [[0] * (width + 1) for _ in range(parts * entries)]
    for at, total in (vectors.select("vector").mapInArrow(sums, "at long, total long")
                      .groupBy("at").agg(F.sum(F.col("total").cast("decimal(20,0)"))).collect()):
        summed[at // (width + 1)][at % (width + 1)] = int(total)
    result = codebooks.copy()
    for i, (*components, count) in enumerate(summed):
        if count:
            result[i // entries, i % entries] = [c // count for c in components]
    return result


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def compress(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> DataFrame:
    """Codes of all vectors, and how much they lose.

    Returns ``vec_id``, ``code`` (two hex digits per part), ``error`` (squared distance of the
    scaled vector from what its code stands for), ``label_error`` (summed over the label, NULL
    being one) and ``codebooks_sha256``, which names the codebooks.  Other columns are ignored.

    Vectors that are NULL, hold NULL, NaN or infinite components, or are not as long as the vector with
    the smallest id, are left out.  The codebooks start from the vectors with the smallest ids;
    repeated rows count as often as they occur.  Very large components are limited to
    :func:`largest_component`.  The length must be a multiple of ``parts``.
    """
    vector = F.col(vector_column).cast("array<double>")
    bound = float(largest_component(1))
    whole = F.transform("vector", lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(bound)), F.lit(-bound))).cast("int"))
    kept = stored(vectors.select(F.col(id_column).alias("vec_id"), F.col(label_column).alias("label"), vector.alias("vector"))
                  .where(_usable(F.col("vector")) & (F.size("vector") > 0)).withColumn("vector", whole), "whole-vectors")
    by_id = [F.asc_nulls_last("vec_id"), F.asc("vector")]
    first = kept.orderBy(*by_id).limit(1).collect()
    dims = len(first[0]["vector"]) if first else parts
    if dims % parts:
        raise ValueError(f"vectors of {dims} components cannot be cut into {parts} equal parts")
    kept = kept.where(F.size("vector") == dims)
    seeds = _cut(np.array([r["vector"] for r in kept.orderBy(*by_id).limit(entries).collect()], np.int64), parts, dims)
    codebooks = seeds.transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        codebooks = refined(kept, codebooks)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = _vectors(batch.column("vector"), parts, dims)
            found = [nearest(cut[:, part], codebooks[part]) for part in range(parts)]
            digits = np.stack([at for at, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            codes = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "label": batch.column("label"), "code": pa.array(codes, pa.string()),
                                   "error": sum(error for _, error in found)})

    types = dict(kept.dtypes)
    codes = stored(kept.mapInArrow(encoded, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long"), "codes")
    label = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))
    by_label = codes.groupBy(label.alias("_label")).agg(F.sum("error").alias("label_error"))
    name = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (lookup_join(codes, by_label, label, "_label")
            .select("vec_id", "code", "error", "label_error", F.lit(name).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings."""
    return compress(table(spark, folder, "embeddings"))
