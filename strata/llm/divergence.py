"""Audit how far the sources of each language differ in the terms they use.

A term's share in a group of documents is its count, smoothed and scaled to whole
numbers, so all sums are exact.  Two groups' difference on a term is their shares'
squared difference over their sum.

Terms get dense numbers within segments of the vocabulary, and each group keeps one
sorted array of (term number, count) per segment.  A task takes one segment of one
unordered pair of groups, finds the terms both have by searching the longer array
for the shorter one's numbers, and prices terms that both or only one has.  Terms that
neither has all cost the same and are priced once per pair.  The difference is the same
seen from either side, so one task serves both groups.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import stored, table, whole_text

MIN_DOCS = 10
TOP_TERMS = 10
SEGMENT_TERMS = 100_000
SCALE = 1_000_000_000
# Letters and everything beyond ASCII, in lower-cased UTF-8.
_TERM = re.compile(rb"[a-z\x80-\xff]+")
_SLICE_BYTES = 1 << 20
_HELD_TERMS = 500_000


# -- counting ------------------------------------------------------------------------

def _slices(text: bytes) -> Iterator[bytes]:
    """The text in pieces of about 1 MiB, cut at spaces."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + _SLICE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per group and term, summed within the task; a row without term for each group."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)

    def summed() -> pa.RecordBatch:
        rows = [(*group, term, n, docs[group][term]) for group, terms in counts.items() for term, n in terms.items()]
        rows += [(*group, None, 0, 0) for group in counts]
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        counts.clear()
        docs.clear()
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()), strict=True)],
                               names=["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text")), strict=True):
            group, seen = (lang.as_py(), source.as_py()), set()
            occurrences = counts[group]  # also makes groups without terms known
            for part in _slices(text.as_py().lower()):
                terms = _TERM.findall(part)
                occurrences.update(terms)
                seen.update(terms)
            docs[group].update(seen)
        if sum(map(len, counts.values())) > _HELD_TERMS:
            yield summed()
    yield summed()


# -- prices --------------------------------------------------------------------------

def shares(counts: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
    """``1 + floor(SCALE * (count + 2) / (total + 2 * vocabulary))``, by long division so that nothing overflows."""
    whole, result, left = total + 2 * vocabulary, np.zeros_like(counts), counts + 2
    for _ in range(3):
        left = left * 1000
        result, left = result * 1000 + left // whole, left % whole
    return result + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def merged_difference(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray],
                      totals: tuple[int, int], vocabulary: int) -> tuple[int, int]:
    """Difference summed over the terms that at least one of two groups has, and how many these are.

    Each group is a pair of arrays: ascending term numbers, and counts.
    """
    if len(a[0]) > len(b[0]):
        a, b, totals = b, a, totals[::-1]
    at = np.searchsorted(b[0], a[0])
    inside = at < len(b[0])
    both = np.zeros(len(a[0]), bool)
    both[inside] = b[0][at[inside]] == a[0][inside]
    p, q = shares(a[1], totals[0], vocabulary), shares(b[1], totals[1], vocabulary)
    none_a, none_b = (shares(np.zeros(1, np.int64), total, vocabulary) for total in totals)
    alone = np.ones(len(b[0]), bool)
    alone[at[both]] = False
    value = difference(p[both], q[at[both]]).sum() + difference(p[~both], none_b).sum() + difference(none_a, q[alone]).sum()
    return int(value), len(a[0]) + int(alone.sum())


def _priced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row in zip(*(batch.column(c) for c in ("terms_a", "counts_a", "terms_b", "counts_b", "total_a", "total_b", "vocabulary")), strict=True):
            arrays = [np.empty(0, np.int64) if x.values is None else x.values.to_numpy(zero_copy_only=False) for x in row[:4]]
            total_a, total_b, vocabulary = (x.as_py() for x in row[4:])
            found.append(merged_difference((arrays[0], arrays[1]), (arrays[2], arrays[3]), (total_a, total_b), vocabulary))
        value, seen = zip(*found, strict=True) if found else ((), ())
        yield pa.record_batch({"lang": batch.column("lang"), "a": batch.column("a"), "b": batch.column("b"),
                               "value": pa.array(value, pa.int64()), "seen": pa.array(seen, pa.int64())})


def _share(count: str, total: str) -> Column:
    """:func:`shares` as a column, from column names or numbers; the vocabulary is a column too."""
    return F.expr(f"1 + (cast({count} + 2 as decimal(20, 0)) * {SCALE}) div cast({total} + 2 * vocabulary as decimal(20, 0))")


# -- the audit -----------------------------------------------------------------------

def source_divergence(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
                      min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS, segment_terms: int = SEGMENT_TERMS) -> DataFrame:
    """How each source differs from the others of its language, and which terms set it apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Rows of part
    ``pair`` hold every other source of the language, the most different first.  Rows of part
    ``term`` hold up to ``top_terms`` terms that the source uses more than its language does.
    Terms are runs of letters, lower-cased for A-Z, in at least ``min_docs`` documents of the
    language.  NULL texts, languages and sources count as empty; equal values rank by item.
    A source without terms is compared like any other.  Other columns are ignored.
    """
    rows = docs.select(whole_text(lang_column).alias("lang"), whole_text(source_column).alias("source"),
                       whole_text(text_column).cast("binary").alias("text"))
    counts = stored(rows.mapInArrow(_counted, "lang string, source string, term binary, n long, docs long")
                    .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    terms = (counts.where("term is not null").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
             .where(F.col("docs") >= min_docs).select("lang", "term", "lang_n"))
    terms = stored(terms, "kept-terms")
    segments = -(-terms.count() // segment_terms) or 1
    numbered = (terms.withColumn("segment", F.pmod(F.xxhash64("term"), F.lit(segments)))
                .withColumn("number", F.row_number().over(Window.partitionBy("lang", "segment").orderBy("term")).cast("long")))
    langs = terms.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("lang_n").alias("lang_total"))

    kept = stored(counts.join(numbered, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n", "segment", "number"), "group-terms")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                    .na.fill(0, ["total", "vocabulary", "lang_total"]), "groups")

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _pair_differences(kept, groups)
    both_ways = pairs.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value").unionByName(
        pairs.select("lang", F.col("b").alias("source"), F.col("a").alias("item"), "value"))
    p, q = _share("n", "total"), _share("lang_n", "lang_total")
    typical = (kept.join(groups, ["lang", "source"]).select("lang", "source", "term", p.alias("p"), q.alias("q")).where("p > q")
               .select("lang", "source", F.col("term").cast("string").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
               .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms))
    return (both_ways.withColumn("rank", F.row_number().over(by_value)).withColumn("part", F.lit("pair"))
            .unionByName(typical.withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))


def _pair_differences(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """``value`` for every unordered pair ``a``, ``b`` of a language's sources."""
    entries = F.sort_array(F.collect_list(F.struct("number", "n")))
    arrays = stored(kept.groupBy("lang", "source", "segment").agg(entries.alias("entries"))
                    .select("lang", "source", "segment", F.col("entries.number").alias("terms"), F.col("entries.n").alias("counts")), "term-arrays")
    first = groups.select("lang", "vocabulary", F.col("source").alias("a"), F.col("total").alias("total_a"))
    second = groups.select("lang", F.col("source").alias("b"), F.col("total").alias("total_b"))
    pairs = first.join(second, "lang").where("a < b")

    def side(name: str) -> DataFrame:
        own = arrays.select("lang", F.col("source").alias(name), "segment", F.col("terms").alias(f"terms_{name}"), F.col("counts").alias(f"counts_{name}"))
        return pairs.join(own, ["lang", name])

    shared = ["lang", "a", "b", "vocabulary", "total_a", "total_b", "segment"]
    met = side("a").join(side("b"), shared, "full").mapInArrow(_priced, "lang string, a string, b string, value long, seen long")
    summed = met.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))
    p, q = _share("0", "total_a"), _share("0", "total_b")
    absent = (pairs.where("vocabulary > 0").join(summed, ["lang", "a", "b"], "left").na.fill(0, ["value", "seen"])
              .select("lang", "a", "b", "value", (F.col("vocabulary") - F.col("seen")).alias("absent"), p.alias("p"), q.alias("q"))
              .select("lang", "a", "b", F.expr("value + absent * ((p - q) * (p - q) div (p + q))").alias("value")))
    return absent.unionByName(pairs.where("vocabulary = 0").select("lang", "a", "b", F.lit(0).cast("long").alias("value")))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the sources of all documents, per language."""
    return source_divergence(table(spark, folder, "documents"))
