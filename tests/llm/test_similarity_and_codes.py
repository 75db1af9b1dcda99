"""Shingle similarity, source divergence and vector codes against brute-force versions.

All texts and vectors here are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm import divergence, odd_sketch, vector_codes
from tests.llm.test_dedup import smallest_reachable


# -- shingle similarity ------------------------------------------------------------

def shingles(text, words):
    found = (text or "").encode().lower().split()
    size = min(words, len(found))
    return {tuple(found[i:i + size]) for i in range(len(found) - size + 1)} if found else set()


def brute_components(rows, words, percent):
    sets = {i: shingles(text, words) for i, text in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    roots = smallest_reachable(sets, links)
    return {(i, len(sets[i]), roots[i], roots[i] == i) for i in sets}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10_000)}"
    return words


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80), (1, 100)])
def test_similar_documents_match_brute_force(spark, words, percent):
    rng = random.Random(words)
    rows = []
    for _ in range(12):
        base = [f"w{rng.randrange(10_000)}" for _ in range(rng.choice([4, 30, 200]))]
        for changes in (0, 0, 1, 2, 4, 8, 16):
            rows.append((len(rows), " ".join(edited(rng, base, changes if changes <= len(base) else 0))))
    got = odd_sketch.similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(5),
                                       shingle_words=words, min_percent=percent)
    assert {tuple(r) for r in got.collect()} == brute_components(rows, words, percent)


def test_a_third_of_all_documents_in_one_similar_group(spark):
    rng = random.Random(9)
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(edited(rng, base, 1) if i % 3 == 0 else [f"x{rng.randrange(10**6)}" for _ in range(20)])) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {tuple(r) for r in odd_sketch.similar_documents(docs, shingle_words=3, min_percent=85).collect()}
    assert got == brute_components(rows, 3, 85)
    assert Counter(root for _, _, root, _ in got).most_common(1)[0][1] >= 290


def test_large_buckets_are_compared_in_blocks(spark):
    sketcher, rng = odd_sketch.Sketcher(0.85), np.random.default_rng(3)
    shared = rng.integers(1 << 63, size=300, dtype=np.uint64)
    rows = []
    for node in range(60):
        keys, sketch = sketcher.sketch(np.concatenate([shared, rng.integers(1 << 63, size=6, dtype=np.uint64)]))
        rows.append((node, keys.tolist(), bytearray(sketch)))
    sets = spark.createDataFrame(rows, "node long, band_keys array<long>, sketch binary")
    links = odd_sketch.candidate_links(sets, sketcher.max_differing_bits, block_rows=7).collect()
    assert set(smallest_reachable(range(60), links).values()) == {0}


def test_sketches_tell_similar_sets_from_others():
    sketcher, rng = odd_sketch.Sketcher(0.85), np.random.default_rng(1)

    def differing(common, own):
        hashes = rng.integers(1 << 63, size=common + 2 * own, dtype=np.uint64)
        a, b = (np.frombuffer(sketcher.sketch(h)[1], np.uint8) for h in (hashes[:common + own], hashes[own:]))
        return np.bitwise_count(a ^ b).sum()

    assert max(differing(850, 75) for _ in range(100)) <= sketcher.max_differing_bits
    assert min(differing(200, 400) for _ in range(100)) > sketcher.max_differing_bits


def test_similarity_of_odd_rows(odd_documents, no_documents):
    got = {tuple(r) for r in odd_sketch.similar_documents(odd_documents, shingle_words=3, min_percent=85).collect()}
    assert got == {(0, 0, 0, True), (1, 0, 1, True), (2, 0, 2, True), (3, 1, 3, True), (None, 1, 3, False), (50, 1, 3, False),
                   (4, 1, 4, True), (5, 2, 5, True), (6, 3, 6, True)}
    assert odd_sketch.similar_documents(no_documents).count() == 0


# -- source divergence ---------------------------------------------------------------

def brute_divergence(rows, min_docs, top):
    used, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = ["".join(c.lower() if c <= "Z" else c for c in t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        used[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    result = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        groups = {s: c for (of, s), c in used.items() if of == lang}
        groups[None] = sum(groups.values(), Counter())
        share = {s: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept} for s, c in groups.items()}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        for s in groups.keys() - {None}:
            found = {"pair": [(o, sum(apart(share[s][t], share[o][t]) for t in kept)) for o in groups if o not in (None, s)],
                     "term": [(t, apart(share[s][t], share[None][t])) for t in kept if groups[s][t] and share[s][t] > share[None][t]]}
            for part, items in found.items():
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:top if part == "term" else None]
                result |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return result


@pytest.mark.parametrize("segment_terms", [5, 100_000])
def test_source_divergence_matches_brute_force(spark, segment_terms):
    rng = random.Random(4)
    words = ["Straße", "STRASSE", "É", "é", "x1y", "家", "don't", "The", "the", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(" ".join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.randrange(40))), rng.choice(["de", "en", None, ""]),
             "hot" if i % 3 == 0 else rng.choice(["a", "b", None])) for i in range(200)]
    rows += [(None, "de", "silent"), ("", "xx", "only"), (None, "xx", "other"), ("rare", "yy", "only")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(6)
    got = divergence.source_divergence(docs, min_docs=5, top_terms=4, segment_terms=segment_terms)
    assert {tuple(r) for r in got.collect()} == brute_divergence(rows, 5, 4)
    assert got.count() == got.distinct().count()


def test_divergence_of_odd_rows(spark, no_documents):
    rows = [("a " * 700_000 + "b", "en", "long", 1, 2), ("a", "en", "short", 1, 2), ("a", "en", "short", 1, 2)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, term int, n int")
    got = {tuple(r) for r in divergence.source_divergence(docs, min_docs=1).collect()}
    assert got == brute_divergence([r[:3] for r in rows], 1, 10)
    assert divergence.source_divergence(no_documents.selectExpr("text", "source", "source lang")).count() == 0


def test_shares_of_very_large_counts():
    count, total = 9 * 10**14, 3 * 10**15
    assert divergence.shares(np.array([count]), total, 7)[0] == 1 + 10**9 * (count + 2) // (total + 14)


# -- vector codes ----------------------------------------------------------------------

def brute_codes(rows, parts=8, entries=16, rounds=6):
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[k * width:(k + 1) * width] for k in range(parts)] for _, v, _ in kept]
    books = [[list(c[k]) for c in cut[:entries]] for k in range(parts)]

    def nearest(x, book):
        return min((sum((p - q) ** 2 for p, q in zip(x, entry, strict=True)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for k in range(parts):
            found = defaultdict(list)
            for c in cut:
                found[nearest(c[k], books[k])[1]].append(c[k])
            for i, members in found.items():
                books[k][i] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    name = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    codes = [(i, [nearest(c[k], books[k]) for k in range(parts)], label) for (i, _, label), c in zip(kept, cut, strict=True)]
    by_label = Counter()
    for _, found, label in codes:
        by_label[label] += sum(d for d, _ in found)
    return sorted((i, "".join(f"{at:02x}" for _, at in found), sum(d for d, _ in found), by_label[label], name) for i, found, label in codes)


@pytest.mark.parametrize("n, size", [(300, 1), (10, 1), (60, 3000)])
def test_vector_codes_match_brute_force(spark, n, size):
    rng = random.Random(n)
    rows = [(i, [round(rng.uniform(-size, size), 2) for _ in range(16)], None if i % 3 else i % 4) for i in range(n)]
    rows += [(n + i, rows[i % 5][1], 1) for i in range(40)]  # copies
    odd = [(-1, None, 1), (-2, [None] * 16, 1), (-3, [math.nan] * 16, 1), (-4, [math.inf] * 16, 1), (-5, [], 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, label int, code string").repartition(5)
    assert sorted(tuple(r) for r in vector_codes.compress(table).collect()) == brute_codes(rows)
    assert vector_codes.compress(table.limit(0)).count() == 0


def test_products_of_large_whole_numbers_are_exact():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-2**28, 2**28, (40, 30)), rng.integers(-2**28, 2**28, (30, 20))
    a[0], b[:, 0] = -2**28, 2**28 - 1
    assert (vector_codes.exact_product(a, b) == (a.astype(object) @ b.astype(object))).all()
    assert ((a.astype(float) @ b.astype(float)).astype(np.int64) != vector_codes.exact_product(a, b)).any()


def test_very_large_components_are_limited(spark):
    rows = [(i, [x] * 16, 0) for i, x in enumerate([1e300, -1e300, 1.0, 3e38])]
    got = vector_codes.compress(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert len(got) == 4 and all(r["error"] == 0 for r in got)
