"""Exact and near duplicates against brute-force versions."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from strata.llm import exact_dedup, simhash
from strata.llm.components import component_roots


def smallest_reachable(nodes, links):
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for node in sorted(nodes):
        todo = [node] if node not in found else []
        while todo:
            at = todo.pop()
            if at not in found:
                found[at] = node
                todo += near[at]
    return found


@pytest.mark.parametrize("n_runs, fan_in", [(1, 2), (8, 2), (256, 16)])
def test_exact_copies_match_grouping_by_text(spark, n_runs, fan_in):
    rng = random.Random(5)
    rows = [(i, rng.choice(["same", "Same", "same ", None, "", f"own {i}"])) for i in range(300)]
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = exact_dedup.exact_duplicates(docs, n_runs=n_runs, fan_in=fan_in).collect()
    assert sorted(tuple(r) for r in got) == sorted(
        (i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest())
        for i, t in rows)


def test_exact_copies_of_odd_rows(odd_documents, no_documents):
    got = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_duplicates(odd_documents).collect()}
    assert {(0, 1, 2, False), (1, 1, 2, True), (None, 50, 4, False), (3, 50, 4, False), (50, 50, 4, True), (2, 2, 1, True)} <= got
    left = exact_dedup.without_copies(odd_documents)
    assert left.columns == odd_documents.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 2, 4, 5, 6, 50]
    assert exact_dedup.exact_duplicates(no_documents).count() == exact_dedup.without_copies(no_documents).count() == 0


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, " ", "One", "ONE two", "Ä b c d", "x y z " * 9, "a\x0bb\u00a0c d\x1ce f"])
def test_fingerprint_by_definition(text):
    assert simhash.fingerprint(text) % 2**64 == slow_fingerprint(text)


def test_links_connect_all_fingerprints_within_the_distance(spark):
    """Random bits, chains of small steps, one dense cluster, and blocks smaller than its buckets."""
    rng = np.random.default_rng(3)
    bits = set(rng.integers(-2**63, 2**63, 300).tolist())
    for start in list(bits)[:40]:
        for _ in range(4):
            start ^= int(np.int64(np.uint64(sum(1 << int(b) for b in rng.choice(64, 3, replace=False)))))
            bits.add(start)
    bits |= {sum(1 << int(b) for b in rng.choice(60, 2, replace=False)) for _ in range(200)}
    links = simhash.fingerprint_links(spark.createDataFrame([(b,) for b in bits], "bits long"), block_rows=16)
    near = [(a, b) for a in bits for b in bits if a < b and ((a ^ b) % 2**64).bit_count() <= 3]
    got = [tuple(r) for r in links.collect()]
    assert set(map(tuple, map(sorted, got))) <= set(near)
    want = smallest_reachable(bits, near)
    assert smallest_reachable(bits, got) == want
    roots = dict(tuple(r) for r in component_roots(links).collect())
    assert {b: roots.get(b, b) for b in bits} == want


@pytest.mark.parametrize("block_rows", [64, 4096])
def test_a_common_part_value_is_not_compared(spark, block_rows):
    """A third of 21,000 fingerprints share 16 bits, which tells nothing about them; pairs near each other are hidden among them."""
    rng = np.random.default_rng(6)
    bits = rng.integers(-2**63, 2**63, 21_000)
    bits[:7000] = (bits[:7000] & ~0xFFFF) | 0x1234
    bits[1000:1100] = bits[:100] ^ (1 << 20) ^ (1 << 40)
    prints = spark.createDataFrame([(int(b),) for b in set(bits.tolist())], "bits long")
    buckets = simhash.candidate_buckets(prints, block_rows=block_rows)
    compared = buckets.selectExpr("sum(size(lookers) * size(filed))").first()[0]
    assert compared < 7000 * 7000 / 10
    all_bits = np.unique(bits).view(np.uint64)
    near = [(int(a), int(b)) for i, a in enumerate(all_bits) for b in all_bits[i + 1:][np.bitwise_count(all_bits[i + 1:] ^ a) <= 3]]
    links = [(r["a"] % 2**64, r["b"] % 2**64) for r in simhash.fingerprint_links(prints, block_rows=block_rows).collect()]
    nodes = [int(b) for b in all_bits]
    assert len(near) >= 100 and smallest_reachable(nodes, links) == smallest_reachable(nodes, near)


def test_thresholds_are_the_cheapest_with_the_given_sum():
    costs = np.random.default_rng(1).random((20, 3, 5))
    thresholds, best = simhash.allocate(costs, 1)
    choices = [(a, b, 1 - a - b) for a in range(-1, 4) for b in range(-1, 4) if -1 <= 1 - a - b <= 3]
    assert (thresholds.sum(axis=1) == 1).all()
    assert np.allclose(best, [min(sum(c[p, t + 1] for p, t in enumerate(x)) for x in choices) for c in costs])


def test_near_duplicates_of_odd_rows(odd_documents, no_documents):
    got = simhash.near_duplicates(odd_documents).collect()
    assert len(got) == odd_documents.count()
    by_id = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got}
    assert by_id[0] == by_id[1] == by_id[2] == ("0" * 16, 0)
    assert by_id[None] == by_id[3] == by_id[50] and by_id[3][1] == 3
    assert simhash.without_near_duplicates(odd_documents).columns == odd_documents.columns
    assert simhash.near_duplicates(no_documents).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    copied, other = " ".join(f"word{i}" for i in range(40)), " ".join(f"term{i}" for i in range(40))
    docs = spark.createDataFrame([(3, copied), (5, copied), (5, other), (7, other), (None, "lone text")], "doc_id long, text string")
    groups = sorted((r["doc_id"] or 0, r["component_id"]) for r in simhash.near_duplicates(docs).collect() if r["doc_id"])
    assert groups == [(3, 3), (5, 3), (5, 5), (7, 5)]
    assert {tuple(r) for r in simhash.without_near_duplicates(docs).collect()} == {(3, copied), (5, other), (None, "lone text")}
