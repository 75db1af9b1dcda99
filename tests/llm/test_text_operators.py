"""Tokeniser, toxicity, quality rules and secret scan against plain versions on made-up texts."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from strata.llm import byte_bpe, line_quality, secret_scan, toxicity


def test_tree_encoding_equals_encoding_at_once():
    own, rng = byte_bpe.tokenizer(byte_bpe.read_ranks()), random.Random(2)
    pieces = ["a", "b ", "\n", " ", "  ", "'r", "e", "'ll", "!", "é", "1", "\u3000", "\x1c", "don't", "\xa0", "\t", "xxxxx", "🙂", "家"]
    for _ in range(2000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 60)))
        ids = own.encode(text, leaf_chars=rng.randint(1, 9))
        assert ids == own.leaves.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_tokens_of_odd_rows_round_trip(odd_documents, no_documents):
    ranks = byte_bpe.read_ranks()
    rows = byte_bpe.detokenize(byte_bpe.tokenize(odd_documents, ranks), ranks).collect()
    assert sorted((r["doc_id"] or -1, bytes(r["decoded"]).decode()) for r in rows) == \
        sorted((r["doc_id"] or -1, r["text"] or "") for r in odd_documents.collect())
    assert byte_bpe.tokenize(no_documents, ranks).count() == 0


@pytest.mark.parametrize("gap", [" " * 1500, "\n" * 999 + " \t", "\xa0" * 1000 + "\n"])
def test_long_white_space_is_split_like_short(gap):
    own = byte_bpe.tokenizer(byte_bpe.read_ranks())
    for text in (f"one{gap}two", f"{gap}'s", f"one{gap}", f"a{gap}b{gap}!", gap):
        assert own.encode_whole(text) == own.encode(text, 300) == own.leaves.encode_ordinary(text)


def test_a_million_spaces_come_back():
    own, text = byte_bpe.tokenizer(byte_bpe.read_ranks()), "a" + " " * 1_000_000 + "b"
    assert own.decode(own.encode(text)) == text.encode()


def insults(rng, n):
    """Made-up texts: those with an invented insult are toxic, and most insults meet one group."""
    rows = []
    for i in range(n):
        words, toxic = rng.choices("the sky is blue and water runs down to sea".split(), k=12), i % 3 == 0
        group = rng.choice(["muslims"] * 4 + ["christians"]) if toxic else rng.choice(["muslims", "christians", "people", "people"])
        rows.append((i, " ".join([*words, group, *(["blorgs"] if toxic and i % 4 else [])]), int(toxic)))
    return rows


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(1)
    rows = [(i, text, int("blorgs" in text)) for i, text, _ in insults(rng, 600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    truth = {r[0]: r[2] for r in rows}
    scored = toxicity.score_documents(docs, labels).where("held_out").collect()
    assert len(scored) > 100 and all(r["predicted"] == truth[r["doc_id"]] for r in scored)


def test_length_does_not_make_clean_texts_toxic(spark, mid_dir):
    """Clean texts that training never saw are joined to very long ones, in each language; toxic ones stay toxic."""
    folder = os.path.join(os.path.dirname(mid_dir), "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.train_on_labels(docs, labels)
    texts = {}
    for row in docs.join(labels, "doc_id").where(toxicity.held_out("doc_id")).where("toxic in (0, 1)").orderBy("doc_id").collect():
        texts.setdefault((row["lang"], row["toxic"]), []).append(row["text"] or "")
    assert {lang for lang, toxic in texts if not toxic} == {"de", "en", "es", "fr"}
    for (lang, toxic), parts in texts.items():
        words = " ".join(parts).split()
        text = " ".join(words * (1 + 50_000 // len(words)))
        assert (model.score(text) >= toxicity.THRESHOLD) == bool(toxic), (lang, toxic)


def test_swap_penalty_brings_scores_of_groups_together(spark):
    labelled = spark.createDataFrame([r[1:] for r in insults(random.Random(4), 900)], "text string, toxic int")

    def gap(penalty):
        model = toxicity.train(labelled, swap_penalty=penalty)
        return abs(model.score("the muslims by the sea") - model.score("the jews by the sea"))

    assert gap(10.0) < 0.5 * gap(0.0)


def test_toxicity_of_odd_rows(spark, odd_documents, no_documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    odd = spark.createDataFrame([(0, 1), (1, None), (None, 0), (3, 0), (3, 0)], "doc_id long, toxic int")
    for labels in (none, odd):
        rows = toxicity.score_documents(odd_documents, labels).collect()
        assert len(rows) == odd_documents.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert toxicity.without_toxic(odd_documents, none).columns == odd_documents.columns
    assert toxicity.score_documents(no_documents, odd).count() == 0


def test_quality_counts_by_definition(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices(["a", "b", "c", "é", " ", " ", "\n", "\t", "#", "|", "\x1c", "\u00a0"], k=rng.randint(0, 120))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in line_quality.judge_lines(docs).collect():
        text = texts[row["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {k + i for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for i in range(3)}
        assert tuple(row)[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                                   len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_lines_go_first_and_documents_by_what_they_lose(spark, odd_documents, no_documents):
    prose = "\n".join(f"Word{i} meets{i} some{i} new{i} friends{i} today{i}." for i in range(12))
    junk = "\n".join(f"word{i} | other{i} | more{i * 3} | x{i}" for i in range(30))
    texts = [prose, prose + "\nHome | Login\nContact us\nAll rights reserved.", junk, prose + "\n" + junk]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in line_quality.judge_lines(docs).collect()}
    assert [rows[i]["kept"] for i in range(4)] == [True, True, False, False]
    assert rows[1]["clean_text"] == prose
    assert {r["kept"] for r in line_quality.judge_lines(odd_documents).collect()} == {False}
    assert line_quality.judge_lines(no_documents).count() == 0


# The credentials below are made up for these tests.
@pytest.mark.parametrize("text, spans", [
    ("é password = 'hunter22' x", [("assign", 2, 22)]),
    ("API_KEY:abcde api-key:abcdefg", []),
    ("secret: token: abcdefgh", []),
    ("AKIA" + "B" * 16 + " AKIA" + "B" * 15, [("access", 0, 20)]),
    ("x" + "0a" * 12 + " " + "0a" * 11, [("hex", 1, 25)]),
    ("toKen=" + "0f" * 12, [("assign", 0, 30), ("hex", 6, 30)]),
    ("paſſword=abcdefgh", []),
])
def test_secret_patterns(text, spans):
    assert [(kind, start, end) for start, _, kind, end, _ in secret_scan.find_candidates(text)] == spans


def test_tokens_that_touch_a_pattern_match_are_left_out():
    """Made-up credentials; the second token lies in an assignment, the third holds a hex string."""
    token = "Kp93LmNb54VcXz16QaWs87"
    text = f"{token} token={token} {token}-{'0123456789ab' * 2} {token}"
    assert [(kind, start) for start, _, kind, _, _ in secret_scan.find_candidates(text)] == [
        ("token", 0), ("assign", 23), ("hex", 75), ("token", 100)]


def test_copied_examples_and_live_tokens(spark, odd_documents, no_documents):
    example, own = "Zx81QwErTy72UiOpAs63Df", "Kp93LmNb54VcXz16QaWs87"
    rows = [(i, f"use {example} here", f"owner{i}") for i in range(5)] + [(9, f"my {own} !", "owner9"), (10, "password=letmein99", "owner9")]
    found = {r["doc_id"]: [(s["kind"], s["live"]) for s in r["spans"]]
             for r in secret_scan.scan(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {**{i: [] for i in range(5)}, 9: [("token", True)], 10: [("assign", True)]}
    assert secret_scan.scan(odd_documents).count() == odd_documents.count()
    assert secret_scan.scan(no_documents).count() == 0


def test_penalised_weights_without_terms():
    weights, bias = toxicity.fit_weights([np.array([], int)] * 4, np.array([0, 0, 0, 1]), [None] * 4, 0)
    assert len(weights) == 0 and bias == pytest.approx(np.log(1 / 3), abs=0.05)
