"""Mixing, conversations, URL rules, archives and the pipeline on made-up rows."""

import base64
import gzip
import hashlib
import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from strata.llm import chat, mixing, url_rules, warc


def test_pattern_stays_within_one_block_of_the_target():
    rng = random.Random(3)
    for _ in range(40):
        shares = {str(i): rng.randint(1, 40) for i in range(rng.randint(1, 9))}
        total, done = sum(shares.values()), Counter()
        for slot, source in enumerate(mixing.pfair_pattern(shares), 1):
            done[source] += 1
            assert all(abs(done[s] - share * slot / total) < 1 for s, share in shares.items())


def test_mix_holds_every_row_and_follows_the_weights(spark, odd_documents, no_documents):
    rows = [(i, "a" if i % 3 else "b") for i in range(900)] + [(900 + i, None) for i in range(20)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string"), {"a": 3, "b": 1}, block_rows=5).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(920))
    blocks = sorted({(r["slot"], r["source"]) for r in got})
    assert [slot for slot, _ in blocks] == list(range(184))
    assert all(abs(Counter(s for _, s in blocks[:n])["a"] - 0.6 * n) < 1 for n in range(1, 20))
    ordered = mixing.in_mix_order(odd_documents)
    assert ordered.columns == odd_documents.columns and ordered.count() == odd_documents.count()
    assert mixing.mix(no_documents).count() == mixing.in_mix_order(no_documents).count() == 0


def test_every_participant_gets_a_perspective(spark):
    """The dialogue is made up."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi <|im_end|>"), (1, 2, "Bob B", "Hello"), (1, 3, "Ann", None), (2, None, None, "?"),
            (2, None, None, "?"), (3, 0, "system", "Alone.")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r["conv_id"], r["assistant"], r["part"]): r for r in chat.perspectives(messages, part_messages=3).collect()}
    assert set(got) == {(1, "Ann", 0), (1, "Ann", 1), (1, "Bob B", 0), (1, "Bob B", 1), (2, "", 0)}
    ann = got[1, "Ann", 0]
    assert ann["text"] == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi < |im_end|><|im_end|>\n"
                           "<|im_start|>user name=Bob_B\nHello<|im_end|>\n")
    assert [ann["text"][m["start"]:m["end"]] for m in ann["mask"]] == ["Hi < |im_end|><|im_end|>"]
    assert got[1, "Bob B", 1]["mask"] == [] and got[2, "", 0]["n_messages"] == 2
    assert chat.perspectives(messages.limit(0)).count() == 0


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://WWW.Example.com/en/1?x#y", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("http://blog.example.com/en/", "blog.example.com", "/en/", "example.com/en/", "block"),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("http://a.net/es/x://b", "a.net", "/es/x://b", "net/es/", "block"),
    ("http://com", "com", "", None, "allow"),
    ("//no.scheme/", "", "", None, "allow"),
    (None, "", "", None, "allow"),
])
def test_longest_rule_decides(spark, url, host, path, rule, verdict):
    got = url_rules.judge_urls(spark.createDataFrame([(1, url)], "page_id long, url string")).first()
    assert tuple(got)[1:5] == (host, path, rule, verdict)


def test_learned_combinations_block_similar_urls(spark):
    """Given rules block 19 of 20 URLs about pills and allow those about books; the last one about pills is learned."""
    urls = [f"http://bad.org/shop/pills/{i}" for i in range(19)] + ["http://other.org/shop/pills/1"]
    urls += [f"http://other.org/shop/books/{i}" for i in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in url_rules.judge_urls(
        pages, [("block", "bad.org", "/"), ("allow", "other.org", "/shop/books/")], min_support=0.1, min_urls=10).collect()}
    assert got[19]["verdict"] == "block" and got[19]["learned"] == ["path:pills"] and got[19]["rule"] is None
    assert {got[i]["verdict"] for i in range(20, 40)} == {"allow"}
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


def test_urls_with_many_common_words_are_judged(spark):
    """Words that nearly all URLs share have 2^200 combinations; 60 URLs each lack one of them."""
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(200)]
    urls = [f"http://bad.org/{'/'.join(w for j, w in enumerate(words) if j != i)}" for i in range(60)]
    urls += [f"http://good.org/{'/'.join(words[:100])}/{i}" for i in range(40)] + [f"http://new.org/{'/'.join(words)}"]
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls * 2)], "page_id long, url string, tokens string, row int")
    got = url_rules.judge_urls(pages, [("block", "bad.org", "/"), ("allow", "good.org", "/")]).collect()
    assert len(got) == 202
    assert {r["verdict"] for r in got if r["host"] == "new.org"} == {"block"}


def test_mined_rules_match_brute_force(spark):
    """Random made-up URLs of up to ten common words; seven words that are harmless alone go with a block together."""
    rng, words = random.Random(4), [f"w{c}" for c in "abcdefghij"]
    urls = [{w for w in words if rng.random() < 0.7} for _ in range(400)]
    judged = [(i, sorted(url), int(set(words[:7]) <= url or rng.random() < 0.1)) for i, url in enumerate(urls)]
    expected = {}
    for size in range(1, len(words) + 1):
        for items in itertools.combinations(words, size):
            blocked = [b for _, tokens, b in judged if set(items) <= set(tokens)]
            if len(blocked) >= 12 and sum(blocked) / len(blocked) >= 0.8 and not any(set(e) < set(items) for e in expected):
                expected[items] = sum(blocked) / len(blocked)
    table = spark.createDataFrame(judged, "row long, tokens array<string>, blocked int")
    got = url_rules.mine_block_rules(table, url_rules.frequent_tokens(table, 12), 12, 0.8).collect()
    assert {tuple(r["rule_items"]): r["confidence"] for r in got} == expected and len(got) == len(expected)
    assert max(map(len, expected)) == 7


def test_given_rules_match_brute_force(spark):
    rng = random.Random(8)
    hosts = ["com", "example.com", "www.example.com", "a.www.example.com", "badexample.com", "net", "x.net", "org", ""]
    urls = [f"{rng.choice(['http://', 'HTTPS://', '//', ''])}{rng.choice([str.lower, str.upper])(rng.choice(hosts))}"
            f"{rng.choice(['', '/', '/en/', '/en', '/es/a', '/fr/?q=/en/', '?/en/', '#/es/', '/EN/'])}" for _ in range(400)]
    expected = {}
    for i, url in enumerate(urls):
        rest = url.partition("://")[2]
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fitting = [(len(h + start), h + start, verdict) for verdict, h, start in url_rules.RULES
                   if (host == h or host.endswith("." + h)) and path.startswith(start)]
        expected[i] = (host, path, *(max(fitting)[1:] if fitting else (None, None)))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_rules.judge_urls(pages).collect():
        host, path, rule, verdict = expected[r["page_id"]]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule) and verdict in (None, r["verdict"])


def test_archives_round_trip_with_revisits(spark, tmp_path):
    long = "<p>é</p>" * 40
    rows = [(1, "http://a/ b\r\n", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    read = warc.read_archives(warc.write_archives(pages, str(tmp_path)), str(tmp_path)).collect()
    by_id = {r["record_id"]: r for r in read}
    assert len(read) == 6 and {r["gap"] for r in read} == {None}
    assert (by_id["urn:page:2"]["record_type"], by_id["urn:page:2"]["refers_to"]) == ("revisit", "urn:page:1")
    assert by_id["urn:page:2"]["payload_digest"] == by_id["urn:page:1"]["payload_digest"]
    assert by_id["urn:page:2"]["payload_bytes"] == len(long.encode()) and by_id["urn:page:"]["record_type"] == "response"
    assert bytes(by_id["urn:page:1"]["payload"]).decode() == long and by_id["urn:page:1"]["url"] == "http://a/%20b%0D%0A"


@pytest.mark.parametrize("packed", [True, False])
def test_reader_recovers_after_damage(packed):
    """The archives are damaged on purpose: a flipped byte, garbage between records, and a cut end."""
    records = [warc.record_bytes(i, "http://a/", f"page {i} WARC/1.1 inside ".encode() * 9) for i in range(5)]
    parts = [gzip.compress(r) for r in records] if packed else records
    middle = len(parts[1]) - 12
    parts[1] = parts[1][:middle] + bytes([parts[1][middle] ^ 255]) + parts[1][middle + 1:]
    data = parts[0] + parts[1] + parts[2] + b"garbage \x1f\x8b\x08 WARC/1.0" + parts[3] + parts[4][:-20]
    found = list(warc.read_records(pa.BufferReader(data)))
    assert [h["warc-record-id"] for _, _, h, _, _ in found if h] == [f"<urn:page:{i}>" for i in (0, 2, 3)]
    gaps = [(at, n) for at, n, h, _, _ in found if h is None]
    start = len(parts[0] + parts[1] + parts[2])
    assert gaps == [(len(parts[0]), len(parts[1])), (start, 20), (len(data) - len(parts[4]) + 20, len(parts[4]) - 20)]


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("damage", ["cut", "flipped", "record"])
def test_reader_keeps_whole_records_of_a_damaged_member(level, damage):
    """Made-up archives: one member holds 40 records and is damaged on purpose; an intact member follows."""
    rng = random.Random(7)
    records = [warc.record_bytes(i, "http://a/", rng.randbytes(3000).hex().encode()) for i in range(40)]
    if damage == "record":
        records[20] = records[20][:-100] + b"?" + records[20][-99:]
    data = gzip.compress(b"".join(records), level, mtime=0)
    if damage == "cut":
        data = data[:len(data) // 2]
    if damage == "flipped":
        data = data[:len(data) // 2] + bytes([data[len(data) // 2] ^ 255]) + data[len(data) // 2 + 1:]
    found = list(warc.read_records(pa.BufferReader(data + gzip.compress(warc.record_bytes(99, None, b"next")))))
    ids = [int(h["warc-record-id"].strip("<>").rpartition(":")[2]) for _, _, h, _, _ in found if h]
    assert ids == sorted(set(ids)) and set(range(19)) <= set(ids) and ids[-1] == 99
    assert any(h is None for _, _, h, _, _ in found)
    if damage == "record":
        assert ids == [*range(20), *range(21, 40), 99]


@pytest.mark.parametrize("kind", ["sha1", "sha256"])
@pytest.mark.parametrize("spell", [bytes.hex, lambda digest: digest.hex().upper(), lambda digest: base64.b32encode(digest).decode()])
def test_reader_checks_digests_in_either_spelling(kind, spell):
    """A made-up record, once as it is and once with a payload byte changed on purpose."""
    block = b"some payload"
    head = f"WARC/1.0\r\nWARC-Block-Digest: {kind}:{spell(hashlib.new(kind, block).digest())}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
    found = [list(warc.read_records(pa.BufferReader(head + b + b"\r\n\r\n"))) for b in (block, b"some pAyload")]
    assert [[gap for *_, gap in rows] for rows in found] == [[None], ["digest doesn't fit"]]


def test_reader_takes_headers_of_any_length_from_intact_members():
    url = "http://a/" + "x" * 3_000_000
    (_, _, headers, _, gap), = warc.read_records(pa.BufferReader(gzip.compress(warc.record_bytes(1, url, b"page"))))
    assert gap is None and headers["warc-target-uri"] == url


def test_pipeline_stages_keep_the_columns(spark, small_dir, odd_documents):
    docs = odd_documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, small_dir), "stage")
        assert docs.columns == odd_documents.columns, name
    assert {len(r["token_ids"]) > 0 for r in corpus_pipeline.encode(spark, docs, small_dir).collect()} == {True, False}


def test_tokens_keep_the_order_of_a_mix_in_several_files(spark):
    """Documents grow longer along the mix, so its last files are the largest, which Spark reads first."""
    ids = spark.createDataFrame([(i, "a" if i % 3 else "b") for i in range(1500)], "doc_id long, source string")
    places = mixing.mix(ids).orderBy("slot", "position").collect()
    rows = [(r["doc_id"], r["source"], " ".join(str(i * k) for k in range(1 + i // 4))) for i, r in enumerate(places)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixed = corpus_pipeline.stored(mixing.in_mix_order(docs), "mixed")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(mixed.inputFiles()) > 3
    tokens = sorted(corpus_pipeline.encode(spark, mixed, "").collect(), key=lambda r: r["mix_position"])
    assert [r["mix_position"] for r in tokens] == list(range(1500))
    assert [r["doc_id"] for r in tokens] == [r["doc_id"] for r in places]
