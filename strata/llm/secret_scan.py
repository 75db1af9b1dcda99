"""Find credentials in texts, and tell live-looking ones from copied examples.

Patterns find assigned secrets, access keys and long hex strings.  A wider net
takes any long token of mixed characters.  Over the whole corpus, each value's
hash is then counted by the distinct repositories and owners that hold it: a
value that many owners share is an example from a manual, one that stays with
its owner looks live.  Wide-net tokens are only reported if they look live.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import stored, table

MAX_OWNERS = 2
MIN_ENTROPY = 3.5
# Kind, pattern, group that holds the value, and the value's (or match's) least length.
PATTERNS = (
    ("assign", re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 1, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)
_KINDS = [kind for kind, *_ in PATTERNS]
_LONG_HEX = re.compile(r"[0-9a-f]{24,}")  # finds what the plain pattern finds, without its short matches
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
_SPAN = "array<struct<start: int, kind_no: int, kind: string, end: int, value_hash: string>>"


def _looks_random(value: str) -> bool:
    """Upper case, lower case and digits, spread evenly."""
    if not (re.search("[A-Z]", value) and re.search("[a-z]", value) and re.search("[0-9]", value)):
        return False
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= MIN_ENTROPY


def find_candidates(text: str) -> list[tuple[int, int, str, int, str]]:
    """Start, kind number, kind, end and value hash of each candidate, in order; offsets count code points."""
    found = []
    for number, (kind, pattern, group, least) in enumerate(PATTERNS):
        for match in (_LONG_HEX if kind == "hex" else pattern).finditer(text):
            if len(match[group]) >= least:
                found.append((match.start(), number, kind, match.end(), match[group]))
    taken = sorted((start, end) for start, _, _, end, _ in found)
    reach = list(accumulate((end for _, end in taken), max))
    for match in _TOKEN.finditer(text):
        # Of the spans that start before the token ends, one reaches into it if the furthest does.
        before = bisect_left(taken, (match.end(),))
        if _looks_random(match[0]) and (before == 0 or reach[before - 1] <= match.start()):
            found.append((match.start(), len(PATTERNS), "token", match.end(), match[0]))
    return [(*span, hashlib.sha256(value.encode()).hexdigest()) for *span, value in sorted(found)]


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
         repository_column: str = "doc_id", owner_column: str = "source", max_owners: int = MAX_OWNERS) -> DataFrame:
    """Credentials of every row, as ``spans`` ordered by start.

    Returns ``doc_id`` and ``spans``, an array of ``start``, ``kind_no``, ``kind``,
    ``end``, ``value_hash``, ``n_repositories``, ``n_owners`` and ``live`` (held by at most
    ``max_owners`` owners).  Other columns are ignored.  A NULL text has no spans; NULL
    repositories and owners aren't counted.  Repeated rows are reported each.
    """
    @F.pandas_udf(_SPAN)
    def candidates(texts: pd.Series) -> pd.Series:
        names = ("start", "kind_no", "kind", "end", "value_hash")
        return pd.Series([[dict(zip(names, c, strict=True)) for c in find_candidates(t)] for t in texts.fillna("")], dtype=object)

    rows = stored(docs.select(F.col(id_column).alias("doc_id"), F.col(repository_column).alias("repository"),
                              F.col(owner_column).alias("owner"), F.monotonically_increasing_id().alias("row"),
                              candidates(F.col(text_column).cast("string")).alias("found")), "secrets")
    each = rows.where(F.size("found") > 0).select("row", "repository", "owner", F.explode("found").alias("span"))
    # A widely copied value is counted within the tasks first, then by distinct holder.
    spread = (each.groupBy(F.col("span.value_hash").alias("value_hash"))
              .agg(F.countDistinct("repository").alias("n_repositories"), F.countDistinct("owner").alias("n_owners")))
    judged = (each.select("row", "span.*").join(spread, "value_hash").withColumn("live", F.col("n_owners") <= max_owners)
              .where(F.col("live") | (F.col("kind") != "token"))
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                  "start", "kind_no", "kind", "end", "value_hash", "n_repositories", "n_owners", "live"))).alias("spans")))
    empty = F.array().cast(judged.schema["spans"].dataType)
    return rows.join(judged, "row", "left").select("doc_id", F.coalesce("spans", empty).alias("spans"))


def _listed(spans) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of the pattern matches, and all spans."""
    found = scan(table(spark, folder, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in _KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(_KINDS))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
