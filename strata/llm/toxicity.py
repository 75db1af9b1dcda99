"""A toxicity classifier that scores mentions of different groups alike.

Logistic regression on how often words and word beginnings occur per 1,000 words
of a text, so that long texts don't collect a high score by chance.  Each labelled
text that names a group of people gets a counterpart in which the group is
swapped for another one.  Training penalises the difference between the scores
of both, so what counts is how a text speaks about people and not about whom,
and neutral mentions of a group that is often insulted aren't held against it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import stored, table, whole_text

MAX_TRAINING_ROWS = 10_000
VOCABULARY = 4_000
THRESHOLD = 0.3
SWAP_PENALTY = 1.0
_MIN_TEXTS = 3
# Likelihood-ratio statistic a term must reach; by chance about one in 10,000 does.
_MIN_EVIDENCE = 15.0
_PREFIXES = (4, 6)
_WORD = re.compile(r"[^\W\d_]+")

# Words that name groups of people; a word is swapped for the next one of its line.
IDENTITY_TERMS = (
    "women men", "woman man", "girls boys", "muslim christian jewish hindu buddhist atheist",
    "muslims christians jews hindus buddhists atheists", "black white asian latino", "gay straight lesbian bisexual",
    "transgender cisgender", "african european american mexican chinese indian", "immigrants natives refugees",
    "disabled healthy", "old young", "frauen männer", "muslime christen juden", "femmes hommes", "musulmans chrétiens juifs",
    "mujeres hombres", "musulmanes cristianos judíos",
)
_NEXT = {word: line.split()[(i + 1) % len(line.split())] for line in IDENTITY_TERMS for i, word in enumerate(line.split())}


def terms(text: str) -> dict[str, float]:
    """Occurrences per 1,000 words of the text's words, and of the beginnings of longer ones marked by a hyphen."""
    words = Counter(_WORD.findall(text.lower()))
    counts = Counter(words)
    for word, n in words.items():
        for length in _PREFIXES:
            if len(word) > length:
                counts[word[:length] + "-"] += n
    scale = 1000 / max(words.total(), 1)
    return {term: n * scale for term, n in counts.items()}


def amounts(text: str, known: Container[str]) -> dict[str, float]:
    """What each known term of the text counts; the logarithm keeps one word of a short text from deciding alone."""
    return {term: math.log1p(rate) for term, rate in terms(text).items() if term in known}


def swapped(text: str) -> str:
    """The lower-cased text with every identity term replaced by the next of its kind."""
    return _WORD.sub(lambda m: _NEXT.get(m[0], m[0]), text.lower())


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        logit = self.bias + sum(self.weights[t] * x for t, x in amounts(text, self.weights).items())
        return float(1 / (1 + np.exp(-np.clip(logit, -50, 50))))


def fit_weights(texts: list[np.ndarray], labels: np.ndarray, counterparts: list[np.ndarray | None], size: int,
                swap_penalty: float = SWAP_PENALTY, l2: float = 1e-3, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise log loss + penalty * mean squared logit change under swaps.

    In ``texts`` and ``counterparts``, term numbers below ``size`` and the terms' amounts take turns.
    """
    def columns(arrays: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat = np.concatenate([np.zeros(0), *arrays])
        return np.repeat(np.arange(len(arrays)), [len(a) // 2 for a in arrays]), flat[::2].astype(int), flat[1::2]

    rows, cols, values = columns(texts)
    pairs = [(a, b) for a, b in zip(texts, counterparts, strict=True) if b is not None]
    own, other = columns([a for a, _ in pairs]), columns([b for _, b in pairs])
    pair_rows, pair_cols = np.append(own[0], other[0]), np.append(own[1], other[1])
    differences = np.append(own[2], -other[2])
    w, rate = np.zeros(size + 1), np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    w[size] = np.log(rate / (1 - rate))
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        logits = np.bincount(rows, w[cols] * values, len(texts)) + w[size]
        error = (1 / (1 + np.exp(-np.clip(logits, -50, 50))) - labels) / len(texts)
        slope = np.append(np.bincount(cols, error[rows] * values, size) + l2 * w[:size] / max(size, 1), error.sum())
        if pairs:
            change = np.bincount(pair_rows, differences * w[pair_cols], len(pairs))
            slope[:size] += 2 * swap_penalty / len(pairs) * np.bincount(pair_cols, differences * change[pair_rows], size)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return w[:size], float(w[size])


def train(labelled: DataFrame, vocabulary: int = VOCABULARY, swap_penalty: float = SWAP_PENALTY) -> ToxicityModel:
    """Fit a model to ``text`` and ``toxic`` (0 or 1); rows without a label are left out.

    The caller bounds the number of rows.  The terms that tell the classes apart
    best are counted on the cluster; term numbers and amounts of the texts go to the driver.
    Without rows of both classes the model gives every text the share of toxic rows.
    """
    labelled = labelled.select(whole_text("text").alias("text"), F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    totals = labelled.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    n, toxic = totals["n"], totals["toxic"]
    if not 0 < toxic < n:
        share = (toxic + 0.01) / (n + 1)
        return ToxicityModel({}, float(np.log(share / (1 - share))))

    @F.pandas_udf("array<string>")
    def all_terms(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(terms(t)) for t in texts], dtype=object)

    counts = (labelled.select(F.explode(all_terms("text")).alias("term"), "toxic").groupBy("term")
              .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).where(F.col("n") >= _MIN_TEXTS))
    # Log-likelihood ratio of the term's occurrence in both classes.
    cells = [(F.col("toxic"), F.col("n") * toxic / n), (F.col("n") - F.col("toxic"), F.col("n") * (n - toxic) / n),
             (toxic - F.col("toxic"), (n - F.col("n")) * toxic / n),
             (n - toxic - F.col("n") + F.col("toxic"), (n - F.col("n")) * (n - toxic) / n)]
    ratio = reduce(Column.__add__, [F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0) for seen, expected in cells])
    telling = counts.withColumn("evidence", 2 * ratio).where(F.col("evidence") >= _MIN_EVIDENCE)
    chosen = [r["term"] for r in telling.orderBy(F.desc("evidence"), "term").limit(vocabulary).collect()]
    number = {term: i for i, term in enumerate(chosen)}

    def numbers(text: str) -> list[float]:
        return [x for term, amount in sorted(amounts(text, number).items()) for x in (number[term], amount)]

    @F.pandas_udf("array<double>")
    def own(texts: pd.Series) -> pd.Series:
        return pd.Series([numbers(t) for t in texts], dtype=object)

    @F.pandas_udf("array<double>")
    def counterpart(texts: pd.Series) -> pd.Series:
        pairs = ((t.lower(), swapped(t)) for t in texts)
        return pd.Series([None if a == b else numbers(b) for a, b in pairs], dtype=object)

    rows = labelled.select("toxic", own("text").alias("own"), counterpart("text").alias("other")).collect()
    weights, bias = fit_weights([np.array(r["own"], float) for r in rows], np.array([r["toxic"] for r in rows]),
                                [None if r["other"] is None else np.array(r["other"], float) for r in rows],
                                len(chosen), swap_penalty)
    return ToxicityModel(dict(zip(chosen, weights.tolist(), strict=True)), bias)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return scored(text)


def held_out(id_column: str) -> Column:
    """True for the quarter of the ids that training never sees."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit a model to the labelled documents outside the held-out quarter.

    Above ``max_rows`` labels, a hash of the id picks about that many of them.
    """
    usable = labels.where(~held_out("doc_id") & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    usable = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_rows / max(usable.count(), 1))
    picked = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col("doc_id"), F.col("text")).join(F.broadcast(picked), "doc_id").select("text", "toxic")
    return train(stored(texts, "toxicity-training"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from :data:`THRESHOLD` on) of every row.

    Only the text decides the score; a NULL text counts as empty.
    """
    model = train_on_labels(docs, labels)
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity_score(whole_text("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with all its columns, less the rows that the model calls toxic."""
    return docs.where(toxicity_score(whole_text("text"), train_on_labels(docs, labels)) < THRESHOLD)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model trained on the labelled ones."""
    return score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
