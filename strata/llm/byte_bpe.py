"""Byte-level BPE token ids, built up a tree of text halves.

Encoding is a monoid: the ids of two neighbouring texts can be joined without
encoding them again.  Only a window around the seam is re-encoded.  It grows to
the nearest white space that follows another character on either side: the
split pattern lets white space only begin a match there, whatever stands around
it, so no token beyond the window can change.  Long texts are halved down to
short leaves and joined back; decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from strata.llm.tables import table, whole_text

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
LEAF_CHARS = 4096
SLICE_ROWS = 200
# The published split pattern of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Runs of white space too long for the pattern's look-ahead, which needs stack for each character.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
_BREAK = re.compile(r"(?<=\S)[ \n]")


class Tokenizer:
    """Encodes and decodes by the lines of a rank file (base64 token, rank)."""

    def __init__(self, rank_lines: bytes):
        self.bytes_of = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, rank_lines.splitlines())}

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        ranks = {token: rank for rank, token in self.bytes_of.items()}
        return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def leaves(self) -> tiktoken.Encoding:
        """Splits a text and encodes it; not needed for decoding."""
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def unsplit(self) -> tiktoken.Encoding:
        """Encodes a text as a single match of the split pattern."""
        return self._encoding(r"(?s:.+)")

    def encode_whole(self, text: str) -> list[int]:
        """Ids of a text without halving it.

        A run of white space is one match, less its last character if the text goes on.
        """
        ids, done = [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self.leaves.encode_ordinary(text[done:run.start()]) + self.unsplit.encode_ordinary(text[run.start():end])
            done = end
        return ids + self.leaves.encode_ordinary(text[done:])

    def encode(self, text: str, leaf_chars: int = LEAF_CHARS) -> list[int]:
        if len(text) <= leaf_chars:
            return self.encode_whole(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self.join(left, self.encode(left, leaf_chars), right, self.encode(right, leaf_chars))

    def join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """Ids of ``left + right`` from the ids of both."""
        tail, head = left[_last_break(left):], right[:_first_break(right)]
        kept = len(left_ids) - self._count(reversed(left_ids), tail)
        return left_ids[:kept] + self.encode_whole(tail + head) + right_ids[self._count(right_ids, head):]

    def _count(self, ids, text: str) -> int:
        """How many of the next ids spell ``text``."""
        left, n = len(text.encode("utf-8")), 0
        ids = iter(ids)
        while left > 0:
            left -= len(self.bytes_of[next(ids)])
            n += 1
        return n

    def decode(self, ids) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


def _last_break(text: str) -> int:
    """Start of the last white space that follows another character; 0 if there is none."""
    window = 32
    while True:
        found = [m.start() for m in _BREAK.finditer(text, max(0, len(text) - window))]
        if found or window >= len(text):
            return found[-1] if found else 0
        window *= 4


def _first_break(text: str) -> int:
    """Start of the first white space that follows another character; the text's length if there is none."""
    found = _BREAK.search(text)
    return found.start() if found else len(text)


@lru_cache(maxsize=2)
def tokenizer(rank_lines: bytes) -> Tokenizer:
    """One tokenizer per Python worker."""
    return Tokenizer(rank_lines)


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """A rank file's content, from ``folder`` or the folder that TOKENIZER_DIR names.

    The driver reads it once and sends it along with the functions (under 1 MB).
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in small batches, so that a worker holds few results at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def tokenize(docs: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text",
             kept: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the ``kept`` columns and ``token_ids`` of every whole text; NULL and empty texts give an empty list.

    The strings of special tokens are ordinary text.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), *kept, whole_text(text_column).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(ranks)
        for batch in _slices(batches):
            ids = [np.array(own.encode(text), np.int32) for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids]))
            yield pa.record_batch([*batch.columns[:-1], lists], names=["doc_id", *kept, "token_ids"])

    return rows.mapInArrow(encode, StructType([*rows.schema.fields[:-1], StructField("token_ids", ArrayType(IntegerType()))]))


def detokenize(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that ``token_ids`` spell; NULL gives NULL."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(ranks)
        for batch in _slices(batches):
            texts = [None if ids is None else own.decode(ids) for ids in batch.column("token_ids").to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    return tokens.mapInArrow(decode, StructType([*tokens.schema.fields, StructField("decoded", BinaryType())]))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, per document."""
    ranks = read_ranks()
    return (detokenize(tokenize(table(spark, folder, "documents"), ranks), ranks)
            .select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                    F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))
