"""Links between similar rows: comparing groups in blocks, and connected components of what was found."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored


def block_pairs(row_hash: Column, blocks: Column) -> Column:
    """The pairs of blocks, as structs ``low`` and ``high``, that hold a row's own block.

    A group cut into ``blocks`` blocks and grouped by these pairs brings any two of its rows together.
    """
    own = F.pmod(row_hash, blocks)
    return F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1),
                       lambda other: F.struct(F.least(other, own).alias("low"), F.greatest(other, own).alias("high")))


def connecting_links(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Enough links to connect every two of ``count`` positions that near ones connect, one per position at most.

    ``near(at, rest)`` says which positions of ``rest`` are near ``at``.
    """
    rest, links = np.arange(count), []
    while len(rest) > 1:
        front, rest = [int(rest[0])], rest[1:]
        while front and len(rest):
            at = front.pop()
            close = near(at, rest)
            if close.any():
                found = rest[close].tolist()
                links += [(at, f) for f in found]
                front += found
                rest = rest[~close]
    return links


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("root"))
    return (edges.join(least, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
            .unionByName(least.withColumnRenamed("root", "b")))


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to over any path.

    ``links`` has two bigint columns ``a`` and ``b``.  Only linked nodes are
    returned, roots excluded.  A round halves the depth of the trees at least,
    and each round's edges are written out, so no plan grows with the rounds.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        edges = stored(_small_star(_large_star(edges).distinct()).distinct(), "stars")
