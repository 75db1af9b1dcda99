"""Deduplication and version history operators.

``keep_latest`` keeps one row per key (the newest); ``close_intervals`` turns a
list of version start dates into validity intervals; ``current_versions`` keeps
the open versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any key column is NULL (pushed down to the scan)."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df.where(cond) if cond is not None else df


def tiebreak_order(df: DataFrame, used: Sequence[str]) -> list[Column]:
    """The remaining columns, ascending with NULL first, in schema order.

    Appending these to an ordering makes it total, so the chosen row never
    depends on how the data was partitioned.
    """
    return [F.col(c).asc_nulls_first() for c in df.columns if c not in set(used)]


def keep_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order_by`` (a top-1 per group).

    Spark plans ``row_number() == 1`` with a partial group limit before the
    shuffle, so a key holding many rows ships at most one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    rank = "__strata_rank"
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def next_start_end(partition_by: Sequence[Column], order_by: Sequence[Column], start: Column) -> Column:
    """End of a version: the next version's start date minus one day.

    NULL for the last version of a key and when the next start is NULL.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return F.date_sub(F.lead(start).over(w).cast("date"), 1)


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Versions that are still open: their derived end date is NULL."""
    return df.where(F.col(end).isNull())
