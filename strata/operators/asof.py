"""As-of lookup: give each event the version in force at its time.

Versions of one key are turned into half-open validity intervals
``[start, next_start)`` with a window over the (small) version table; equal
starts give all but the last of them an empty interval.  Each event then
matches at most one version through an equi-join on the key plus a range
condition, so no event is multiplied by its candidate versions.  The join is a
:func:`strata.operators.joins.lookup_join`, so the version table is broadcast
when small and hot keys are salted otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join


def validity_intervals(versions: DataFrame, key: Column, start: str, order: Sequence[Column],
                       key_name: str = "__asof_key", until: str = "__asof_until") -> DataFrame:
    """Add ``key_name`` and ``until`` (the next version's start, NULL for the last)."""
    keyed = versions.withColumn(key_name, key)
    w = Window.partitionBy(key_name).orderBy(*order)
    return keyed.withColumn(until, F.lead(F.col(start)).over(w))


def asof_join(events: DataFrame, event_key: Column, event_time: str,
              versions: DataFrame, version_key: Column, version_start: str,
              order: Sequence[Column]) -> DataFrame:
    """Left-join each event to the version whose interval contains its time.

    ``order`` orders versions of one key (it must start with the start column
    and end with tie-breakers); versions with a NULL start never match.
    """
    vk, until = "__asof_key", "__asof_until"
    intervals = validity_intervals(versions.where(F.col(version_start).isNotNull()), version_key,
                                   version_start, order, vk, until)
    in_force = ((F.col(version_start) <= F.col(event_time))
                & (F.col(until).isNull() | (F.col(event_time) < F.col(until))))
    joined = lookup_join(events, intervals, event_key, F.col(vk), how="left", extra=in_force)
    return joined.drop(vk, until)
