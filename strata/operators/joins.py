"""Lookup joins that stay fast when one side is small or one key is hot.

``lookup_join`` is a left (or inner) equi-join of a large driving table to a
lookup table:

* When the lookup side is provably small (at most ``max_broadcast_rows``,
  checked by counting it) it is broadcast, so the large side is never shuffled
  and its skew does not matter.
* Otherwise both sides are shuffled on the key, even if Spark takes the lookup
  side, which compresses well, for small enough to broadcast.  Keys that hold at least
  ``hot_fraction`` of the driving rows are salted: their driving rows are
  spread by a hash of the row over as many sub-keys as they exceed that
  fraction, and the matching lookup rows are replicated once per sub-key.  At
  most ``1 / hot_fraction`` keys can be hot, so the list of hot keys has a
  proven size bound.  Rows with a NULL key, which match nothing, are spread too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 200_000
DEFAULT_HOT_FRACTION = 0.001

# Session settings that override the defaults above for every lookup.
MAX_BROADCAST_ROWS_SETTING = "strata.lookup.maxBroadcastRows"
HOT_FRACTION_SETTING = "strata.lookup.hotFraction"


def _setting(df: DataFrame, name: str, default, kind):
    value = df.sparkSession.conf.get(name, None)
    return default if value is None else kind(value)


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; each task sends one count, never rows."""
    return df.count() <= max_rows


def hot_keys(df: DataFrame, key: Column, fraction: float = DEFAULT_HOT_FRACTION) -> DataFrame:
    """Keys ``k`` with at least ``fraction`` of the rows, NULL included, and how often they exceed it (``parts``).

    One pass counts rows per key (a partial, map-side aggregation, so hot
    keys do not skew it).  At most ``1 / fraction`` keys can qualify, so the
    result has a proven size bound; it is returned as a local table that can
    be broadcast.
    """
    counts = (df.select(key.alias("k")).groupBy("k").agg(F.count(F.lit(1)).alias("n"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        total = counts.agg(F.sum("n")).first()[0] or 0
        threshold = max(2, int(total * fraction))
        hot = counts.where(F.col("n") >= threshold).select("k", F.ceil(F.col("n") / threshold).alias("parts"))
        rows = hot.collect()
        return df.sparkSession.createDataFrame(rows, hot.schema)
    finally:
        counts.unpersist()


def lookup_join(left: DataFrame, right: DataFrame, left_key: Column | str, right_key: Column | str,
                how: str = "left", extra: Column | None = None,
                max_broadcast_rows: int | None = None,
                hot_fraction: float | None = None, salts: int | None = None, keys_of: DataFrame | None = None,
                spread_by: Sequence[str] | None = None) -> DataFrame:
    """Join ``left`` to ``right`` on ``left_key == right_key`` (and ``extra``).

    A key given as a column name is joined on directly, so several lookups
    on the same driving column share one shuffle of the driving side.  A key
    given as an expression is computed into a helper column that is dropped
    from the result.  ``extra`` may refer to columns of both sides by name.
    ``salts`` fixes the number of sub-keys per hot key.  ``keys_of`` names a cheaper
    DataFrame on which to count hot keys, such as the driving rows before an
    earlier join, so that this join is not run just for counting.  ``spread_by`` names the columns whose hash deals out
    the rows of hot keys (default: all).  Where columns are costly expressions, name a few plain ones that differ
    from row to row: hashing all computes each of them once more, even if nobody reads it.  Limits not given come
    from the session settings ``strata.lookup.*`` or the module defaults.
    """
    if max_broadcast_rows is None:
        max_broadcast_rows = _setting(left, MAX_BROADCAST_ROWS_SETTING, DEFAULT_MAX_BROADCAST_ROWS, int)
    if hot_fraction is None:
        hot_fraction = _setting(left, HOT_FRACTION_SETTING, DEFAULT_HOT_FRACTION, float)
    lt, lk = _keyed(left, left_key, "__strata_lk")
    rt, rk = _keyed(right, right_key, "__strata_rk")
    helpers = [c for c in ("__strata_lk", "__strata_rk") if c in (lk, rk)]
    cond = F.col(lk) == F.col(rk)
    if extra is not None:
        cond = cond & extra
    if fits_broadcast(right, max_broadcast_rows):
        return lt.join(F.broadcast(rt), cond, how).drop(*helpers)
    if keys_of is None:
        hot = hot_keys(lt, F.col(lk), hot_fraction)
    else:
        hot = hot_keys(keys_of, F.col(left_key) if isinstance(left_key, str) else left_key, hot_fraction)
    hot = hot.select("k", (F.col("parts") if salts is None else F.lit(salts).cast("long")).alias("__strata_hot"))
    if hot.isEmpty():
        return lt.join(rt.hint("merge"), cond, how).drop(*helpers)
    ls, rs, hk = "__strata_ls", "__strata_rs", "__strata_hk"
    hot = F.broadcast(hot.withColumnRenamed("k", hk))
    row_hash = F.xxhash64(*[F.col(c) for c in spread_by or left.columns])
    lt = (lt.join(hot, F.col(lk) == F.col(hk), "left")
          .withColumn(ls, F.when(F.col(lk).isNull(), F.pmod(row_hash, F.lit(int(1 / hot_fraction))))
                      .when(F.col("__strata_hot").isNotNull(), F.pmod(row_hash, F.col("__strata_hot"))).otherwise(F.lit(0).cast("long")))
          .drop(hk, "__strata_hot"))
    every_salt = F.sequence(F.lit(0).cast("long"), F.col("__strata_hot") - 1)
    rt = (rt.join(hot, F.col(rk) == F.col(hk), "left")
          .withColumn(rs, F.explode(F.when(F.col("__strata_hot").isNotNull(), every_salt).otherwise(F.array(F.lit(0).cast("long")))))
          .drop(hk, "__strata_hot"))
    return lt.join(rt.hint("merge"), cond & (F.col(ls) == F.col(rs)), how).drop(*helpers, ls, rs)


def _keyed(df: DataFrame, key: Column | str, helper: str) -> tuple[DataFrame, str]:
    if isinstance(key, str):
        return df, key
    return df.withColumn(helper, key), helper
