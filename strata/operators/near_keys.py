"""Matching keys that differ by one typing error, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_one_left_out(keys: DataFrame, name: str) -> DataFrame:
    """Each key as it is (position 0) and once without each of its characters."""
    key = F.col(name)

    def without(i):
        return F.struct(F.concat(F.substr(key, F.lit(1), F.greatest(i - 1, F.lit(0))), F.substr(key, i + 1)).alias("rest"),
                        i.alias(f"{name}_at"), F.when(i > 0, F.substr(key, i, F.lit(1))).alias(f"{name}_char"))

    return keys.select(name, F.inline(F.transform(F.sequence(F.lit(0), F.length(key)), without)))


def one_edit_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of different keys that a single edit turns into each other.

    An edit inserts, removes or replaces a character, or swaps two neighbours.  ``left``
    has the keys ``a`` and ``right`` the keys ``b``, each once.  Two such keys are equal once the
    right character is left out of one or both, so keys meet in a join on what is left;
    the places and characters left out then tell whether it was one edit.
    Both sides are shuffled: keys compress so well that Spark would take millions for a small table to broadcast.
    """
    pairs = _with_one_left_out(left, "a").join(_with_one_left_out(right, "b").hint("merge"), "rest").where("a <> b")
    inserted = (F.col("a_at") == 0) | (F.col("b_at") == 0)
    replaced = F.col("a_at") == F.col("b_at")
    swapped = (F.abs(F.col("a_at") - F.col("b_at")) == 1) & (F.col("a_char") == F.col("b_char"))
    return pairs.where(inserted | replaced | swapped).select("a", "b").distinct()
