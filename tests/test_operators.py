"""Operators against brute-force versions on small hand-made data with skew and NULLs."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.asof import asof_join
from strata.operators.joins import lookup_join
from strata.operators.keys import with_surrogate_key
from strata.operators.scan import max_of_smaller


def test_surrogate_key_equals_global_row_number(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([None, 1, 2, 3, 5, 8]), rnd.choice([None, "a", "b", "c"]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, s string, i int")
    order = [F.col("k").asc_nulls_first(), F.col("s").asc_nulls_first(), F.col("i").asc_nulls_first()]
    got = {r.i: r.key for r in with_surrogate_key(df, "key", order, partitions=7).collect()}
    want = {r.i: r.key for r in df.select("i", F.row_number().over(Window.orderBy(*order)).alias("key")).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, 501))


def test_surrogate_key_on_empty_input(spark):
    df = spark.createDataFrame([], "k int")
    assert with_surrogate_key(df, "key", [F.col("k")]).count() == 0


def test_surrogate_key_plan_has_no_single_partition_step(spark):
    df = spark.range(100).withColumn("k", F.col("id") % 10)
    out = with_surrogate_key(df, "key", [F.col("k"), F.col("id")])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_salted_lookup_join_equals_plain_join(spark):
    # One hot key holds most left rows; the lookup side repeats a key too.
    left = spark.createDataFrame([(1 if i % 3 else i % 50, i) for i in range(3000)] + [(None, -1)], "k int, v int")
    right = spark.createDataFrame([(1, "one"), (1, "uno"), (2, "two"), (7, "seven")], "rk int, name string")
    salted = lookup_join(left, right, F.col("k"), F.col("rk"), max_broadcast_rows=0, hot_fraction=0.01, salts=8)
    plain = left.join(right, F.col("k") == F.col("rk"), "left")
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_salted_inner_join_with_extra_condition(spark):
    left = spark.createDataFrame([(1, i) for i in range(200)] + [(2, 1)], "k int, v int")
    right = spark.createDataFrame([(1, j) for j in range(5)] + [(2, 0)], "rk int, w int")
    cond = F.col("v") % 5 == F.col("w")
    salted = lookup_join(left, right, F.col("k"), F.col("rk"), how="inner", extra=cond,
                         max_broadcast_rows=0, hot_fraction=0.05, salts=4)
    plain = left.join(right, (F.col("k") == F.col("rk")) & cond, "inner")
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))


def test_max_of_smaller_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 60), dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 900))) for _ in range(400)]
    rows.append((None, dt.date(2030, 1, 1)))
    df = spark.createDataFrame(rows, "n long, d date")
    got = sorted((r.n, r.d, r.m) for r in max_of_smaller(df, "n", "d", "m", partitions=6).collect()
                 if r.n is not None)
    want = sorted((n, d, max([d2 for n2, d2 in rows if n2 is not None and n2 < n], default=None))
                  for n, d in rows if n is not None)
    assert got == want


def test_asof_join_picks_latest_start_and_larger_id_on_ties(spark):
    versions = spark.createDataFrame([
        (1, "P", dt.date(2020, 1, 1), 10), (2, "P", dt.date(2020, 6, 1), 20), (3, "P", dt.date(2020, 6, 1), 30),
        (4, "p ", dt.date(2021, 1, 1), 40), (5, "P", None, 50), (6, "Q", dt.date(2020, 1, 1), 60)],
        "prd_id long, pk string, start date, cost int")
    events = spark.createDataFrame([
        ("P", dt.date(2019, 12, 31)), ("P", dt.date(2020, 1, 1)), ("P", dt.date(2020, 7, 1)),
        ("P", dt.date(2022, 1, 1)), ("P", None), ("Z", dt.date(2020, 7, 1)), ("P", dt.date(2020, 7, 1))],
        "ek string, at date")
    out = asof_join(events, F.upper(F.rtrim("ek")), "at", versions, F.upper(F.rtrim("pk")), "start",
                    [F.col("start"), F.col("prd_id")])
    got = sorted(((r.ek, r.at, r.prd_id) for r in out.collect()), key=repr)
    want = sorted([("P", dt.date(2019, 12, 31), None), ("P", dt.date(2020, 1, 1), 1), ("P", dt.date(2020, 7, 1), 3),
                   ("P", dt.date(2022, 1, 1), 4), ("P", None, None), ("Z", dt.date(2020, 7, 1), None),
                   ("P", dt.date(2020, 7, 1), 3)], key=repr)
    assert got == want
