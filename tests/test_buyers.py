"""Buyer counts from stored partial results."""

import datetime as dt

import pytest
from strata.plans.buyers import BUYER_COUNTS_SQL, buyer_count_rollup
from tests.oracle import duck


def test_counts_match_exact_ones_within_the_allowed_error(spark, mid_dir):
    got = {(r["period_type"], r["period_start"]): r for r in buyer_count_rollup(spark, mid_dir).collect()}
    want = {tuple(r[:2]): r[2:] for r in duck(mid_dir).execute(BUYER_COUNTS_SQL).fetchall()}
    assert got.keys() == want.keys()
    for period, (lines, revenue, customers) in want.items():
        assert (got[period]["lines"], got[period]["revenue"]) == (lines, revenue)
        assert abs(got[period]["approx_customers"] - customers) <= 0.05 * customers
