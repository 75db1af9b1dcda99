"""Property tests of the numeric rules against plain-Python statements of them."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions import int_to_date, repair_amount, repair_price

small = st.one_of(st.none(), st.integers(min_value=-5000, max_value=5000))


def expected_amount(a, q, p):
    if q is None or p is None:
        product = None
    else:
        product = q * abs(p)
    bad = a is None or a <= 0 or (product is not None and a != product)
    return product if bad else a


def expected_price(a, q, p):
    if p is None or p == 0:
        if a is None or q is None or q == 0:
            return None
        return int(a / q)
    return abs(p)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(small, small, small), min_size=1, max_size=300))
def test_repairs_match_their_definition(spark, rows):
    df = spark.createDataFrame(rows, "a int, q int, p int")
    got = [tuple(r) for r in df.select(repair_amount("a", "q", "p"), repair_price("a", "q", "p")).collect()]
    assert got == [(expected_amount(*r), expected_price(*r)) for r in rows]


def expected_date(v):
    if v is None or v == 0 or len(str(v)) != 8:
        return None
    try:
        return dt.datetime.strptime(str(v), "%Y%m%d").date()
    except ValueError:
        return "invalid"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-99_999_999, max_value=199_999_999),
                          st.dates(min_value=dt.date(1000, 1, 1)).map(lambda d: int(d.strftime("%Y%m%d")))),
                min_size=1, max_size=300))
def test_integer_dates_match_their_definition(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = [r[0] for r in df.select(int_to_date("v", "null")).collect()]
    want = [expected_date(v) for v in values]
    assert got == [None if w == "invalid" else w for w in want]
