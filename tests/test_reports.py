"""Reports on made-up sales, with expected rows worked out by hand."""

import datetime as dt

import pytest

from strata.plans import analytics

D = dt.date
FACT = ("order_number string, product_key long, customer_key long, order_date date, shipping_date date, due_date date, "
        "sales_amount int, quantity int, price int")


@pytest.fixture(scope="module")
def fact(spark):
    rows = [("A1", 1, 1, D(2024, 1, 5), 100, 2), ("A1", 2, 1, D(2024, 1, 5), None, 1), ("A2", 1, 2, D(2024, 1, 20), 220, 6),
            ("A3", 3, 1, D(2024, 3, 1), 200, 1), ("A4", 2, None, D(2024, 3, 2), 200, 1), ("A5", 1, 2, None, 10, 1),
            ("A6", None, 3, D(2023, 12, 31), None, None)]
    return spark.createDataFrame([(o, p, c, day, None, None, amount, n, None) for o, p, c, day, amount, n in rows], FACT)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_customer_reports(fact):
    behavior = analytics.customer_behavior_of(fact, dt.datetime(2025, 1, 1))
    assert rows(behavior) == [(1, 2, 3, 300, D(2024, 1, 5), D(2024, 3, 1), 306), (2, 2, 2, 230, D(2024, 1, 20), D(2024, 1, 20), 347),
                              (3, 1, 1, None, D(2023, 12, 31), D(2023, 12, 31), 367)]
    assert rows(analytics.top_customers_of(behavior, 2)) == [(1, 1, 300, 2), (2, 2, 230, 2)]
    assert rows(analytics.customer_order_gaps_of(fact)) == [(1, 2, 56.0, 56)]
    assert rows(analytics.repeat_purchase_rate_of(fact)) == [(2023, 1, 0, 0.0), (2024, 2, 1, 0.5)]


def test_product_performance_ranks_ties_alike_and_counts_missing_costs_as_zero(spark, fact):
    products = spark.createDataFrame([(1, "Bikes", 20), (2, "Bikes", None), (3, "Bikes", 150), (4, "Tents", 9)],
                                     "product_key long, category string, product_cost int")
    assert rows(analytics.product_performance_of(fact, products)) == [
        (1, "Bikes", 9, 330, 180, 150, 1), (2, "Bikes", 2, 200, 0, 200, 2), (3, "Bikes", 1, 200, 150, 50, 2)]


def test_monthly_reports(fact):
    december, january, march = D(2023, 12, 1), D(2024, 1, 1), D(2024, 3, 1)
    assert rows(analytics.sales_trends_of(fact)) == [(december, 0, 1, 0, None), (january, 320, 2, 320, None), (march, 400, 2, 720, 25.0)]
    assert rows(analytics.new_vs_returning_monthly_of(fact)) == [(december, 1, 0, 0, 0), (january, 2, 0, 320, 0), (march, 0, 1, 0, 200)]
    assert rows(analytics.cohort_retention_of(fact)) == [(december, 0, 1, 1, 1.0), (january, 0, 2, 2, 1.0), (january, 2, 1, 2, 0.5)]


def test_growth_compares_with_the_year_before_and_not_with_an_earlier_one(spark):
    lines = [(1, D(2020, 5, 1), 100), (1, D(2021, 5, 1), 150), (1, D(2023, 5, 1), 90), (2, D(2020, 1, 1), 0), (2, D(2021, 1, 1), 7), (9, D(2021, 1, 1), 3)]
    fact = spark.createDataFrame([("A", p, 1, day, None, None, amount, 1, None) for p, day, amount in lines], FACT)
    products = spark.createDataFrame([(1, "Bikes"), (2, None)], "product_key long, category string")
    assert rows(analytics.yoy_category_growth_of(fact, products)) == [
        (2020, "Bikes", 100, None, None), (2020, None, 0, None, None), (2021, "Bikes", 150, 100, 50.0), (2021, None, 10, 0, None), (2023, "Bikes", 90, None, None)]


def _sources(df):
    """How often a report reads the fact, which stands on a range of numbers here."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("Range (")


@pytest.fixture(scope="module")
def counted_fact(spark):
    return spark.range(100).selectExpr("string(id) AS order_number", "id % 7 AS product_key", "id % 9 AS customer_key",
                                       "date_add(DATE '2020-01-01', int(id * 20)) AS order_date", "int(id) AS sales_amount")


def test_growth_builds_the_fact_once(spark, counted_fact):
    products = spark.createDataFrame([(1, "Bikes"), (2, None)], "product_key long, category string")
    assert _sources(analytics.yoy_category_growth_of(counted_fact, products)) == 1


def test_new_and_returning_customers_build_the_fact_once(counted_fact):
    assert _sources(analytics.new_vs_returning_monthly_of(counted_fact)) == 1
