"""Column rules on hand-made rows, including padded, mixed-case and NULL values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata import functions as R


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {dtype}")


def apply(spark, rule, values, dtype="string"):
    df = one_col(spark, values, dtype)
    return [r[0] for r in df.select(rule(F.col("c"))).collect()]


def test_trim_keeps_tabs_and_null(spark):
    assert apply(spark, R.trim_spaces, [" Ann ", "\tAnn", None]) == ["Ann", "\tAnn", None]


def test_decode_marital_status(spark):
    assert apply(spark, R.decode_marital_status, [" m ", "S", "Married", None]) == ["Married", "Single", "n/a", "n/a"]


def test_decode_crm_gender(spark):
    assert apply(spark, R.decode_crm_gender, ["M", "f ", "Male", None]) == ["Male", "Female", "n/a", "n/a"]


def test_decode_product_line(spark):
    got = apply(spark, R.decode_product_line, ["M ", "R ", "S ", "t", None, "X"])
    assert got == ["Mountain", "Road", "Other Sales", "Touring", "n/a", "n/a"]


def test_normalize_erp_gender_passes_other_values_untrimmed(spark):
    got = apply(spark, R.normalize_erp_gender, ["f ", "  ", None, " Female", "X", "Male", "m"])
    assert got == ["Female", "n/a", "n/a", " Female", "X", "Male", "Male"]


def test_normalize_country(spark):
    got = apply(spark, R.normalize_country, ["usa", " de ", "  ", None, " Canada ", "US", "Österreich"])
    assert got == ["United States", "Germany", "n/a", "n/a", "Canada", "United States", "Österreich"]


def test_category_id_and_product_number(spark):
    assert apply(spark, R.extract_category_id, ["AA-BB-P-1", "A-B", None]) == ["AA_BB", "A_B", None]
    assert apply(spark, R.extract_product_number, ["AA-BB-P-1", "A-B", None]) == ["P-1", "", None]


def test_strip_key_prefix(spark):
    got = apply(spark, R.strip_key_prefix, ["NASCU1", "nasCU1", "NASNAS1", " NAS1", "NAS", None])
    assert got == ["CU1", "CU1", "NAS1", " NAS1", "", None]


def test_drop_key_separator(spark):
    assert apply(spark, R.drop_key_separator, ["CU-1", "CU123", "CU-1-2", None]) == ["CU1", "CU23", "CU1-2", ""]


def test_fill_missing_keeps_negatives(spark):
    assert apply(spark, lambda c: R.fill_missing(c, 0), [None, -5], "int") == [0, -5]


def test_int_to_date(spark):
    got = apply(spark, R.int_to_date, [20240229, 0, 1234, 202401011, -20240101, None], "int")
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None]


def test_int_to_date_knows_the_end_of_every_month(spark):
    values = [year * 10_000 + month * 100 + day for year in (1900, 2000, 2023) for month in range(14) for day in (0, 1, 28, 29, 30, 31, 32)]
    expected = []
    for value in values:
        try:
            expected.append(dt.date(value // 10_000, value // 100 % 100, value % 100))
        except ValueError:
            expected.append(None)
    assert apply(spark, lambda c: R.int_to_date(c, "null"), values, "int") == expected


def test_int_to_date_rejects_impossible_dates(spark):
    with pytest.raises(Exception):
        one_col(spark, [20230230], "int").select(R.int_to_date(F.col("c"))).collect()
    got = apply(spark, lambda c: R.int_to_date(c, "null"), [20230230], "int")
    assert got == [None]


def test_null_if_future(spark):
    as_of = dt.datetime(2025, 1, 1)
    got = apply(spark, lambda c: R.null_if_future(c, as_of),
                [dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(1900, 1, 1), None], "date")
    assert got == [dt.date(2025, 1, 1), None, dt.date(1900, 1, 1), None]


# amount, quantity, price -> expected amount, expected price
REPAIRS = [
    ((100, 2, 50), (100, 50)),
    ((None, 2, 50), (100, 50)),
    ((-100, 2, 50), (100, 50)),
    ((99, 2, 50), (100, 50)),
    ((100, 2, -50), (100, 50)),
    ((101, 2, None), (101, 50)),
    ((100, 2, 0), (0, 50)),
    ((100, 0, None), (100, None)),
    ((100, 0, 50), (0, 50)),
    ((-7, 2, None), (None, -3)),
    ((None, 2, None), (None, None)),
    ((100, None, 50), (100, 50)),
    ((100, -2, 50), (-100, 50)),
]


def test_amount_and_price_repairs_read_raw_values(spark):
    df = spark.createDataFrame([r for r, _ in REPAIRS], "a int, q int, p int")
    got = df.select(R.repair_amount("a", "q", "p"), R.repair_price("a", "q", "p")).collect()
    assert [tuple(r) for r in got] == [e for _, e in REPAIRS]


def test_gender_survivorship(spark):
    rows = [("Male", "Female"), ("Female", "n/a"), ("n/a", "Female"), ("n/a", None), ("n/a", "X")]
    df = spark.createDataFrame(rows, "p string, f string")
    got = [r[0] for r in df.select(R.prefer_trusted("p", "f")).collect()]
    assert got == ["Male", "Female", "Female", "n/a", "X"]


def test_match_key_ignores_case_and_trailing_spaces(spark):
    assert apply(spark, R.match_key, ["cu1 ", " CU1", None]) == ["CU1", " CU1", None]
