"""Table builds on hand-made rows: dedup, validity intervals, joins and keys."""

import datetime as dt

from pyspark.sql import functions as F

from strata.plans.gold import build_dim_customers, build_dim_products, build_fact_sales
from strata.plans.silver import clean_customers, clean_demographics, clean_locations, clean_products, clean_sales
from strata.sources.schemas import BRONZE_DDL

AS_OF = dt.datetime(2025, 1, 1)


def bronze(spark, table, rows):
    return spark.createDataFrame(rows, BRONZE_DDL[table])


def ts(y, m, d):
    return dt.datetime(y, m, d)


def test_customers_keep_newest_per_id_and_drop_null_ids(spark):
    rows = [
        (1, "CU1", "old", "A", "M", "M", dt.date(2020, 1, 1)),
        (1, "CU1", "new", "A", "M", "M", dt.date(2021, 1, 1)),
        (1, "CU1", "undated", "A", "M", "M", None),
        (2, "CU2", "only", "B", "S", "F", None),
        (None, "CU3", "noid", "C", "S", "F", dt.date(2022, 1, 1)),
        (4, "CU4", "tie-b", "D", "S", "F", dt.date(2022, 1, 1)),
        (4, "CU4", "tie-a", "D", "S", "F", dt.date(2022, 1, 1)),
    ]
    out = {r.cst_id: r for r in clean_customers(bronze(spark, "crm_cust_info", rows), AS_OF).collect()}
    assert set(out) == {1, 2, 4}
    assert out[1].cst_firstname == "new"
    assert out[2].cst_firstname == "only"
    assert out[4].cst_firstname == "tie-a"
    assert out[1].dhw_create_date == AS_OF


def test_product_intervals(spark):
    rows = [
        (1, "AA-BB-P1", "n", 1, "M ", ts(2020, 1, 1), None),
        (2, "AA-BB-P1", "n", 1, "M ", ts(2020, 3, 1), ts(2000, 1, 1)),
        (3, "AA-CC-P1", "n", 1, "M ", ts(2021, 1, 1), None),
        (4, "AA-BB-P2", "n", 1, "R ", None, None),
        (5, "AA-BB-P2", "n", 1, "R ", ts(2020, 1, 1), None),
        (6, "AA-BB-P2", "n", 1, "R ", ts(2020, 1, 1), None),
    ]
    out = {r.prd_id: r for r in clean_products(bronze(spark, "crm_prd_info", rows), AS_OF).collect()}
    assert out[1].prd_end_dt == dt.date(2020, 2, 29)
    assert out[2].prd_end_dt is None
    assert out[3].prd_end_dt is None
    assert out[4].prd_end_dt == dt.date(2019, 12, 31)
    assert out[5].prd_end_dt == dt.date(2019, 12, 31)
    assert out[6].prd_end_dt is None
    assert out[1].cat_id == "AA_BB" and out[1].prd_key == "P1" and out[1].prd_line == "Mountain"


def test_sales_keep_every_line(spark):
    rows = [("SO1", "P1", 1, 20240101, 0, 1234, 100, 2, 0)] * 2
    out = clean_sales(bronze(spark, "crm_sales_details", rows), AS_OF).collect()
    assert len(out) == 2
    assert out[0].sls_order_dt == dt.date(2024, 1, 1) and out[0].sls_ship_dt is None and out[0].sls_due_dt is None
    assert (out[0].sls_sales, out[0].sls_price) == (0, 50)


def _gold_inputs(spark):
    customers = bronze(spark, "crm_cust_info", [
        (10, "CU1", "Ann", "Lee", "M", "M", dt.date(2020, 1, 1)),
        (30, "CU3", "Bo", "Kim", "S", "F", dt.date(2020, 1, 1)),
    ])
    # CU1 has two ERP ids after cleaning (NASCU1 and cu1 ), so it fans out.
    demographics = bronze(spark, "erp_cust_az12", [("NASCU1", dt.date(1980, 5, 1), "F"), ("cu1 ", None, None)])
    locations = bronze(spark, "erp_loc_a101", [("CU-3", "  ")])
    return (clean_customers(customers, AS_OF), clean_demographics(demographics, AS_OF),
            clean_locations(locations, AS_OF))


def test_dim_customers_fanout_and_precedence(spark):
    ci, ca, la = _gold_inputs(spark)
    rows = build_dim_customers(ci, ca, la).orderBy("customer_key").collect()
    assert [r.customer_key for r in rows] == [1, 2, 3]
    assert [r.customer_id for r in rows] == [10, 10, 30]
    assert {r.gender for r in rows if r.customer_id == 10} == {"Male"}
    cu3 = [r for r in rows if r.customer_id == 30][0]
    assert cu3.country == "n/a" and cu3.birthdate is None


def test_fact_keeps_orphans_and_repeats_for_fanout(spark):
    ci, ca, la = _gold_inputs(spark)
    dc = build_dim_customers(ci, ca, la)
    products = bronze(spark, "crm_prd_info", [(1, "AA-BB-P1", "n", 5, "M", ts(2020, 1, 1), None)])
    categories = bronze(spark, "erp_px_cat_g1v2", [("AA_BB", "Cat", "Sub", "Yes")])
    dp = build_dim_products(clean_products(products, AS_OF), categories.withColumn("dhw_create_date", F.lit(AS_OF)))
    sales = clean_sales(bronze(spark, "crm_sales_details", [
        ("SO1", "p1 ", 10, 20240101, 20240102, 20240103, 10, 1, 10),
        ("SO2", "UNKNOWN", 99, 20240101, 20240102, 20240103, 10, 1, 10),
    ]), AS_OF)
    fact = build_fact_sales(sales, dp, dc).collect()
    so1 = [r for r in fact if r.order_number == "SO1"]
    so2 = [r for r in fact if r.order_number == "SO2"]
    assert len(so1) == 2 and all(r.product_key == 1 for r in so1)
    assert len(so2) == 1 and so2[0].product_key is None and so2[0].customer_key is None


def test_keys_shift_when_a_customer_is_added(spark):
    def keys(ids):
        rows = [(i, f"CU{i}", "a", "b", "M", "M", dt.date(2020, 1, 1)) for i in ids]
        ci = clean_customers(bronze(spark, "crm_cust_info", rows), AS_OF)
        empty_ca = clean_demographics(bronze(spark, "erp_cust_az12", []), AS_OF)
        empty_la = clean_locations(bronze(spark, "erp_loc_a101", []), AS_OF)
        return {r.customer_id: r.customer_key for r in build_dim_customers(ci, empty_ca, empty_la).collect()}

    assert keys([10, 30])[30] == 2
    assert keys([10, 20, 30])[30] == 3
