"""Incremental customer and product merges against full silver builds."""

import datetime as dt
import uuid
from pathlib import Path

from strata.plans.merges import CustomerTable, ProductHistory
from strata.plans.silver import clean_customers, clean_products
from strata.sources.schemas import BRONZE_DDL

CLOCK_1 = dt.datetime(2025, 1, 1)
CLOCK_2 = dt.datetime(2025, 1, 2)


def test_customer_merge_equals_full_build_and_keeps_unchanged_stamps(spark, tmp_path):
    batch1 = [(1, "CU1", " Ann", "Lee", "m", "F", dt.date(2010, 1, 1)),
              (2, "CU2", "Bo", "Kim", "S", "M", None),
              (3, "CU3", "Cy", "Park", "S", "M", dt.date(2011, 1, 1)),
              (None, "CUX", "No", "Id", "S", "M", dt.date(2011, 1, 1))]
    batch2 = [(1, "CU1", "Ann", "Lee-Smith", "M", "F", dt.date(2015, 1, 1)),
              (4, "CU4", "Di", "Ng", "S", "F", dt.date(2016, 1, 1))]
    table = CustomerTable(spark, str(tmp_path / f"c-{uuid.uuid4().hex[:6]}"))
    table.merge(spark.createDataFrame(batch1, BRONZE_DDL["crm_cust_info"]), CLOCK_1)
    table.merge(spark.createDataFrame(batch2, BRONZE_DDL["crm_cust_info"]), CLOCK_2)
    got = {r.cst_id: r for r in table.read().collect()}
    full = clean_customers(spark.createDataFrame(batch1 + batch2, BRONZE_DDL["crm_cust_info"]), CLOCK_1)
    want = {r.cst_id: r for r in full.collect()}
    assert set(got) == set(want) == {1, 2, 3, 4}
    for k in got:
        assert tuple(got[k])[:-1] == tuple(want[k])[:-1]
    assert got[1].dhw_create_date == CLOCK_2 and got[4].dhw_create_date == CLOCK_2
    assert got[2].dhw_create_date == CLOCK_1 and got[3].dhw_create_date == CLOCK_1

    # Only the two ids with a new winner were written by the second merge, and a repeated merge writes none.
    assert spark.read.parquet(table.path).count() == 5
    table.merge(spark.createDataFrame(batch2, BRONZE_DDL["crm_cust_info"]), dt.datetime(2025, 1, 3))
    assert spark.read.parquet(table.path).count() == 5
    compact = table.compacted(str(tmp_path / "compact"))
    assert spark.read.parquet(compact.path).count() == 4
    assert sorted(compact.read().collect()) == sorted(got.values())


def test_product_history_merge_closes_replaced_versions(spark, tmp_path):
    def t(y, m, d):
        return dt.datetime(y, m, d)

    batch1 = [(1, "AA-BB-P1", "Tent", None, "M ", t(2009, 1, 1), None),
              (2, "AA-BB-P2", "Lamp", 5, "R ", None, None),
              (3, "AA-BB-P3", "Pole", 3, "S ", t(2010, 1, 1), t(2009, 1, 1))]
    batch2 = [(4, "AA-BB-P1", "Tent", 12, "M ", t(2012, 3, 1), None),
              (5, "AA-CC-P2", "Lamp", 6, "r", t(2013, 1, 1), None)]
    table = ProductHistory(spark, str(tmp_path / f"p-{uuid.uuid4().hex[:6]}"))
    table.merge(spark.createDataFrame(batch1, BRONZE_DDL["crm_prd_info"]), CLOCK_1)
    before = {f: f.stat().st_mtime_ns for f in Path(table.path).glob("*.parquet")}
    table.merge(spark.createDataFrame(batch2, BRONZE_DDL["crm_prd_info"]), CLOCK_2)
    assert before.items() <= {f: f.stat().st_mtime_ns for f in Path(table.path).glob("*.parquet")}.items()
    got = sorted(map(tuple, table.read().collect()), key=repr)
    full = clean_products(spark.createDataFrame(batch1 + batch2, BRONZE_DDL["crm_prd_info"]), CLOCK_1)
    want = sorted(map(tuple, full.drop("dhw_create_date").collect()), key=repr)
    assert got == want
    ends = {r.prd_id: r.prd_end_dt for r in table.read().collect()}
    assert ends[1] == dt.date(2012, 2, 29) and ends[4] is None and ends[3] is None
