"""Physical plans: no Python in the hot path, pushdown, and no needless shuffles."""

import os

from strata.plans.gold import Gold
from strata.plans.silver import Silver
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def folder():
    return os.path.join(data_root(), "sf0.001")


def test_row_level_silver_builds_do_not_shuffle(spark):
    s = Silver.from_folder(spark, folder())
    for table in ("crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"):
        plan = plan_of(s[table])
        assert "Exchange" not in plan, table
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_customer_dedup_pushes_the_null_filter_into_the_scan(spark):
    plan = plan_of(Silver.from_folder(spark, folder()).customers)
    assert "PushedFilters: [IsNotNull(cst_id)]" in plan
    assert "WindowGroupLimit" in plan


def test_fact_plan_uses_broadcast_lookups_for_small_dimensions(spark):
    g = Gold.from_folder(spark, folder())
    plan = plan_of(g.fact_sales)
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "SinglePartition" not in plan


def test_reports_read_only_needed_columns(spark):
    s = Silver.from_folder(spark, folder())
    plan = plan_of(s.sales.select("sls_ord_num"))
    assert "ReadSchema: struct<sls_ord_num:string>" in plan


def test_warehouse_keeps_rows_out_of_python():
    import pathlib
    import re

    root = pathlib.Path(__file__).resolve().parents[1] / "strata"
    pattern = re.compile(r"\b(udf|pandas_udf|mapInPandas|applyInPandas|mapPartitions|\.rdd\b)")
    offenders = [f"{p.name}:{i}" for p in root.rglob("*.py") if p.parent.name != "llm"
                 for i, line in enumerate(p.read_text().splitlines(), 1) if pattern.search(line)]
    assert offenders == []
