"""Extract loading, safe refreshes, the load log and gold views, on hand-made files."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from strata.plans.pipeline import (
    LoadFailed,
    load_bronze,
    load_silver,
    publish_gold,
    publish_views,
    read_fact_by_year,
    warehouse_refresh,
    write_fact_by_year,
)
from strata.sources.schemas import TABLE_ORDER
from strata.sources.store import Warehouse
from strata.sources.tables import SourceTables

HEADER = "whatever,the,header,says,here,it,is"
AS_OF = dt.datetime(2025, 1, 1)


def write(path, lines):
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return str(path)


def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"), prefix="t" + uuid.uuid4().hex[:8])


GOOD = [
    '1,CU1, Ann ,"Lee",M,M,2020-01-01',
    "2,CU2,,Kim,S,F,",
    "3,CU3,Bo\tB,Park,S,F,2021-05-06",
]
# Made-up malformed lines: a padded integer, a bad date, too few and too many
# fields, and a name over the 50-character width.
BAD = [
    " 8,CU8,A,B,M,M,2020-01-01",
    "9,CU9,A,B,M,M,2020-02-30",
    "10,CU10,A,B,M,M",
    "11,CU11,A,B,M,M,2020-01-01,extra",
    "12,CU12," + "x" * 51 + ",B,M,M,2020-01-01",
]


def _source_files(spark, tmp_path, folder):
    data = {
        "crm_cust_info": ["1,CU1,Ann,Lee,M,M,2020-01-01", "2,CU2,Bo,Kim,S,F,2021-01-01"],
        "crm_prd_info": ["1,AA-BB-P1,Tent,10,M ,2020-01-01 00:00:00,", "2,AA-BB-P1,Tent,12,M ,2021-01-01 08:00:00,"],
        "crm_sales_details": ["SO1,P1,1,20240101,20240102,20240103,24,2,12", "SO2,P9,5,0,20240102,20240103,,1,7"],
        "erp_cust_az12": ["NASCU1,1980-01-01,F", "CU2,2999-01-01,"],
        "erp_loc_a101": ["CU-1,DE", "CU-2, "],
        "erp_px_cat_g1v2": ["AA_BB,Camping,Tents,Yes"],
    }
    os.makedirs(tmp_path / folder, exist_ok=True)
    return {t: write(tmp_path / folder / f"{t}.csv", ["h"] + data[t]) for t in TABLE_ORDER}


def _snapshot(wh):
    out = {}
    for layer, tables in (("bronze", TABLE_ORDER), ("silver", TABLE_ORDER),
                          ("gold", ["dim_customers", "dim_products", "fact_sales"])):
        for t in tables:
            out[(layer, t)] = sorted(map(repr, map(tuple, wh.read(layer, t).collect())))
    return out


def test_refresh_twice_writes_identical_tables_and_appends_the_log(spark, tmp_path):
    wh = warehouse(spark, tmp_path)
    sources = _source_files(spark, tmp_path, "src")
    first = warehouse_refresh(wh, sources, AS_OF)
    assert [(r.layer, r.status) for r in first].count(("gold", "ok")) == 3 and len(first) == 15
    state = _snapshot(wh)
    second = warehouse_refresh(wh, sources, AS_OF)
    assert [(r.layer, r.table_name, r.rows) for r in first] == [(r.layer, r.table_name, r.rows) for r in second]
    assert _snapshot(wh) == state
    log = wh.load_log()
    assert log.count() == 30 and log.select("run_id").distinct().count() == 2
    fact = wh.read("gold", "fact_sales").collect()
    keys = {r.customer_key for r in wh.read("gold", "dim_customers").collect()}
    assert all(r.customer_key in keys for r in fact if r.customer_key is not None)


def test_failed_load_stops_logs_and_keeps_previous_contents(spark, tmp_path):
    wh = warehouse(spark, tmp_path)
    sources = _source_files(spark, tmp_path, "src")
    load_bronze(wh, sources)
    broken = dict(sources)
    broken["crm_prd_info"] = write(tmp_path / "broken.csv", ["h"] + ["x,y"] * 11)
    results = load_bronze(wh, broken)
    assert [(r.table_name, r.status) for r in results] == [("crm_cust_info", "ok"), ("crm_prd_info", "failed")]
    assert wh.read("bronze", "crm_prd_info").count() == 2
    failed = wh.load_log().where(F.col("status") == "failed").collect()
    assert len(failed) == 1 and failed[0].error_class and failed[0].message
    with pytest.raises(LoadFailed):
        warehouse_refresh(wh, broken, AS_OF)


def test_views_follow_silver_without_republishing(spark, tmp_path):
    wh = warehouse(spark, tmp_path)
    sources = _source_files(spark, tmp_path, "src")
    load_bronze(wh, sources)
    load_silver(wh, AS_OF)
    names = publish_views(wh)
    publish_views(wh)
    assert spark.table(names[0]).count() == 2
    more = dict(sources)
    more["crm_cust_info"] = write(tmp_path / "more.csv", ["h", "1,CU1,A,B,M,M,2020-01-01", "2,CU2,C,D,S,F,",
                                                          "3,CU3,E,F,S,F,2022-01-01"])
    load_bronze(wh, more, tables=["crm_cust_info"])
    load_silver(wh, AS_OF)
    assert spark.table(names[0]).count() == 3
    publish_gold(wh, as_of=AS_OF)
    assert wh.read("gold", "dim_customers").count() == 3


def test_view_keys_equal_published_keys(spark, tmp_path):
    from strata.sources.tables import SourceTables
    from tests.conftest import data_root

    wh = warehouse(spark, tmp_path)
    bronze = SourceTables(spark, os.path.join(data_root(), "sf0.001")).all()
    # Ids far apart fall into different parts of the numbering.
    spread = bronze["crm_cust_info"].withColumn("cst_id", F.col("cst_id") * 977)
    load_silver(wh, AS_OF, bronze=bronze | {"crm_cust_info": spread})
    publish_views(wh)
    tables = ("dim_customers", "dim_products")
    views = {t: sorted(spark.table(wh.qualified("gold", t)).collect(), key=repr) for t in tables}
    publish_gold(wh, as_of=AS_OF)
    for t in tables:
        assert views[t] == sorted(wh.read("gold", t).collect(), key=repr), t


def test_create_layers_makes_empty_typed_tables_and_keeps_loaded_ones(spark, tmp_path):
    wh = warehouse(spark, tmp_path)
    wh.create_layers()
    assert wh.read("silver", "crm_prd_info").count() == 0
    assert wh.read("silver", "crm_prd_info").schema.fieldNames()[-1] == "dhw_create_date"
    sources = _source_files(spark, tmp_path, "src")
    load_bronze(wh, sources, tables=["crm_cust_info"])
    wh.create_layers()
    assert wh.read("bronze", "crm_cust_info").count() == 2
    wh.create_layers(replace=True)
    assert wh.read("bronze", "crm_cust_info").count() == 0


def test_fact_by_year_rewrite_replaces_and_year_filters_prune(spark, tmp_path):
    from strata.plans.gold import Gold
    from strata.plans.pipeline import read_fact_by_year, write_fact_by_year
    from tests.conftest import data_root

    fact = Gold.from_folder(spark, os.path.join(data_root(), "sf0.001")).fact_sales
    path = str(tmp_path / "by_year")
    write_fact_by_year(fact, path)
    write_fact_by_year(fact, path)
    table = read_fact_by_year(spark, path)
    assert table.count() == fact.count()
    assert table.where(F.col("order_year").isNull()).count() == fact.where(F.col("order_date").isNull()).count()
    plan = table.where(F.col("order_year") == 2012)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan


def test_blank_lines_count_as_malformed_and_a_header_alone_is_an_empty_table(spark, tmp_path):
    """The extract lines are made up."""
    wh = Warehouse(spark, str(tmp_path / "wh"), "blank")
    extract = tmp_path / "cats.csv"
    extract.write_text("id,cat,subcat,maintenance\nAC_BR,Accessories,Racks,Yes\n   \n\nAC_HE,Accessories,Helmets,No\n")
    source = {"erp_px_cat_g1v2": str(extract)}
    assert load_bronze(wh, source, tables=list(source), max_errors=1)[0].status == "failed"
    result = load_bronze(wh, source, tables=list(source), max_errors=2)[0]
    assert (result.status, result.rows) == ("ok", 2)
    extract.write_text("id,cat,subcat,maintenance\n")
    result = load_bronze(wh, source, tables=list(source))[0]
    assert (result.status, result.rows) == ("ok", 0)
    assert wh.read("bronze", "erp_px_cat_g1v2").count() == 0


def test_failed_fact_write_leaves_every_order_with_its_customer(spark, small_dir, tmp_path, monkeypatch):
    from strata.plans import pipeline
    from strata.sources.tables import SourceTables

    def orders_of_customers(warehouse):
        fact, people = warehouse.read("gold", "fact_sales"), warehouse.read("gold", "dim_customers")
        return {tuple(r) for r in fact.join(people, "customer_key").select("order_number", "customer_id").collect()}

    wh = Warehouse(spark, str(tmp_path / "wh"), "together")
    tables = SourceTables(spark, small_dir).all()
    late = tables | {"crm_cust_info": tables["crm_cust_info"].where("cst_id % 3 = 0")}
    load_silver(wh, bronze=late)
    publish_gold(wh)
    before = orders_of_customers(wh)
    load_silver(wh, bronze=tables)

    def fail(*_):
        raise RuntimeError("disk full")

    with monkeypatch.context() as broken:
        broken.setattr(pipeline, "build_fact_sales", fail)
        assert publish_gold(wh)[-1].status == "failed"
    assert orders_of_customers(wh) == before
    # A warehouse opened under another name, as after a restart, finds the same tables.
    again = Warehouse(spark, wh.root, "reopened")
    assert orders_of_customers(again) == before and again.exists("silver", "crm_sales_details")
    assert publish_gold(wh)[-1].status == "ok"
    assert orders_of_customers(again) > before


def test_large_years_are_split_over_several_files(spark, tmp_path):
    fact = spark.range(60_000).selectExpr(
        "concat('SO', id) AS order_number", "id AS product_key", "id AS customer_key",
        "date_add(DATE'2012-01-01', CAST(id % 700 AS INT)) AS order_date", "DATE'2013-01-01' AS shipping_date",
        "DATE'2013-01-01' AS due_date", "1 AS sales_amount", "1 AS quantity", "1 AS price")
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(setting, "64k")
    try:
        write_fact_by_year(fact, str(tmp_path / "fact"))
    finally:
        spark.conf.unset(setting)
    assert len(list((tmp_path / "fact" / "order_year=2012").glob("*.parquet"))) > 1
    assert read_fact_by_year(spark, str(tmp_path / "fact")).count() == 60_000


def test_strings_beyond_the_declared_width_fail_the_silver_load(spark, small_dir, tmp_path):
    """A made-up name of 51 characters; one of 50 is loaded."""
    wh = Warehouse(spark, str(tmp_path / "wh"), "width")
    bronze = SourceTables(spark, small_dir).all()

    def named(width):
        return bronze | {"crm_cust_info": bronze["crm_cust_info"].withColumn("cst_firstname", F.lit("x" * width))}

    assert load_silver(wh, bronze=named(50))[-1].status == "ok"
    before = wh.read("silver", "crm_cust_info").count()
    failed = load_silver(wh, bronze=named(51))
    assert [(r.table_name, r.status) for r in failed] == [("crm_cust_info", "failed")]
    assert wh.load_log().where("status = 'failed'").first()["message"].count("more than 50 characters")
    assert wh.read("silver", "crm_cust_info").where("cst_firstname = repeat('x', 50)").count() == before
