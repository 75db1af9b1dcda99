"""Warehouse jobs: bronze and silver refreshes, gold publishing and the audit log.

Jobs run table by table in a fixed order and stop at the first failure.  Each
table load is one logged step (see :class:`strata.sources.store.Warehouse`):
its new contents are written to a fresh folder and published only on
success, so a failure leaves the previous contents readable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.plans.feed import feed_quarantine_rows
from strata.plans.gold import GOLD_CTES_SQL as _GOLD_SQL
from strata.plans.gold import Gold, build_dim_customers, build_dim_products, build_fact_sales, key_sales_lines
from strata.plans.silver import Silver, build_silver
from strata.plans.taken_files import FILE_SALES, list_taken_files, taken_files
from strata.session import new_run_id, resolve_as_of, scratch_folder
from strata.sources.conform import conform, within_width
from strata.sources.extracts import DEFAULT_MAX_ERRORS, MALFORMED, TooManyMalformedLines, parse_extract
from strata.sources.schemas import GOLD_ORDER, TABLE_ORDER, bronze_schema, silver_schema
from strata.sources.store import LoadResult, Warehouse
from strata.sources.tables import SourceTables, read_table

RESULT_SCHEMA = "layer STRING, table_name STRING, rows BIGINT, status STRING, seconds DOUBLE"


class LoadFailed(RuntimeError):
    """A warehouse job stopped at a failed table load (already logged)."""

    def __init__(self, result: LoadResult):
        super().__init__(f"{result.layer}.{result.table_name} failed: {result.error_class}: {result.message}")
        self.result = result


def results_frame(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    return spark.createDataFrame([(r.layer, r.table_name, r.rows, r.status, r.seconds) for r in results],
                                 RESULT_SCHEMA)


# --- bronze -----------------------------------------------------------------

def load_extract(wh: Warehouse, table: str, path: str, run_id: str, max_errors: int = DEFAULT_MAX_ERRORS) -> int:
    """Load one extract into its bronze table; returns the rows loaded.

    The file is written once, split by a malformed flag.  The well-formed part is
    published as it is; malformed lines stay beside it, set aside for inspection.  Above
    ``max_errors`` of them the load fails and the table keeps its contents.
    """
    lines, version = parse_extract(wh.spark, path, bronze_schema(table)), wh.version_path("bronze", table, run_id)
    malformed, seen = F.col(MALFORMED), Observation(f"lines_{table}_{run_id}")
    (lines.observe(seen, F.count_if(malformed).alias("rejects"), F.count_if(~malformed).alias("rows"))
     .write.mode("errorifexists").partitionBy(MALFORMED).parquet(version))
    rejects, rows = seen.get["rejects"], seen.get["rows"]
    if rejects > max_errors:
        raise TooManyMalformedLines(f"{table}: {rejects} malformed lines (at most {max_errors} allowed); see {version}/{MALFORMED}=true")
    good = f"{version}/{MALFORMED}=false"
    if not rows:  # no line, no folder
        lines.where(~malformed).drop(MALFORMED).write.parquet(good)
    wh.publish({("bronze", table): good})
    return rows


def load_bronze(wh: Warehouse, sources: dict[str, str], run_id: str | None = None,
                tables: list[str] | None = None, max_errors: int = DEFAULT_MAX_ERRORS) -> list[LoadResult]:
    """Refresh bronze tables from extract files, in order, stopping at the first failure."""
    run_id = run_id or new_run_id()
    results = []
    for table in tables or TABLE_ORDER:
        result = wh.timed_load(run_id, "bronze", table,
                               lambda t=table: load_extract(wh, t, sources[t], run_id, max_errors))
        results.append(result)
        if result.status != "ok":
            break
    return results


# --- silver -----------------------------------------------------------------

def load_silver(wh: Warehouse, as_of: dt.datetime | None = None, run_id: str | None = None,
                bronze: dict[str, DataFrame] | None = None) -> list[LoadResult]:
    """Refresh the six silver tables from bronze, stamped with the run clock."""
    run_id = run_id or new_run_id()
    at = resolve_as_of(as_of)
    results = []
    for table in TABLE_ORDER:
        def action(t=table):
            source = bronze[t] if bronze is not None else wh.read("bronze", t)
            return wh.write("silver", t, within_width(build_silver(t, source, at)), run_id)
        result = wh.timed_load(run_id, "silver", table, action)
        results.append(result)
        if result.status != "ok":
            break
    return results


# --- gold -------------------------------------------------------------------

def publish_star(wh: Warehouse, steps: dict[str, Callable[[], DataFrame]], run_id: str,
                 before_publish: Callable[[], None] = lambda: None) -> list[LoadResult]:
    """Write both dimensions and then the fact, and publish the three in one step.

    A step may read the tables written before it from their version folders.  Until all are
    written, and if one fails, readers keep the previous three.
    """
    results = []
    for table in GOLD_ORDER:
        result = wh.timed_load(run_id, "gold", table, lambda t=table: wh.write_version("gold", t, steps[t](), run_id))
        results.append(result)
        if result.status != "ok":
            return results
    before_publish()
    wh.publish({("gold", t): wh.version_path("gold", t, run_id) for t in GOLD_ORDER})
    return results


def publish_gold(wh: Warehouse, run_id: str | None = None, as_of: dt.datetime | None = None) -> list[LoadResult]:
    """Materialise both dimensions and the fact from one pinned silver state.

    The fact is keyed against the dimension tables as written, so every key
    in it refers to a stored dimension row.  Sales that daily files have brought into the fact
    in force stay in the new one, keyed against the new dimensions.
    """
    run_id = run_id or new_run_id()
    silver = Silver.from_tables({t: wh.read("silver", t) for t in TABLE_ORDER}, as_of)
    fact = wh.version_path("gold", "fact_sales", run_id)
    taken = taken_files(wh, wh.location("gold", "fact_sales"))
    has_files = not taken.isEmpty()

    def build_fact() -> DataFrame:
        dims = [wh.spark.read.parquet(wh.version_path("gold", t, run_id)) for t in ("dim_products", "dim_customers")]
        if not has_files:
            return build_fact_sales(silver.sales, *dims)
        from_files = wh.read("silver", FILE_SALES).join(taken, "file_name", "left_semi")
        return key_sales_lines(silver.sales.unionByName(from_files, allowMissingColumns=True), *dims, keep=["file_name", "line_no"])

    return publish_star(wh, {
        "dim_customers": lambda: build_dim_customers(silver.customers, silver.demographics, silver.locations),
        "dim_products": lambda: build_dim_products(silver.products, silver.categories),
        "fact_sales": build_fact,
    }, run_id, lambda: list_taken_files(wh, taken, fact) if has_files else None)


# Both dimension views number their rows by parts that follow the key order: the rows of
# earlier parts are counted, and only rows of one part are sorted together.
GOLD_VIEWS_SQL = {
    "dim_customers": """
WITH customers AS (
  SELECT ci.cst_id AS customer_id, ci.cst_key AS customer_number, ci.cst_firstname AS firstname,
         ci.cst_lastname AS lastname, la.cntry AS country, ci.cst_marital_status AS marital_status,
         CASE WHEN upper(ci.cst_gndr) IN ('MALE', 'FEMALE') THEN ci.cst_gndr ELSE coalesce(ca.gen, ci.cst_gndr) END
           AS gender,
         ca.bdate AS birthdate, ci.cst_create_date AS create_date, ci.cst_id DIV 10000 AS part
  FROM {silver}.crm_cust_info ci
  LEFT JOIN {silver}.erp_cust_az12 ca ON upper(rtrim(ci.cst_key)) = upper(rtrim(ca.cid))
  LEFT JOIN {silver}.erp_loc_a101 la ON upper(rtrim(ci.cst_key)) = upper(rtrim(la.cid))),
parts AS (
  SELECT part, sum(n) OVER (ORDER BY part) - n AS earlier
  FROM (SELECT part, count(*) AS n FROM customers GROUP BY part))
SELECT earlier + row_number() OVER (PARTITION BY c.part ORDER BY customer_id, customer_number, firstname, lastname,
           country, marital_status, gender, birthdate, create_date) AS customer_key,
       customer_id, customer_number, firstname, lastname, country, marital_status, gender, birthdate, create_date
FROM customers c JOIN parts p ON c.part <=> p.part""",
    "dim_products": """
WITH products AS (
  SELECT pr.prd_id AS product_id, pr.prd_key AS product_number, pr.prd_nm AS product_name,
         pr.cat_id AS category_id, px.cat AS category, px.subcat AS subcategory, px.maintenance,
         pr.prd_cost AS product_cost, pr.prd_line AS product_line, pr.prd_start_dt AS start_date,
         struct(pr.prd_start_dt, left(upper(rtrim(pr.prd_key)), 4)) AS part
  FROM {silver}.crm_prd_info pr
  LEFT JOIN {silver}.erp_px_cat_g1v2 px ON upper(rtrim(pr.cat_id)) = upper(rtrim(px.id))
  WHERE pr.prd_end_dt IS NULL),
parts AS (
  SELECT part, sum(n) OVER (ORDER BY part) - n AS earlier
  FROM (SELECT part, count(*) AS n FROM products GROUP BY part))
SELECT earlier + row_number() OVER (PARTITION BY c.part ORDER BY start_date, upper(rtrim(product_number)), product_id,
           product_number, product_name, category_id, category, subcategory, maintenance, product_cost, product_line)
         AS product_key,
       product_id, product_number, product_name, category_id, category, subcategory, maintenance, product_cost,
       product_line, start_date
FROM products c JOIN parts p ON c.part <=> p.part""",
    "fact_sales": """
SELECT ss.sls_ord_num AS order_number, dp.product_key, dc.customer_key, ss.sls_order_dt AS order_date,
       ss.sls_ship_dt AS shipping_date, ss.sls_due_dt AS due_date, ss.sls_sales AS sales_amount,
       ss.sls_quantity AS quantity, ss.sls_price AS price
FROM {silver}.crm_sales_details ss
LEFT JOIN {gold}.dim_products dp ON upper(rtrim(ss.sls_prd_key)) = upper(rtrim(dp.product_number))
LEFT JOIN {gold}.dim_customers dc ON ss.sls_cust_id = dc.customer_id""",
}


def publish_views(wh: Warehouse) -> list[str]:
    """Create or replace the three gold views over the silver tables.

    Views re-read silver on every query, so they always reflect its current
    version, and number their rows as :func:`publish_gold` does.
    """
    names = []
    for view in GOLD_ORDER:
        name = wh.qualified("gold", view)
        if wh.kind("gold", view) not in (None, "VIEW"):
            # Replaces a materialised table of the same name; dropping an
            # external table removes only its catalog entry, not its files.
            wh.spark.sql(f"DROP TABLE {name}")
        sql = GOLD_VIEWS_SQL[view].format(silver=wh.database("silver"), gold=wh.database("gold"))
        wh.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
        names.append(name)
    return names


def warehouse_refresh(wh: Warehouse, sources: dict[str, str], as_of: dt.datetime | None = None,
                      run_id: str | None = None) -> list[LoadResult]:
    """Extracts to bronze, bronze to silver, silver to gold; raise at the first failure."""
    run_id = run_id or new_run_id()
    results: list[LoadResult] = []
    for step in (lambda: load_bronze(wh, sources, run_id),
                 lambda: load_silver(wh, as_of, run_id),
                 lambda: publish_gold(wh, run_id, as_of)):
        part = step()
        results += part
        if part and part[-1].status != "ok":
            raise LoadFailed(part[-1])
    return results


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A warehouse in a new folder under the shared checkpoint folder."""
    root = scratch_folder(spark, purpose)
    prefix = "strata_" + root.rsplit("-", 1)[-1]
    return Warehouse(spark, root, prefix)


# --- jobs over a snapshot folder ---------------------------------------------

def load_silver_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Refresh silver from the snapshot's tables used as bronze; report each table."""
    wh = new_warehouse(spark, "silver")
    return results_frame(spark, load_silver(wh, as_of, bronze=SourceTables(spark, source_dir).all()))


def _silver_table(spark: SparkSession, source_dir: str, table: str, as_of) -> DataFrame:
    """Write one silver table from the snapshot and read it back."""
    wh, run_id = new_warehouse(spark, "silver"), new_run_id()
    built = build_silver(table, read_table(spark, source_dir, table), resolve_as_of(as_of))
    result = wh.timed_load(run_id, "silver", table, lambda: wh.write("silver", table, within_width(conform(built, silver_schema(table))), run_id))
    if result.status != "ok":
        raise LoadFailed(result)
    return wh.read("silver", table)


def write_silver_customers(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Clean the CRM customers into their silver table."""
    return _silver_table(spark, source_dir, "crm_cust_info", as_of)


def write_silver_products(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Clean the CRM product versions into their silver table."""
    return _silver_table(spark, source_dir, "crm_prd_info", as_of)


def write_silver_sales(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Clean the CRM sales lines into their silver table."""
    return _silver_table(spark, source_dir, "crm_sales_details", as_of)


def write_silver_demographics(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Clean the ERP birth dates and genders into their silver table."""
    return _silver_table(spark, source_dir, "erp_cust_az12", as_of)


def write_silver_locations(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Clean the ERP customer countries into their silver table."""
    return _silver_table(spark, source_dir, "erp_loc_a101", as_of)


def write_silver_categories(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Copy the ERP product categories into their silver table."""
    return _silver_table(spark, source_dir, "erp_px_cat_g1v2", as_of)


def write_feed_quarantine(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Set the feed's malformed lines aside in a quarantine table and return it."""
    path = scratch_folder(spark, "quarantine")
    rejected = feed_quarantine_rows(read_table(spark, source_dir, "sales_feed_lines"))
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def refresh_from_tables(wh: Warehouse, bronze: dict[str, DataFrame], as_of: dt.datetime | None = None) -> list[LoadResult]:
    """Silver and gold from the given bronze tables; returns the gold loads and raises at the first failure."""
    run_id, results = new_run_id(), []
    for step in (lambda: load_silver(wh, as_of, run_id, bronze), lambda: publish_gold(wh, run_id, as_of)):
        results = step()
        if results[-1].status != "ok":
            raise LoadFailed(results[-1])
    return results


def publish_gold_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Load silver from the snapshot, publish gold, and report each gold table's rows."""
    results = refresh_from_tables(new_warehouse(spark, "gold"), SourceTables(spark, source_dir).all(), as_of)
    return spark.createDataFrame([(r.table_name, r.rows) for r in results], "table_name STRING, rows BIGINT")


def publish_views_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Load silver from the snapshot, publish the gold views and count each."""
    wh = new_warehouse(spark, "views")
    failed = [r for r in load_silver(wh, as_of, bronze=SourceTables(spark, source_dir).all()) if r.status != "ok"]
    if failed:
        raise LoadFailed(failed[0])
    views = publish_views(wh)
    rows = [(v.rsplit(".", 1)[1], spark.table(v).count()) for v in views]
    return spark.createDataFrame(rows, "view_name STRING, rows BIGINT")


# --- partitioned fact ---------------------------------------------------------

FACT_BY_YEAR_SCHEMA = ("order_number STRING, product_key BIGINT, customer_key BIGINT, order_date DATE, "
                       "shipping_date DATE, due_date DATE, sales_amount INT, quantity INT, price INT, order_year INT")


def write_fact_by_year(fact: DataFrame, path: str) -> None:
    """Write the fact partitioned by order year (NULL dates in their own part), replacing ``path``.

    A year with many rows is split over several tasks and files of the session's
    advisory partition size.
    """
    (fact.withColumn("order_year", F.year("order_date").cast("int"))
     .hint("rebalance", "order_year").write.mode("overwrite").partitionBy("order_year").parquet(path))


def read_fact_by_year(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FACT_BY_YEAR_SCHEMA).parquet(path)


def fact_sales_by_year_write(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Write the fact partitioned by order year and report rows and revenue per partition."""
    path = scratch_folder(spark, "fact-by-year")
    write_fact_by_year(Gold.from_folder(spark, source_dir, as_of).fact_sales, path)
    return (read_fact_by_year(spark, path).groupBy("order_year")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("sales_amount").cast("long")).alias("revenue")))


# --- DuckDB statements of the same results, over the raw tables -------------

PUBLISH_GOLD_SQL = f"""WITH {_GOLD_SQL}
SELECT 'dim_customers' AS table_name, count(*) AS rows FROM dc
UNION ALL SELECT 'dim_products', count(*) FROM dp
UNION ALL SELECT 'fact_sales', count(*) FROM fs"""

PUBLISH_VIEWS_SQL = PUBLISH_GOLD_SQL.replace("table_name", "view_name")

FACT_SALES_BY_YEAR_WRITE_SQL = f"""WITH {_GOLD_SQL}
SELECT CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS rows, CAST(sum(sales_amount) AS BIGINT) AS revenue
FROM fs GROUP BY 1"""
