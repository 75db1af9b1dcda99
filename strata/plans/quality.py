"""Data-quality reports: profiles, repairs, orphans, fan-out and invariants.

Counts over sales lines are taken after pre-aggregating by the looked-up key,
so anti-joins and fan-out checks run on one row per distinct key rather than
on every line of a hot customer or product.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType

from strata.functions import match_key, repair_amount, repair_price
from strata.operators.history import current_versions
from strata.operators.profile import profile_columns
from strata.plans.gold import GOLD_CTES_SQL, SILVER_CTES_SQL, Gold
from strata.plans.silver import Silver
from strata.sources.schemas import TABLE_ORDER, bronze_schema
from strata.sources.tables import SourceTables

SALES_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
                 "sls_sales", "sls_quantity", "sls_price"]
DATE_COLUMNS = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


def bronze_column_profile(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Nulls, distinct values and value range of every column of the six extracts."""
    src = SourceTables(spark, source_dir)
    return reduce(DataFrame.unionByName, [profile_columns(src[t], t) for t in TABLE_ORDER])


def duplicate_sales_lines_of(raw_sales: DataFrame) -> DataFrame:
    """Sales lines present more than once with all nine fields equal (NULL = NULL)."""
    return (raw_sales.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def duplicate_sales_lines(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Sales lines that appear more than once in the CRM extract."""
    return duplicate_sales_lines_of(SourceTables(spark, source_dir)["crm_sales_details"])


def invalid_date_report_of(raw_sales: DataFrame) -> DataFrame:
    """Integer dates the silver rules discard, per column and reason (nine rows)."""
    aggs = []
    for c in DATE_COLUMNS:
        v = F.col(c)
        aggs += [F.count_if(v.isNull()).alias(f"{c}|null_input"),
                 F.count_if(v == 0).alias(f"{c}|zero"),
                 F.count_if((v != 0) & (F.length(v.cast("string")) != 8)).alias(f"{c}|wrong_length")]
    counts = raw_sales.agg(*aggs)
    pairs = ", ".join(f"'{a.split('|')[0]}', '{a.split('|')[1]}', `{a}`"
                      for a in [f"{c}|{r}" for c in DATE_COLUMNS for r in ("null_input", "zero", "wrong_length")])
    return counts.selectExpr(f"stack(9, {pairs}) AS (column_name, reason, lines)") \
        .select("column_name", "reason", F.col("lines").cast("long"))


def invalid_date_report(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Count of discarded integer sales dates per column and reason."""
    return invalid_date_report_of(SourceTables(spark, source_dir)["crm_sales_details"])


def amount_repair_report_of(raw_sales: DataFrame) -> DataFrame:
    """How many amounts and prices the silver rules changed, and what stays missing.

    Raw and cleaned values come from the same row in one projection, so no
    join is needed to pair them.
    """
    a, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    paired = raw_sales.select(a.alias("a"), q.alias("q"), p.alias("p"),
                              repair_amount(a, q, p).alias("a2"), repair_price(a, q, p).alias("p2"))
    def changed(x: str, y: str):
        return ~F.col(x).eqNullSafe(F.col(y))

    return paired.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(changed("a", "a2")).alias("amount_repaired"),
        F.count_if(changed("p", "p2")).alias("price_repaired"),
        F.count_if(F.col("a2").isNull()).alias("amount_null"),
        F.count_if(F.col("p2").isNull()).alias("price_null"),
        F.count_if(F.col("a2").isNotNull() & F.col("q").isNotNull() & F.col("p2").isNotNull()
                   & (F.col("a2").cast("long") != F.col("q").cast("long") * F.col("p2").cast("long"))).alias("inconsistent"))


def amount_repair_report(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Counts of repaired, missing and inconsistent sales amounts and prices."""
    return amount_repair_report_of(SourceTables(spark, source_dir)["crm_sales_details"])


def sales_date_order_violations_of(sales: DataFrame) -> DataFrame:
    """Cleaned lines shipped or due before their order date."""
    ship = F.col("sls_order_dt") > F.col("sls_ship_dt")
    due = F.col("sls_order_dt") > F.col("sls_due_dt")
    ship_b, due_b = F.coalesce(ship, F.lit(False)), F.coalesce(due, F.lit(False))
    return (sales.where(ship_b | due_b)
            .select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
                    F.when(ship_b & due_b, "both").when(ship_b, "ship_before_order")
                    .otherwise("due_before_order").alias("violation")))


def sales_date_order_violations(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Cleaned sales lines whose ship or due date precedes the order date."""
    return sales_date_order_violations_of(Silver.from_folder(spark, source_dir, as_of).sales)


def fact_orphan_report_of(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Product numbers and customer ids of sales lines that match no dimension row."""
    by_product = (sales.groupBy("sls_prd_key")
                  .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("sls_sales").cast("long")).alias("revenue")))
    known_products = dim_products.select(match_key("product_number").alias("k")).where(F.col("k").isNotNull()).distinct()
    product_orphans = (by_product.join(known_products, match_key("sls_prd_key") == F.col("k"), "left_anti")
                       .select(F.lit("product").alias("kind"), F.col("sls_prd_key").alias("source_value"),
                               "lines", "revenue"))
    by_customer = (sales.groupBy("sls_cust_id")
                   .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("sls_sales").cast("long")).alias("revenue")))
    known_customers = dim_customers.select(F.col("customer_id").alias("k")).where(F.col("k").isNotNull()).distinct()
    customer_orphans = (by_customer.join(known_customers, F.col("sls_cust_id") == F.col("k"), "left_anti")
                        .select(F.lit("customer").alias("kind"), F.col("sls_cust_id").cast("string").alias("source_value"),
                                "lines", "revenue"))
    return product_orphans.unionByName(customer_orphans)


def fact_orphan_report(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Sales product numbers and customer ids with no dimension row, with lines and revenue."""
    g = Gold.from_folder(spark, source_dir, as_of)
    return fact_orphan_report_of(g.silver.sales, g.dim_products, g.dim_customers)


def _fanout(lookup: str, driving: DataFrame, driving_key, lookup_side: DataFrame, lookup_key) -> DataFrame:
    d = driving.select(driving_key.alias("key_value")).where(F.col("key_value").isNotNull()) \
        .groupBy("key_value").agg(F.count(F.lit(1)).alias("affected_rows"))
    m = lookup_side.select(lookup_key.alias("key_value")).where(F.col("key_value").isNotNull()) \
        .groupBy("key_value").agg(F.count(F.lit(1)).alias("matches")).where(F.col("matches") >= 2)
    return m.join(d, "key_value").select(F.lit(lookup).alias("lookup"), "key_value", "matches", "affected_rows")


def join_fanout_check_of(silver: Silver, dim_products: DataFrame) -> DataFrame:
    """Lookup keys matching several rows, which repeat customers, products or lines."""
    ci = silver.customers
    parts = [
        _fanout("demographics", ci, match_key("cst_key"), silver.demographics, match_key("cid")),
        _fanout("location", ci, match_key("cst_key"), silver.locations, match_key("cid")),
        _fanout("category", current_versions(silver.products, "prd_end_dt"), match_key("cat_id"),
                silver.categories, match_key("id")),
        _fanout("product", silver.sales, match_key("sls_prd_key"), dim_products, match_key("product_number")),
    ]
    return reduce(DataFrame.unionByName, parts)


def join_fanout_check(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Lookup keys that match several rows and so repeat rows in gold."""
    g = Gold.from_folder(spark, source_dir, as_of)
    return join_fanout_check_of(g.silver, g.dim_products)


def category_coverage_of(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current products' category ids against the category table, both ways."""
    p = (current_versions(products, "prd_end_dt").select(match_key("cat_id").alias("category_id"))
         .where(F.col("category_id").isNotNull()).groupBy("category_id").agg(F.count(F.lit(1)).alias("current_products")))
    c = (categories.select(match_key("id").alias("category_id")).where(F.col("category_id").isNotNull())
         .groupBy("category_id").agg(F.count(F.lit(1)).alias("category_rows")))
    both = p.join(c, "category_id", "full_outer")
    cp = F.coalesce(F.col("current_products"), F.lit(0).cast("long"))
    cr = F.coalesce(F.col("category_rows"), F.lit(0).cast("long"))
    return both.select("category_id", cp.alias("current_products"), cr.alias("category_rows"),
                       F.when((cp > 0) & (cr > 0), "ok").when(cp > 0, "no_category").otherwise("unused").alias("status"))


def category_coverage(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Products without a category and categories without products."""
    s = Silver.from_folder(spark, source_dir, as_of)
    return category_coverage_of(s.products, s.categories)


def customer_match_rate_of(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Share of cleaned CRM customers that find ERP demographics and location rows."""
    ca = demographics.select(match_key("cid").alias("k")).where(F.col("k").isNotNull()).distinct() \
        .withColumn("has_ca", F.lit(True))
    la = locations.select(match_key("cid").alias("k2")).where(F.col("k2").isNotNull()).distinct() \
        .withColumn("has_la", F.lit(True))
    ci = customers.select(match_key("cst_key").alias("ck"))
    flagged = ci.join(ca, F.col("ck") == F.col("k"), "left").join(la, F.col("ck") == F.col("k2"), "left")
    counts = flagged.agg(F.count(F.lit(1)).alias("customers"),
                         F.count_if(F.col("has_ca").isNotNull()).alias("with_demographics"),
                         F.count_if(F.col("has_la").isNotNull()).alias("with_location"),
                         F.count_if(F.col("has_ca").isNotNull() & F.col("has_la").isNotNull()).alias("with_both"))
    def rate(c: str):
        return F.when(F.col("customers") > 0, F.col(c) / F.col("customers"))

    return counts.select("customers", "with_demographics", "with_location", "with_both",
                         rate("with_demographics").alias("demographics_rate"),
                         rate("with_location").alias("location_rate"))


def customer_match_rate(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """How many cleaned CRM customers find their ERP demographics and location rows."""
    s = Silver.from_folder(spark, source_dir, as_of)
    return customer_match_rate_of(s.customers, s.demographics, s.locations)


def _scalar(df: DataFrame) -> int:
    return int(df.first()[0] or 0)


def _key_gaps(dim: DataFrame, key: str) -> int:
    """Numbers in 1..N (N the row count) that no row carries as its key."""
    n = dim.count()
    inside = dim.where(F.col(key).between(1, n)).select(key).distinct().count()
    return n - inside


def silver_invariant_checks_of(raw_sales: DataFrame, silver: Silver, gold: Gold) -> DataFrame:
    """Rows breaking each of the warehouse's eight invariants after a load.

    Each check is one distributed aggregate; only its count reaches the driver.
    """
    ci, pr, ss = silver.customers, silver.products, silver.sales
    silver_rows = ss.count()
    failures = [
        ("customer_id_null", _scalar(ci.agg(F.count_if(F.col("cst_id").isNull())))),
        ("customer_id_repeated", ci.where(F.col("cst_id").isNotNull()).groupBy("cst_id").count()
         .where(F.col("count") > 1).count()),
        ("product_open_versions", pr.where(F.col("prd_end_dt").isNull()).groupBy("cat_id", "prd_key").count()
         .where(F.col("count") > 1).count()),
        ("product_end_before_start", _scalar(pr.agg(F.count_if(F.col("prd_end_dt") < F.col("prd_start_dt"))))),
        ("sales_rows_lost", raw_sales.count() - silver_rows),
        ("customer_key_gaps", _key_gaps(gold.dim_customers, "customer_key")),
        ("product_key_gaps", _key_gaps(gold.dim_products, "product_key")),
        ("fact_rows_added", gold.fact_sales.count() - silver_rows),
    ]
    spark = raw_sales.sparkSession
    return spark.createDataFrame(failures, "check_name string, failures bigint")


def silver_invariant_checks(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Run the warehouse invariants over a fresh build and count rows breaking each."""
    g = Gold.from_folder(spark, source_dir, as_of)
    return silver_invariant_checks_of(SourceTables(spark, source_dir)["crm_sales_details"], g.silver, g)


# --- DuckDB statements of the same results, over the raw tables -------------

DUPLICATE_SALES_LINES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
       sls_price, count(*) AS copies
FROM crm_sales_details GROUP BY ALL HAVING count(*) >= 2"""

INVALID_DATE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, '{reason}' AS reason, count(*) FILTER (WHERE {cond}) AS lines FROM crm_sales_details"""
    for c in DATE_COLUMNS
    for reason, cond in (("null_input", f"{c} IS NULL"), ("zero", f"{c} = 0"),
                         ("wrong_length", f"{c} <> 0 AND length(CAST({c} AS VARCHAR)) <> 8")))

AMOUNT_REPAIR_REPORT_SQL = """
WITH p AS (
  SELECT sls_sales AS a, sls_quantity AS q, sls_price AS p,
         CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
              THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS a2,
         CASE WHEN sls_price IS NULL OR sls_price = 0
              THEN CAST(trunc(sls_sales / nullif(sls_quantity, 0)) AS INTEGER) ELSE abs(sls_price) END AS p2
  FROM crm_sales_details)
SELECT count(*) AS lines, count(*) FILTER (WHERE a IS DISTINCT FROM a2) AS amount_repaired,
       count(*) FILTER (WHERE p IS DISTINCT FROM p2) AS price_repaired,
       count(*) FILTER (WHERE a2 IS NULL) AS amount_null, count(*) FILTER (WHERE p2 IS NULL) AS price_null,
       count(*) FILTER (WHERE a2 IS NOT NULL AND q IS NOT NULL AND p2 IS NOT NULL
                        AND CAST(a2 AS BIGINT) <> CAST(q AS BIGINT) * p2) AS inconsistent
FROM p"""

SALES_DATE_ORDER_VIOLATIONS_SQL = f"""WITH {SILVER_CTES_SQL}
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt,
       CASE WHEN coalesce(sls_order_dt > sls_ship_dt, false) AND coalesce(sls_order_dt > sls_due_dt, false) THEN 'both'
            WHEN coalesce(sls_order_dt > sls_ship_dt, false) THEN 'ship_before_order' ELSE 'due_before_order' END AS violation
FROM ss WHERE coalesce(sls_order_dt > sls_ship_dt, false) OR coalesce(sls_order_dt > sls_due_dt, false)"""

FACT_ORPHAN_REPORT_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT 'product' AS kind, sls_prd_key AS source_value, count(*) AS lines, CAST(sum(sls_sales) AS BIGINT) AS revenue
FROM ss WHERE NOT EXISTS (SELECT 1 FROM dp WHERE upper(rtrim(dp.product_number)) = upper(rtrim(ss.sls_prd_key)))
GROUP BY sls_prd_key
UNION ALL
SELECT 'customer', CAST(sls_cust_id AS VARCHAR), count(*), CAST(sum(sls_sales) AS BIGINT)
FROM ss WHERE NOT EXISTS (SELECT 1 FROM dc WHERE dc.customer_id = ss.sls_cust_id)
GROUP BY sls_cust_id"""


def _fanout_sql(name: str, driving: str, dkey: str, lookup: str, lkey: str) -> str:
    return f"""SELECT '{name}' AS lookup, m.k AS key_value, m.matches, d.affected_rows
FROM (SELECT upper(rtrim({lkey})) AS k, count(*) AS matches FROM {lookup} WHERE {lkey} IS NOT NULL GROUP BY 1
      HAVING count(*) >= 2) m
JOIN (SELECT upper(rtrim({dkey})) AS k, count(*) AS affected_rows FROM {driving} WHERE {dkey} IS NOT NULL GROUP BY 1) d
  ON m.k = d.k"""


JOIN_FANOUT_CHECK_SQL = f"""WITH {GOLD_CTES_SQL},
prc AS (SELECT * FROM pr WHERE prd_end_dt IS NULL)
{_fanout_sql('demographics', 'ci', 'cst_key', 'ca', 'cid')}
UNION ALL {_fanout_sql('location', 'ci', 'cst_key', 'la', 'cid')}
UNION ALL {_fanout_sql('category', 'prc', 'cat_id', 'px', 'id')}
UNION ALL {_fanout_sql('product', 'ss', 'sls_prd_key', 'dp', 'product_number')}"""

CATEGORY_COVERAGE_SQL = f"""WITH {SILVER_CTES_SQL},
p AS (SELECT upper(rtrim(cat_id)) AS k, count(*) AS n FROM pr WHERE prd_end_dt IS NULL AND cat_id IS NOT NULL GROUP BY 1),
c AS (SELECT upper(rtrim(id)) AS k, count(*) AS n FROM px WHERE id IS NOT NULL GROUP BY 1)
SELECT coalesce(p.k, c.k) AS category_id, coalesce(p.n, 0) AS current_products, coalesce(c.n, 0) AS category_rows,
       CASE WHEN coalesce(p.n, 0) > 0 AND coalesce(c.n, 0) > 0 THEN 'ok'
            WHEN coalesce(p.n, 0) > 0 THEN 'no_category' ELSE 'unused' END AS status
FROM p FULL OUTER JOIN c ON p.k = c.k"""

CUSTOMER_MATCH_RATE_SQL = f"""WITH {SILVER_CTES_SQL},
f AS (SELECT EXISTS (SELECT 1 FROM ca WHERE upper(rtrim(ca.cid)) = upper(rtrim(ci.cst_key))) AS d,
             EXISTS (SELECT 1 FROM la WHERE upper(rtrim(la.cid)) = upper(rtrim(ci.cst_key))) AS l FROM ci)
SELECT count(*) AS customers, count(*) FILTER (WHERE d) AS with_demographics, count(*) FILTER (WHERE l) AS with_location,
       count(*) FILTER (WHERE d AND l) AS with_both,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE d) / count(*) END AS demographics_rate,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE l) / count(*) END AS location_rate
FROM f"""

SILVER_INVARIANT_CHECKS_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT 'customer_id_null' AS check_name, count(*) FILTER (WHERE cst_id IS NULL) AS failures FROM ci
UNION ALL SELECT 'customer_id_repeated', count(*) FROM (SELECT cst_id FROM ci WHERE cst_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'product_open_versions', count(*) FROM (SELECT 1 FROM pr WHERE prd_end_dt IS NULL GROUP BY cat_id, prd_key HAVING count(*) > 1)
UNION ALL SELECT 'product_end_before_start', count(*) FILTER (WHERE prd_end_dt < prd_start_dt) FROM pr
UNION ALL SELECT 'sales_rows_lost', (SELECT count(*) FROM crm_sales_details) - (SELECT count(*) FROM ss)
UNION ALL SELECT 'customer_key_gaps', (SELECT count(*) FROM dc) - (SELECT count(DISTINCT customer_key) FROM dc
          WHERE customer_key BETWEEN 1 AND (SELECT count(*) FROM dc))
UNION ALL SELECT 'product_key_gaps', (SELECT count(*) FROM dp) - (SELECT count(DISTINCT product_key) FROM dp
          WHERE product_key BETWEEN 1 AND (SELECT count(*) FROM dp))
UNION ALL SELECT 'fact_rows_added', (SELECT count(*) FROM fs) - (SELECT count(*) FROM ss)"""


def _profile_sql() -> str:
    parts = []
    for t in TABLE_ORDER:
        for f in bronze_schema(t).fields:
            c = f.name
            if isinstance(f.dataType, TimestampNTZType):
                lo, hi = f"strftime(min({c}), '%Y-%m-%d %H:%M:%S')", f"strftime(max({c}), '%Y-%m-%d %H:%M:%S')"
            elif isinstance(f.dataType, DateType):
                lo, hi = f"strftime(min({c}), '%Y-%m-%d')", f"strftime(max({c}), '%Y-%m-%d')"
            else:
                lo, hi = f"CAST(min({c}) AS VARCHAR)", f"CAST(max({c}) AS VARCHAR)"
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                         f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values, "
                         f"{lo} AS min_value, {hi} AS max_value FROM {t}")
    return "\nUNION ALL ".join(parts)


BRONZE_COLUMN_PROFILE_SQL = _profile_sql()
