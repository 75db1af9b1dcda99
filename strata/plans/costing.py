"""Product cost over time: version-to-version changes and point-in-time costing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import match_key
from strata.operators.asof import asof_join
from strata.plans.analytics import month_of
from strata.plans.gold import SILVER_CTES_SQL
from strata.plans.silver import Silver


def product_cost_history_of(products: DataFrame) -> DataFrame:
    """Each version's cost next to the previous version's cost of the same number.

    A product number is the silver key upper-cased without trailing spaces,
    whatever its category; versions are ordered by start, id, then the rest.
    """
    base = products.where(F.col("prd_start_dt").isNotNull()).withColumn("product_number", match_key("prd_key"))
    rest = [F.col(c).asc_nulls_first() for c in products.columns if c not in ("prd_start_dt", "prd_id")]
    w = Window.partitionBy("product_number").orderBy(F.col("prd_start_dt"), F.col("prd_id"), *rest)
    prev = F.lag("prd_cost").over(w)
    return base.select("product_number", "prd_id", "prd_start_dt", "prd_cost",
                       prev.alias("previous_cost"), (F.col("prd_cost") - prev).alias("cost_change"))


def product_cost_history(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Each product version's cost, the previous version's cost and the change."""
    return product_cost_history_of(Silver.from_folder(spark, source_dir, as_of).products)


def _versions(products: DataFrame) -> DataFrame:
    return products.select(F.col("prd_id"), F.col("cat_id"), F.col("prd_cost").alias("unit_cost"),
                           F.col("prd_key").alias("version_key"), F.col("prd_start_dt").alias("version_start"))


def costed_sales_of(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Silver sales lines with the product version in force on their order date.

    The version in force has the latest start on or before the order date;
    equal starts go to the larger ``prd_id``.  Unlike the fact's product key,
    this lookup respects the order date.
    """
    ss = sales.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity")
    order = [F.col("version_start"), F.col("prd_id"), F.col("unit_cost"), F.col("cat_id")]
    return asof_join(ss, match_key("sls_prd_key"), "sls_order_dt",
                     _versions(products), match_key("version_key"), "version_start", order)


def point_in_time_product_cost_of(sales: DataFrame, products: DataFrame) -> DataFrame:
    return costed_sales_of(sales, products).select("sls_ord_num", "sls_prd_key", "sls_order_dt",
                                                   "prd_id", "cat_id", "unit_cost")


def point_in_time_product_cost(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Each sales line with the product version in force on its order date and its cost."""
    s = Silver.from_folder(spark, source_dir, as_of)
    return point_in_time_product_cost_of(s.sales, s.products)


def monthly_category_margin_of(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue, cost and margin per category, costing lines at the version in force."""
    costed = costed_sales_of(sales.where(F.col("sls_order_dt").isNotNull()), products)
    line_cost = F.col("sls_quantity").cast("long") * F.col("unit_cost").cast("long")
    out = (costed.groupBy(month_of("sls_order_dt").alias("month"), F.upper("cat_id").alias("category_id"))
           .agg(F.coalesce(F.sum(F.col("sls_sales").cast("long")), F.lit(0).cast("long")).alias("revenue"),
                F.coalesce(F.sum(line_cost), F.lit(0).cast("long")).alias("cost"),
                F.count(F.lit(1)).alias("lines")))
    return out.select("month", "category_id", "revenue", "cost", (F.col("revenue") - F.col("cost")).alias("margin"), "lines")


def monthly_category_margin(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Monthly revenue, cost and margin per category at point-in-time product cost."""
    s = Silver.from_folder(spark, source_dir, as_of)
    return monthly_category_margin_of(s.sales, s.products)


# --- DuckDB statements of the same results, over the raw tables -------------

PRODUCT_COST_HISTORY_SQL = f"""WITH {SILVER_CTES_SQL}
SELECT upper(rtrim(prd_key)) AS product_number, prd_id, prd_start_dt, prd_cost,
       lag(prd_cost) OVER w AS previous_cost, prd_cost - lag(prd_cost) OVER w AS cost_change
FROM pr WHERE prd_start_dt IS NOT NULL
WINDOW w AS (PARTITION BY upper(rtrim(prd_key)) ORDER BY prd_start_dt, prd_id, cat_id NULLS FIRST, prd_key NULLS FIRST,
             prd_nm NULLS FIRST, prd_cost NULLS FIRST, prd_line NULLS FIRST, prd_end_dt NULLS FIRST)"""

COSTED_SALES_CTE_SQL = f"""{SILVER_CTES_SQL},
cs AS (
  SELECT * EXCLUDE (rn, line_id) FROM (
    SELECT s.*, pr.prd_id, pr.cat_id, pr.prd_cost AS unit_cost,
           row_number() OVER (PARTITION BY s.line_id
                              ORDER BY pr.prd_start_dt DESC NULLS LAST, pr.prd_id DESC NULLS LAST) AS rn
    FROM (SELECT row_number() OVER () AS line_id, * FROM ss) s
    LEFT JOIN pr ON upper(rtrim(pr.prd_key)) = upper(rtrim(s.sls_prd_key))
                AND pr.prd_start_dt IS NOT NULL AND pr.prd_start_dt <= s.sls_order_dt)
  WHERE rn = 1)
"""

POINT_IN_TIME_PRODUCT_COST_SQL = f"""WITH {COSTED_SALES_CTE_SQL}
SELECT sls_ord_num, sls_prd_key, sls_order_dt, prd_id, cat_id, unit_cost FROM cs"""

MONTHLY_CATEGORY_MARGIN_SQL = f"""WITH {COSTED_SALES_CTE_SQL}
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, upper(cat_id) AS category_id,
       CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(CAST(sls_quantity AS BIGINT) * unit_cost), 0) AS BIGINT) AS cost,
       CAST(coalesce(sum(sls_sales), 0) - coalesce(sum(CAST(sls_quantity AS BIGINT) * unit_cost), 0) AS BIGINT) AS margin,
       count(*) AS lines
FROM cs WHERE sls_order_dt IS NOT NULL GROUP BY 1, 2"""
