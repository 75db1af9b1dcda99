"""Gold layer: customer and product dimensions and the sales fact.

All string lookups compare ``upper(rtrim(...))`` keys, the source system's
comparison rule, and output the original spelling.  Lookup tables are never
deduplicated: a repeated key repeats the driving row, as in the source.

Surrogate keys are positions in a total order, numbered by the distributed
operator in :mod:`strata.operators.keys`; the fact and both dimensions must
therefore be built from the same silver state (see :class:`Gold`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import match_key, prefer_trusted
from strata.operators.history import current_versions
from strata.operators.joins import lookup_join
from strata.operators.keys import with_surrogate_key
from strata.plans.silver import (
    SILVER_CATEGORIES_SQL,
    SILVER_CUSTOMERS_SQL,
    SILVER_DEMOGRAPHICS_SQL,
    SILVER_LOCATIONS_SQL,
    SILVER_PRODUCTS_SQL,
    SILVER_SALES_SQL,
    Silver,
)
from strata.sources.conform import conform
from strata.sources.schemas import gold_schema

DIM_CUSTOMER_COLUMNS = ["customer_id", "customer_number", "firstname", "lastname", "country",
                        "marital_status", "gender", "birthdate", "create_date"]
DIM_PRODUCT_COLUMNS = ["product_id", "product_number", "product_name", "category_id", "category",
                       "subcategory", "maintenance", "product_cost", "product_line", "start_date"]


def merge_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers with ERP birth date, gender and country (no key yet).

    Each customer joins every demographics and location row of its number;
    gender keeps the CRM value when it is Male or Female (any case) or the ERP
    value is missing, otherwise takes the ERP value.
    """
    ca = demographics.select(match_key("cid").alias("ca_key"), F.col("bdate").alias("ca_bdate"),
                             F.col("gen").alias("ca_gen"))
    la = locations.select(match_key("cid").alias("la_key"), F.col("cntry").alias("la_cntry"))
    ci = customers.select("cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status",
                          "cst_gndr", "cst_create_date", match_key("cst_key").alias("ci_key"))
    # Both lookups join on the same driving column, so its shuffle is shared.
    joined = lookup_join(ci, ca, "ci_key", "ca_key")
    joined = lookup_join(joined, la, "ci_key", "la_key", keys_of=ci)
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("firstname"),
        F.col("cst_lastname").alias("lastname"),
        F.col("la_cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_trusted("cst_gndr", "ca_gen").alias("gender"),
        F.col("ca_bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def build_dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The customer dimension, keyed 1..N by customer id then the other columns."""
    merged = merge_customers(customers, demographics, locations)
    order = [F.col(c).asc_nulls_first() for c in DIM_CUSTOMER_COLUMNS]
    return conform(with_surrogate_key(merged, "customer_key", order), gold_schema("dim_customers"))


def merge_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category details (no key yet)."""
    pr = current_versions(products, "prd_end_dt")
    px = categories.select(F.col("id").alias("px_id"), F.col("cat").alias("px_cat"),
                           F.col("subcat").alias("px_subcat"), F.col("maintenance").alias("px_maintenance"))
    joined = lookup_join(pr, px, match_key("cat_id"), match_key("px_id"))
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("px_cat").alias("category"),
        F.col("px_subcat").alias("subcategory"),
        F.col("px_maintenance").alias("maintenance"),
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def build_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The product dimension, keyed 1..N by start date, product number, the rest."""
    merged = merge_products(products, categories)
    order = ([F.col("start_date").asc_nulls_first(), match_key("product_number").asc_nulls_first()]
             + [F.col(c).asc_nulls_first() for c in DIM_PRODUCT_COLUMNS if c != "start_date"])
    return conform(with_surrogate_key(merged, "product_key", order), gold_schema("dim_products"))


SALES_LINE_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
                      "sls_sales", "sls_quantity", "sls_price"]


def key_sales_lines(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame,
                    keep: list[str] | None = None) -> DataFrame:
    """Cleaned sales lines with the surrogate keys of their current product and customer.

    The product lookup ignores the order date (the current version is used);
    unmatched lines keep a NULL key and repeated lookup keys repeat the line.
    Both lookups are :func:`lookup_join`: the dimension is broadcast when its
    size is checked to be small, and hot keys are salted otherwise.  ``keep``
    names extra input columns carried in front of the fact columns.
    """
    keep = keep or []
    dp = dim_products.select(F.col("product_key"), F.col("product_number").alias("dp_number"))
    dc = dim_customers.select(F.col("customer_key"), F.col("customer_id").alias("dc_id"))
    ss = sales.select(*keep, *SALES_LINE_COLUMNS)
    # Dates and amounts are long expressions; hashing them too makes a stage that the JVM no longer compiles.
    spread = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_quantity"]
    joined = lookup_join(ss, dp, match_key("sls_prd_key"), match_key("dp_number"), spread_by=spread)
    joined = lookup_join(joined, dc, F.col("sls_cust_id"), F.col("dc_id"), keys_of=ss, spread_by=spread)
    return joined.select(
        *keep,
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def build_fact_sales(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Each silver sales line with its current product's and its customer's key."""
    return key_sales_lines(sales, dim_products, dim_customers)


class Gold:
    """The star schema computed once from one silver state.

    Dimensions are materialised (their keys are positions, computed once), so
    the fact and every report over it see the same keys.
    """

    def __init__(self, silver: Silver):
        self.silver = silver
        self._dim_customers: DataFrame | None = None
        self._dim_products: DataFrame | None = None
        self._fact: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> "Gold":
        return cls(Silver.from_folder(spark, folder, as_of))

    @property
    def as_of(self) -> dt.datetime:
        return self.silver.as_of

    @property
    def dim_customers(self) -> DataFrame:
        if self._dim_customers is None:
            s = self.silver
            self._dim_customers = build_dim_customers(s.customers, s.demographics, s.locations)
        return self._dim_customers

    @property
    def dim_products(self) -> DataFrame:
        if self._dim_products is None:
            self._dim_products = build_dim_products(self.silver.products, self.silver.categories)
        return self._dim_products

    @property
    def fact_sales(self) -> DataFrame:
        if self._fact is None:
            self._fact = build_fact_sales(self.silver.sales, self.dim_products, self.dim_customers)
        return self._fact


def dim_customers(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Customer dimension built from the snapshot in ``source_dir``."""
    return Gold.from_folder(spark, source_dir, as_of).dim_customers


def dim_products(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Current-product dimension built from the snapshot in ``source_dir``."""
    return Gold.from_folder(spark, source_dir, as_of).dim_products


def fact_sales(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Sales fact built from the snapshot in ``source_dir``."""
    return Gold.from_folder(spark, source_dir, as_of).fact_sales


# --- DuckDB statements of the same results, over the raw tables -------------

SILVER_CTES_SQL = f"""
ci AS ({SILVER_CUSTOMERS_SQL}),
pr AS ({SILVER_PRODUCTS_SQL}),
ss AS ({SILVER_SALES_SQL}),
ca AS ({SILVER_DEMOGRAPHICS_SQL}),
la AS ({SILVER_LOCATIONS_SQL}),
px AS ({SILVER_CATEGORIES_SQL})
"""

DIM_CUSTOMERS_BODY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST,
           firstname NULLS FIRST, lastname NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST,
           gender NULLS FIRST, birthdate NULLS FIRST, create_date NULLS FIRST) AS BIGINT) AS customer_key,
       *
FROM (
  SELECT ci.cst_id AS customer_id, ci.cst_key AS customer_number, ci.cst_firstname AS firstname,
         ci.cst_lastname AS lastname, la.cntry AS country, ci.cst_marital_status AS marital_status,
         CASE WHEN upper(ci.cst_gndr) IN ('MALE', 'FEMALE') THEN ci.cst_gndr ELSE coalesce(ca.gen, ci.cst_gndr) END
           AS gender,
         ca.bdate AS birthdate, ci.cst_create_date AS create_date
  FROM ci
  LEFT JOIN ca ON upper(rtrim(ci.cst_key)) = upper(rtrim(ca.cid))
  LEFT JOIN la ON upper(rtrim(ci.cst_key)) = upper(rtrim(la.cid)))
"""

DIM_PRODUCTS_BODY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY start_date NULLS FIRST, upper(rtrim(product_number)) NULLS FIRST,
           product_id NULLS FIRST, product_number NULLS FIRST, product_name NULLS FIRST, category_id NULLS FIRST,
           category NULLS FIRST, subcategory NULLS FIRST, maintenance NULLS FIRST, product_cost NULLS FIRST,
           product_line NULLS FIRST) AS BIGINT) AS product_key,
       *
FROM (
  SELECT pr.prd_id AS product_id, pr.prd_key AS product_number, pr.prd_nm AS product_name,
         pr.cat_id AS category_id, px.cat AS category, px.subcat AS subcategory, px.maintenance,
         pr.prd_cost AS product_cost, pr.prd_line AS product_line, pr.prd_start_dt AS start_date
  FROM pr LEFT JOIN px ON upper(rtrim(pr.cat_id)) = upper(rtrim(px.id))
  WHERE pr.prd_end_dt IS NULL)
"""

FACT_SALES_BODY_SQL = """
SELECT ss.sls_ord_num AS order_number, dp.product_key, dc.customer_key, ss.sls_order_dt AS order_date,
       ss.sls_ship_dt AS shipping_date, ss.sls_due_dt AS due_date, ss.sls_sales AS sales_amount,
       ss.sls_quantity AS quantity, ss.sls_price AS price
FROM ss
LEFT JOIN dp ON upper(rtrim(ss.sls_prd_key)) = upper(rtrim(dp.product_number))
LEFT JOIN dc ON ss.sls_cust_id = dc.customer_id
"""

GOLD_CTES_SQL = f"""{SILVER_CTES_SQL},
dc AS ({DIM_CUSTOMERS_BODY_SQL}),
dp AS ({DIM_PRODUCTS_BODY_SQL}),
fs AS ({FACT_SALES_BODY_SQL})
"""

DIM_CUSTOMERS_SQL = f"WITH {GOLD_CTES_SQL} SELECT * FROM dc"
DIM_PRODUCTS_SQL = f"WITH {GOLD_CTES_SQL} SELECT * FROM dp"
FACT_SALES_SQL = f"WITH {GOLD_CTES_SQL} SELECT * FROM fs"
