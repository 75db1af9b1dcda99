"""Silver layer: one cleaning function per bronze table.

Each ``clean_*`` function takes the bronze DataFrame and the run clock and
returns the silver table in its declared column order.  Only the customer
build removes rows; the others keep every row, repeats included.

The ``silver_*`` functions run a build over the source tables of a snapshot
folder; the ``*_SQL`` constants state the same result in DuckDB SQL over those
tables and serve as a test oracle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import (
    decode_crm_gender,
    decode_marital_status,
    decode_product_line,
    drop_key_separator,
    extract_category_id,
    extract_product_number,
    fill_missing,
    int_to_date,
    match_key,
    normalize_country,
    normalize_erp_gender,
    null_if_future,
    repair_amount,
    repair_price,
    strip_key_prefix,
    trim_spaces,
)
from strata.operators.history import drop_null_keys, keep_latest, next_start_end, tiebreak_order
from strata.session import clock_literal, resolve_as_of
from strata.sources.conform import conform, with_load_time
from strata.sources.schemas import bronze_schema, silver_schema
from strata.sources.tables import SourceTables


def _stamp(at: dt.datetime):
    return clock_literal(at).alias("dhw_create_date")


def clean_customers(bronze: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """CRM customers: drop NULL ids, keep the newest record per id, decode codes.

    The newest record has the latest ``cst_create_date`` (NULL counts as
    oldest); ties go to the row smallest in the remaining columns.
    """
    at = resolve_as_of(as_of)
    df = drop_null_keys(conform(bronze, bronze_schema("crm_cust_info")), ["cst_id"])
    order = [F.col("cst_create_date").desc_nulls_last()] + tiebreak_order(df, ["cst_id", "cst_create_date"])
    latest = keep_latest(df, ["cst_id"], order)
    return latest.select(
        "cst_id",
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        decode_crm_gender("cst_gndr").alias("cst_gndr"),
        "cst_create_date",
        _stamp(at),
    )


def product_columns() -> dict[str, Column]:
    """Silver product columns as expressions over the raw columns (end date aside)."""
    return {
        "prd_id": F.col("prd_id"),
        "cat_id": extract_category_id("prd_key"),
        "prd_key": extract_product_number("prd_key"),
        "prd_nm": F.col("prd_nm"),
        "prd_cost": fill_missing("prd_cost", 0).cast("int"),
        "prd_line": decode_product_line("prd_line"),
        "prd_start_dt": F.col("prd_start_dt").cast("date"),
    }


def product_version_order(df: DataFrame) -> list[Column]:
    """Order of one key's versions: raw start (NULL first), id, then the rest."""
    return ([F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first()]
            + tiebreak_order(df, ["prd_start_dt", "prd_id"]))


def clean_products(bronze: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """CRM product versions: split the key, default cost, decode line, close intervals.

    End dates ignore the source end: versions sharing the original key
    (compared without case and trailing spaces) are ordered by start, and each
    ends the day before the next one starts.  Everything is one projection so
    the window sees the original key, not the shortened one.
    """
    at = resolve_as_of(as_of)
    df = conform(bronze, bronze_schema("crm_prd_info"))
    end = next_start_end([match_key("prd_key")], product_version_order(df), F.col("prd_start_dt"))
    return df.select(*[c.alias(n) for n, c in product_columns().items()], end.alias("prd_end_dt"), _stamp(at))


def clean_sales(bronze: DataFrame, as_of: dt.datetime | None = None, on_invalid_date: str = "error") -> DataFrame:
    """CRM sales lines: integer dates to dates, amounts and prices repaired.

    Both repairs read the raw values, so the repaired amount need not equal
    quantity times the repaired price.  No line is dropped.
    """
    at = resolve_as_of(as_of)
    df = conform(bronze, bronze_schema("crm_sales_details"))
    return df.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        int_to_date("sls_order_dt", on_invalid_date).alias("sls_order_dt"),
        int_to_date("sls_ship_dt", on_invalid_date).alias("sls_ship_dt"),
        int_to_date("sls_due_dt", on_invalid_date).alias("sls_due_dt"),
        repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        _stamp(at),
    )


def clean_demographics(bronze: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """ERP birth dates and gender: strip the NAS prefix, null future birth dates."""
    at = resolve_as_of(as_of)
    df = conform(bronze, bronze_schema("erp_cust_az12"))
    return df.select(
        strip_key_prefix("cid").alias("cid"),
        null_if_future("bdate", at).alias("bdate"),
        normalize_erp_gender("gen").alias("gen"),
        _stamp(at),
    )


def clean_locations(bronze: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """ERP locations: drop the separator from ids, standardize countries."""
    at = resolve_as_of(as_of)
    df = conform(bronze, bronze_schema("erp_loc_a101"))
    return df.select(
        drop_key_separator("cid").alias("cid"),
        normalize_country("cntry").alias("cntry"),
        _stamp(at),
    )


def copy_categories(bronze: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """ERP categories, copied unchanged and stamped."""
    at = resolve_as_of(as_of)
    return with_load_time(conform(bronze, bronze_schema("erp_px_cat_g1v2")), at)


SILVER_BUILDS = {
    "crm_cust_info": clean_customers,
    "crm_prd_info": clean_products,
    "crm_sales_details": clean_sales,
    "erp_cust_az12": clean_demographics,
    "erp_loc_a101": clean_locations,
    "erp_px_cat_g1v2": copy_categories,
}


def build_silver(table: str, bronze: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    return conform(SILVER_BUILDS[table](bronze, as_of), silver_schema(table))


class Silver:
    """The six silver tables built lazily from one set of bronze DataFrames."""

    def __init__(self, bronze: dict[str, DataFrame], as_of: dt.datetime | None = None,
                 stored: dict[str, DataFrame] | None = None):
        self.bronze = bronze
        self.as_of = resolve_as_of(as_of)
        self.stored = stored or {}

    @classmethod
    def from_tables(cls, silver_tables: dict[str, DataFrame], as_of: dt.datetime | None = None) -> "Silver":
        """Silver tables that are already built (for example, read from the warehouse)."""
        return cls({}, as_of, stored=silver_tables)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> "Silver":
        return cls(SourceTables(spark, folder).all(), as_of)

    def __getitem__(self, table: str) -> DataFrame:
        if table in self.stored:
            return self.stored[table]
        return build_silver(table, self.bronze[table], self.as_of)

    @property
    def customers(self) -> DataFrame:
        return self["crm_cust_info"]

    @property
    def products(self) -> DataFrame:
        return self["crm_prd_info"]

    @property
    def sales(self) -> DataFrame:
        return self["crm_sales_details"]

    @property
    def demographics(self) -> DataFrame:
        return self["erp_cust_az12"]

    @property
    def locations(self) -> DataFrame:
        return self["erp_loc_a101"]

    @property
    def categories(self) -> DataFrame:
        return self["erp_px_cat_g1v2"]


def silver_customers(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Silver CRM customers built from the snapshot in ``source_dir``."""
    return Silver.from_folder(spark, source_dir, as_of).customers


def silver_products(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Silver CRM product versions with derived validity intervals."""
    return Silver.from_folder(spark, source_dir, as_of).products


def silver_sales(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Silver CRM sales lines with repaired dates, amounts and prices."""
    return Silver.from_folder(spark, source_dir, as_of).sales


def silver_demographics(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Silver ERP birth dates and genders."""
    return Silver.from_folder(spark, source_dir, as_of).demographics


def silver_locations(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Silver ERP customer countries."""
    return Silver.from_folder(spark, source_dir, as_of).locations


def silver_categories(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Silver ERP product categories."""
    return Silver.from_folder(spark, source_dir, as_of).categories


# --- DuckDB statements of the same results, over the raw tables -------------

AS_OF_SQL = "TIMESTAMP '2025-01-01 00:00:00'"

SILVER_CUSTOMERS_SQL = f"""
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END
         AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr,
       cst_create_date,
       {AS_OF_SQL} AS dhw_create_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
               cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL)
WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = f"""
SELECT prd_id,
       replace(left(prd_key, 5), '-', '_') AS cat_id,
       substr(prd_key, 7) AS prd_key,
       prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(lead(prd_start_dt) OVER (
           PARTITION BY upper(rtrim(prd_key))
           ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_key ASC NULLS FIRST,
                    prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST,
                    prd_end_dt ASC NULLS FIRST) AS DATE) - 1 AS prd_end_dt,
       {AS_OF_SQL} AS dhw_create_date
FROM crm_prd_info
"""


def _date_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR {c} = 0 OR length(CAST({c} AS VARCHAR)) <> 8 THEN NULL "
            f"ELSE strptime(CAST({c} AS VARCHAR), '%Y%m%d')::DATE END")


SILVER_SALES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {_date_sql('sls_order_dt')} AS sls_order_dt,
       {_date_sql('sls_ship_dt')} AS sls_ship_dt,
       {_date_sql('sls_due_dt')} AS sls_due_dt,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
       sls_quantity,
       CASE WHEN sls_price IS NULL OR sls_price = 0
            THEN CAST(trunc(sls_sales / nullif(sls_quantity, 0)) AS INTEGER) ELSE abs(sls_price) END AS sls_price,
       {AS_OF_SQL} AS dhw_create_date
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = f"""
SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate > {AS_OF_SQL} THEN NULL ELSE bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) = 'M' THEN 'Male'
            WHEN upper(trim(gen, ' ')) = 'F' THEN 'Female'
            WHEN gen IS NULL OR trim(gen, ' ') = '' THEN 'n/a'
            ELSE gen END AS gen,
       {AS_OF_SQL} AS dhw_create_date
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = f"""
SELECT coalesce(left(cid, 2), '') || coalesce(substr(cid, 4), '') AS cid,
       CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            ELSE trim(cntry, ' ') END AS cntry,
       {AS_OF_SQL} AS dhw_create_date
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = f"""
SELECT id, cat, subcat, maintenance, {AS_OF_SQL} AS dhw_create_date FROM erp_px_cat_g1v2
"""
