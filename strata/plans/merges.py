"""Incremental maintenance of silver tables on plain Parquet.

Both tables only ever grow: a merge adds a file part with the rows that are new
or that win their key, and no stored row is rewritten.  Reading decides which
customer row is current and when a product version ended.

Rows keep hidden ordering columns taken from their raw source values, so a
merge ranks rows exactly as the full silver build would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import match_key
from strata.operators.history import drop_null_keys, keep_latest, next_start_end, tiebreak_order
from strata.plans.silver import clean_customers, product_columns
from strata.session import clock_literal, resolve_as_of
from strata.sources.conform import conform
from strata.sources.folders import read_parquet_or_empty
from strata.sources.schemas import bronze_schema, silver_schema

# --- customers ----------------------------------------------------------------

CUSTOMER_COLUMNS = silver_schema("crm_cust_info").fieldNames()
_CUSTOMER_ORDER_FIELDS = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
CUSTOMER_TABLE_SCHEMA = (
    "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, cst_marital_status STRING, "
    "cst_gndr STRING, cst_create_date DATE, dhw_create_date TIMESTAMP_NTZ, "
    "source_order STRUCT<cst_key: STRING, cst_firstname: STRING, cst_lastname: STRING, "
    "cst_marital_status: STRING, cst_gndr: STRING>")


def _best_customer() -> list[Column]:
    """Ordering that puts the row first which the silver rule prefers."""
    return [F.col("cst_create_date").desc_nulls_last(),
            *[F.col(f"source_order.{c}").asc_nulls_first() for c in _CUSTOMER_ORDER_FIELDS]]


class CustomerTable:
    """Silver customers kept current by merging batches of CRM records.

    Per ``cst_id`` the row the silver rule prefers wins: newest creation date
    (NULL oldest), then the smallest raw values.  A row keeps its load stamp
    until a different record wins its id.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _stored(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, self.path, CUSTOMER_TABLE_SCHEMA)

    def _current(self) -> DataFrame:
        return keep_latest(self._stored(), ["cst_id"], _best_customer())

    def read(self) -> DataFrame:
        return self._current().select(*CUSTOMER_COLUMNS)

    def merge(self, batch: DataFrame, as_of: dt.datetime | None = None) -> None:
        """Add the batch's rows that win their id; merging a batch again adds nothing."""
        at = resolve_as_of(as_of)
        raw = drop_null_keys(conform(batch, bronze_schema("crm_cust_info")), ["cst_id"])
        order = [F.col("cst_create_date").desc_nulls_last()] + tiebreak_order(raw, ["cst_id", "cst_create_date"])
        latest = keep_latest(raw, ["cst_id"], order)
        source_order = F.struct(*[F.col(c) for c in _CUSTOMER_ORDER_FIELDS]).alias("source_order")
        incoming = clean_customers(latest, at).join(latest.select("cst_id", source_order), "cst_id")
        rivals = self._stored().join(latest.select("cst_id"), "cst_id", "left_semi")
        both = (rivals.withColumn("is_new", F.lit(False))
                .unionByName(incoming.select(*rivals.columns).withColumn("is_new", F.lit(True))))
        # The stored row wins a full tie, so an unchanged id keeps its stamp.
        winners = keep_latest(both, ["cst_id"], [*_best_customer(), F.col("is_new").asc()])
        winners.where("is_new").drop("is_new").write.mode("append").parquet(self.path)

    def compacted(self, path: str) -> CustomerTable:
        """A copy in the new folder ``path`` that holds current rows only, for when many have been replaced."""
        self._current().write.mode("errorifexists").parquet(path)
        return CustomerTable(self.spark, path)


# --- product versions ------------------------------------------------------------

PRODUCT_COLUMNS = ["prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"]
PRODUCT_TABLE_SCHEMA = (
    "prd_id BIGINT, cat_id STRING, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
    "prd_start_dt DATE, dhw_create_date TIMESTAMP_NTZ, source_key STRING, "
    "source_order STRUCT<prd_start_dt: TIMESTAMP_NTZ, prd_id: BIGINT, prd_key: STRING, prd_nm: STRING, "
    "prd_cost: INT, prd_line: STRING, prd_end_dt: TIMESTAMP_NTZ>")
_PRODUCT_ORDER_FIELDS = ["prd_start_dt", "prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]


class ProductHistory:
    """Product version history with validity intervals, maintained by merges.

    A merge inserts the batch's versions.  A version's end follows from the next
    start of its original key, so a newer version closes the one it replaces.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        end = next_start_end([F.col("source_key")], [F.col(f"source_order.{c}").asc_nulls_first() for c in _PRODUCT_ORDER_FIELDS],
                             F.col("source_order.prd_start_dt"))
        return (read_parquet_or_empty(self.spark, self.path, PRODUCT_TABLE_SCHEMA)
                .withColumn("prd_end_dt", end).select(*PRODUCT_COLUMNS))

    def merge(self, batch: DataFrame, as_of: dt.datetime | None = None) -> None:
        raw = conform(batch, bronze_schema("crm_prd_info"))
        source_order = F.struct(*[F.col(c) for c in _PRODUCT_ORDER_FIELDS]).alias("source_order")
        raw.select(
            *[c.alias(n) for n, c in product_columns().items()],
            clock_literal(resolve_as_of(as_of)).alias("dhw_create_date"),
            match_key("prd_key").alias("source_key"),
            source_order,
        ).write.mode("append").parquet(self.path)
