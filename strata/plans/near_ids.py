"""ERP ids that match no customer because of a typing error, and the customers they mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import match_key
from strata.operators.near_keys import one_edit_apart
from strata.plans.silver import SILVER_CUSTOMERS_SQL, SILVER_DEMOGRAPHICS_SQL, SILVER_LOCATIONS_SQL, Silver


def near_id_matches(customers: DataFrame, erp: dict[str, DataFrame]) -> DataFrame:
    """Ids of the ERP tables that no customer has, but that are one edit away from a customer's number.

    ``erp`` names silver tables with a ``cid``.  Returns per source and id: ``erp_rows``,
    ``candidates`` (how many numbers are near), ``customer_number`` if there is just one, and
    ``fills_gap`` (whether the source has no row for that number yet).
    """
    numbers = customers.select(match_key("cst_key").alias("b")).where("b is not null").distinct()
    ids = None
    for source, rows in erp.items():
        counted = rows.groupBy(match_key("cid").alias("cid")).agg(F.count("*").alias("erp_rows")).where("cid is not null")
        counted = counted.select(F.lit(source).alias("source"), "cid", "erp_rows")
        ids = counted if ids is None else ids.unionByName(counted)
    # All these tables grow with the customers, so none of them is broadcast.
    lost = ids.join(numbers.hint("merge"), F.col("cid") == F.col("b"), "left_anti")
    near = (one_edit_apart(lost.select(F.col("cid").alias("a")).distinct(), numbers).groupBy("a")
            .agg(F.count("*").alias("candidates"), F.min("b").alias("nearest")))
    number = F.when(F.col("candidates") == 1, F.col("nearest"))
    matched = lost.join(near.hint("merge"), F.col("cid") == F.col("a")).select("source", "cid", "erp_rows", "candidates", number.alias("customer_number"))
    known = ids.select("source", F.col("cid").alias("customer_number"), F.lit(False).alias("gap"))
    return (matched.join(known.hint("merge"), ["source", "customer_number"], "left")
            .select("source", "cid", "erp_rows", "candidates", "customer_number",
                    F.when(F.col("customer_number").isNotNull(), F.coalesce("gap", F.lit(True))).alias("fills_gap")))


def with_repaired_ids(rows: DataFrame, matches: DataFrame, source: str) -> DataFrame:
    """The silver rows of an ERP table, with misspelt ids replaced where that gives a customer its only row.

    A number that several misspelt ids stand for is left alone, since they may disagree.
    """
    certain = (matches.where((F.col("source") == source) & F.col("fills_gap")).groupBy("customer_number")
               .agg(F.count("*").alias("n"), F.min("cid").alias("_cid")).where("n = 1").select("_cid", "customer_number"))
    return (rows.join(certain, match_key("cid") == F.col("_cid"), "left").withColumn("cid", F.coalesce("customer_number", "cid"))
            .select(*rows.columns))


def erp_id_near_matches(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Misspelt ids in the ERP's demographics and locations."""
    silver = Silver.from_folder(spark, source_dir, as_of)
    return near_id_matches(silver.customers, {"demographics": silver.demographics, "location": silver.locations})


# DuckDB statement of the same result, over the raw tables.
ERP_ID_NEAR_MATCHES_SQL = f"""WITH n AS (SELECT DISTINCT upper(rtrim(cst_key)) AS num FROM ({SILVER_CUSTOMERS_SQL}) WHERE cst_key IS NOT NULL),
i AS (SELECT source, upper(rtrim(cid)) AS cid, count(*) AS erp_rows
      FROM (SELECT 'demographics' AS source, cid FROM ({SILVER_DEMOGRAPHICS_SQL}) UNION ALL SELECT 'location', cid FROM ({SILVER_LOCATIONS_SQL}))
      WHERE cid IS NOT NULL GROUP BY 1, 2),
m AS (SELECT source, cid, erp_rows, count(*) AS candidates, CASE WHEN count(*) = 1 THEN min(num) END AS customer_number
      FROM (SELECT * FROM i WHERE cid NOT IN (SELECT num FROM n)) JOIN n
        ON abs(length(cid) - length(num)) <= 1 AND damerau_levenshtein(cid, num) = 1 GROUP BY 1, 2, 3)
SELECT m.*, CASE WHEN customer_number IS NOT NULL THEN NOT EXISTS (FROM i WHERE i.source = m.source AND i.cid = m.customer_number) END AS fills_gap
FROM m"""
