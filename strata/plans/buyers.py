"""Sales and distinct buyers per month, year and overall, kept current without rereading the history.

The warehouse stores one partial result per month: lines, revenue and a sketch of the
customers who bought.  Partial results add up, sketches too: a customer who buys in several
months counts once in their union.  A nightly run reads new files only, adds their
partial results to the stored ones and publishes them together with the list of files taken in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.feed import FEED_INGEST_SQL, check_lines, clean_feed_lines, counted_deliveries
from strata.plans.pipeline import new_warehouse
from strata.plans.silver import SILVER_SALES_SQL, Silver
from strata.session import durable_checkpoint, new_run_id
from strata.sources.store import Warehouse
from strata.sources.tables import read_table

PARTIALS, FILES = "monthly_buyers", "monthly_buyers_files"
# 2^14 registers estimate a count to about 0.8 % (standard error); a month's sketch takes 16 KiB at most.
SKETCH_BITS = 14


def monthly_partials(lines: DataFrame) -> DataFrame:
    """Cleaned sales lines summed up per order month; lines without a date are left out."""
    return (lines.where("sls_order_dt is not null").groupBy(F.trunc("sls_order_dt", "month").alias("month"))
            .agg(F.count("*").alias("lines"), F.coalesce(F.sum(F.col("sls_sales").cast("long")), F.lit(0).cast("long")).alias("revenue"),
                 F.hll_sketch_agg("sls_cust_id", SKETCH_BITS).alias("buyers")))


def merged_partials(*parts: DataFrame) -> DataFrame:
    """Partial results added up per month."""
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.groupBy("month").agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"), F.hll_union_agg("buyers").alias("buyers"))


def start_buyer_counts(wh: Warehouse, history: DataFrame) -> None:
    """Store the partial results of the sales history; no files are taken in yet."""
    _publish(wh, monthly_partials(history), wh.spark.createDataFrame([], "file_name STRING"))


def take_in_buyers(wh: Warehouse, feed: DataFrame) -> None:
    """Add the valid lines of files not taken in yet.  A run that breaks off changes nothing."""
    known = wh.read("gold", FILES)
    files = durable_checkpoint(counted_deliveries(feed.join(known, "file_name", "left_anti")))
    if files.isEmpty():
        return
    lines = clean_feed_lines(check_lines(feed.join(files, ["file_name", "delivered_at"], "left_semi")))
    _publish(wh, merged_partials(wh.read("gold", PARTIALS), monthly_partials(lines)), known.unionByName(files.select("file_name")))


def _publish(wh: Warehouse, partials: DataFrame, files: DataFrame) -> None:
    run_id = new_run_id()
    for table, rows in ((PARTIALS, partials), (FILES, files)):
        wh.write_version("gold", table, rows, run_id)
    wh.publish({("gold", table): wh.version_path("gold", table, run_id) for table in (PARTIALS, FILES)})


def buyer_counts(partials: DataFrame) -> DataFrame:
    """Lines, revenue and estimated distinct customers per month, per year and overall."""
    periods = F.array(F.struct(F.lit("month").alias("period_type"), F.col("month").alias("period_start")),
                      F.struct(F.lit("year").alias("period_type"), F.trunc("month", "year").alias("period_start")),
                      F.struct(F.lit("all").alias("period_type"), F.lit(None).cast("date").alias("period_start")))
    return (partials.select("*", F.inline(periods)).groupBy("period_type", "period_start")
            .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"),
                 F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers")))


def buyer_count_rollup(spark: SparkSession, source_dir: str, as_of=None, first_night: dt.date = dt.date(2015, 4, 1)) -> DataFrame:
    """Buyer counts over the sales history and all sales files, taken in on two nights.

    The first night sees the files delivered before ``first_night``, the second sees all.
    """
    wh = new_warehouse(spark, "buyers")
    start_buyer_counts(wh, Silver.from_folder(spark, source_dir, as_of).sales)
    feed = read_table(spark, source_dir, "sales_feed_lines")
    take_in_buyers(wh, feed.where(F.col("delivered_at") < F.lit(first_night)))
    take_in_buyers(wh, feed)
    return buyer_counts(wh.read("gold", PARTIALS))


# DuckDB statement with exact customer counts, over the raw tables.
BUYER_COUNTS_SQL = f"""WITH s AS (SELECT sls_order_dt AS d, sls_sales AS v, sls_cust_id AS c FROM ({SILVER_SALES_SQL})
           UNION ALL SELECT sls_order_dt, sls_sales, sls_cust_id FROM ({FEED_INGEST_SQL})),
p AS (SELECT 'month' AS period_type, date_trunc('month', d)::DATE AS period_start, v, c FROM s WHERE d IS NOT NULL
      UNION ALL SELECT 'year', date_trunc('year', d)::DATE, v, c FROM s WHERE d IS NOT NULL
      UNION ALL SELECT 'all', NULL, v, c FROM s WHERE d IS NOT NULL)
SELECT period_type, period_start, count(*) AS lines, CAST(coalesce(sum(v), 0) AS BIGINT) AS revenue, count(DISTINCT c) AS customers
FROM p GROUP BY 1, 2"""
