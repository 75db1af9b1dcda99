"""The daily sales files as a Structured Streaming job.

Feed lines arrive as Parquet files in a landing folder and are read with
``readStream`` in arrival order.  Each micro-batch is handled by
``foreachBatch``:

1. Per file name, the earliest delivery in the batch is a candidate.  A file
   registered by an earlier batch keeps its registered delivery: lines with
   that delivery time continue it, other deliveries are redeliveries.
2. The candidate deliveries' lines are validated and cleaned by the same
   rules as the batch path (:func:`strata.plans.feed.check_lines`).
3. Valid lines go to the silver feed table, invalid lines to the quarantine
   table, and - optionally - per-order partial totals feed the running daily
   totals table.
4. The batch's deliveries are registered last.

Every output of batch ``n`` is written to its own ``batch_id=n`` folder with
overwrite, and redeliveries are judged only against batches before ``n``.  A
batch replayed after a failure therefore rewrites exactly what it wrote
before: the sink is idempotent and, with the checkpoint, exactly-once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.feed import CLEAN_FEED_COLUMNS, QUARANTINE_COLUMNS, check_lines
from strata.sources.folders import read_parquet_or_empty

FEED_SCHEMA = "file_name STRING, line_no INT, line STRING, delivered_at TIMESTAMP_NTZ"
CLEAN_SCHEMA = ("file_name STRING, line_no INT, sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, "
                "sls_order_dt DATE, sls_ship_dt DATE, sls_due_dt DATE, sls_sales INT, sls_quantity INT, "
                "sls_price INT, batch_id BIGINT")
QUARANTINE_SCHEMA = "file_name STRING, line_no INT, line STRING, reason STRING, batch_id BIGINT"
REGISTRY_SCHEMA = "file_name STRING, delivered_at TIMESTAMP_NTZ, batch_id BIGINT"
PARTIALS_SCHEMA = "sls_ord_num STRING, lines BIGINT, revenue BIGINT, batch_id BIGINT, order_date DATE"
TOTALS_SCHEMA = "lines BIGINT, orders BIGINT, revenue BIGINT, order_date DATE"


def feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed lines arriving as Parquet files under ``landing`` (a folder or glob)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


class FeedIngest:
    """Stream ingest of the sales feed into silver, quarantine and daily totals.

    All tables and the checkpoint live under ``root``, which must be a folder
    shared by the cluster.
    """

    def __init__(self, root: str, daily_totals: bool = False):
        root = root.rstrip("/")
        self.output = f"{root}/silver_feed"
        self.quarantine = f"{root}/quarantine"
        self.registry = f"{root}/deliveries"
        self.partials = f"{root}/daily_partials"
        self.totals = f"{root}/daily_totals"
        self.checkpoint = f"{root}/_checkpoint"
        self.daily_totals = daily_totals

    # -- one micro-batch -----------------------------------------------------

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = batch.groupBy("file_name").agg(F.min("delivered_at").alias("batch_first"))
        registered = (read_parquet_or_empty(spark, self.registry, REGISTRY_SCHEMA)
                      .where(F.col("batch_id") < batch_id)
                      .select("file_name", F.col("delivered_at").alias("registered_at")))
        # A file registered by an earlier batch keeps its first delivery: lines
        # with that delivery time continue it, any other delivery is a redelivery.
        decided = (firsts.join(registered, "file_name", "left")
                   .select("file_name", F.coalesce("registered_at", "batch_first").alias("delivered_at"),
                           F.col("registered_at").isNull().alias("is_new"))
                   .persist(StorageLevel.MEMORY_AND_DISK))
        new = decided.where(F.col("is_new")).select("file_name", "delivered_at")
        lines = batch.join(decided.select("file_name", "delivered_at"), ["file_name", "delivered_at"], "left_semi")
        # A redelivery brings no line of the registered delivery and needs no look at earlier output.
        continuing = lines.join(decided.where(~F.col("is_new")).select("file_name"), "file_name", "left_semi").select("file_name").distinct()
        if continuing.take(1):
            # Lines of a continued delivery already written by an earlier batch
            # (clean or quarantined) are not written again.
            earlier = (read_parquet_or_empty(spark, self.output, CLEAN_SCHEMA).select("file_name", "line_no", "batch_id")
                       .unionByName(read_parquet_or_empty(spark, self.quarantine, QUARANTINE_SCHEMA)
                                    .select("file_name", "line_no", "batch_id"))
                       .where(F.col("batch_id") < batch_id)
                       .join(continuing, "file_name", "left_semi").select("file_name", "line_no"))
            lines = lines.join(earlier, ["file_name", "line_no"], "left_anti")
        checked = check_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            clean = checked.where(F.col("reason").isNull()).select(*CLEAN_FEED_COLUMNS)
            clean.write.mode("overwrite").parquet(f"{self.output}/batch_id={batch_id}")
            (checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
             .write.mode("overwrite").parquet(f"{self.quarantine}/batch_id={batch_id}"))
            if self.daily_totals:
                self._update_totals(spark, clean, batch_id)
            new.write.mode("overwrite").parquet(f"{self.registry}/batch_id={batch_id}")
        finally:
            checked.unpersist()
            decided.unpersist()

    def _update_totals(self, spark: SparkSession, clean: DataFrame, batch_id: int) -> None:
        partial = (clean.groupBy(F.col("sls_order_dt").alias("order_date"), "sls_ord_num")
                   .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("sls_sales").cast("long")).alias("revenue")))
        # One value per calendar day present in the batch.
        touched = [r[0] for r in partial.select("order_date").distinct().collect()]
        if not touched:
            return
        # Partials are partitioned by batch, then order date, so the history of
        # the dates a batch touches is read by partition pruning alone.
        partial.write.mode("overwrite").partitionBy("order_date").parquet(f"{self.partials}/batch_id={batch_id}")
        dates = [d for d in touched if d is not None]
        in_touched = F.col("order_date").isin(dates) if dates else F.lit(False)
        if len(dates) < len(touched):
            in_touched = in_touched | F.col("order_date").isNull()
        history = (read_parquet_or_empty(spark, self.partials, PARTIALS_SCHEMA)
                   .where(in_touched & (F.col("batch_id") <= batch_id)))
        totals = (history.groupBy("order_date")
                  .agg(F.sum("lines").cast("long").alias("lines"),
                       F.count_distinct("sls_ord_num").alias("orders"),
                       F.sum("revenue").cast("long").alias("revenue")))
        (totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("order_date").parquet(self.totals))

    # -- running the stream ----------------------------------------------------

    def start(self, source: DataFrame, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        writer = (source.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def run_available(self, source: DataFrame) -> None:
        """Process everything that has arrived, then stop (restartable)."""
        query = self.start(source, available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    # -- reading the results -----------------------------------------------------

    def ingested(self, spark: SparkSession) -> DataFrame:
        return read_parquet_or_empty(spark, self.output, CLEAN_SCHEMA).select(*CLEAN_FEED_COLUMNS)

    def quarantined(self, spark: SparkSession) -> DataFrame:
        return read_parquet_or_empty(spark, self.quarantine, QUARANTINE_SCHEMA).select(*QUARANTINE_COLUMNS)

    def daily(self, spark: SparkSession) -> DataFrame:
        return (read_parquet_or_empty(spark, self.totals, TOTALS_SCHEMA)
                .select("order_date", "lines", "orders", "revenue"))
