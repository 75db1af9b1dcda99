"""Running aggregates over a global order without a single-partition window.

A window ordered over the whole table (no ``PARTITION BY``) runs in one task.
Here rows are range-partitioned on the ordering (equal values land in the
same partition) and that layout is frozen with a reliable checkpoint.  Each
partition's maximum - one value per partition - gives the maximum of all
earlier partitions; inside a partition an ordinary window finishes the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import durable_checkpoint


def max_of_smaller(df: DataFrame, order_col: str, value_col: str, out: str,
                   partitions: int | None = None) -> DataFrame:
    """Add ``out``: the maximum ``value_col`` over rows with a strictly smaller ``order_col``.

    ``order_col`` may have any type that sorts; rows with a NULL ``order_col`` get NULL.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pid = "__strata_pid"
    ordered = durable_checkpoint(df.repartitionByRange(n, F.col(order_col).asc_nulls_first()))
    # The rank of the order value stands in for it, so a frame can end just below it.
    rank = "__rank"
    tagged = (ordered.withColumn(pid, F.spark_partition_id())
              .withColumn(rank, F.dense_rank().over(Window.partitionBy(pid).orderBy(order_col))))
    # Rows without an order value take part in no comparison.
    counted = F.when(F.col(order_col).isNotNull(), F.col(value_col))
    # One maximum per partition reaches the driver (bounded by the partition
    # count); the maximum of all earlier partitions goes back as a small table.
    maxima = sorted((r[0], r[1]) for r in tagged.groupBy(pid).agg(F.max(counted)).collect())
    best, before = None, []
    for part, value in maxima:
        before.append((part, best))
        if value is not None and (best is None or value > best):
            best = value
    value_type = df.schema[value_col].dataType.simpleString()
    earlier = spark.createDataFrame(before, f"{pid} int, __before {value_type}")
    within = F.max(counted).over(Window.partitionBy(pid).orderBy(rank)
                                   .rangeBetween(Window.unboundedPreceding, -1))
    # One row per partition: a proven small side, safe to broadcast.
    return (tagged.withColumn("__within", within).join(F.broadcast(earlier), pid, "left")
            .withColumn(out, F.when(F.col(order_col).isNotNull(), F.greatest("__within", "__before")))
            .drop(pid, rank, "__within", "__before"))
