"""Dense surrogate keys (1..N in a total order) without a single-partition step.

A window ``row_number()`` without ``PARTITION BY`` moves every row to one task.
Instead the rows are range-partitioned on the ordering and sorted within each
partition; that layout is frozen with a reliable checkpoint (range bounds are
sampled, so recomputing could move boundaries).  Per-partition row counts -
one small row per partition - become running offsets, and each row's key is
its partition's offset plus its position inside the partition, the method
``RDD.zipWithIndex`` uses, expressed on DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import durable_checkpoint

# Position of a row within its partition occupies the low 33 bits of
# monotonically_increasing_id(); the partition index sits above them.
_POSITION_BITS = 33


def with_surrogate_key(df: DataFrame, name: str, order_by: Sequence[Column],
                       partitions: int | None = None) -> DataFrame:
    """Add ``name`` (bigint) numbering the rows 1..N in ``order_by`` order.

    ``order_by`` must be a total order (append tie-breaking columns) for the
    keys to be reproducible.  Work is spread over ``partitions`` range
    partitions (default: ``spark.sql.shuffle.partitions``).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = durable_checkpoint(df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by))
    pid, pos = "__strata_pid", "__strata_pos"
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias(pid),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _POSITION_BITS)).alias(pos),
    )
    # One count per partition reaches the driver (bounded by the partition
    # count, not the data); running offsets go back as a broadcast table.
    counts = sorted((r[0], r[1]) for r in tagged.groupBy(pid).agg(F.count(F.lit(1))).collect())
    running, offsets = 0, []
    for part, rows in counts:
        offsets.append((part, running))
        running += rows
    offset_df = spark.createDataFrame(offsets, f"{pid} int, __strata_offset long")
    keyed = tagged.join(F.broadcast(offset_df), pid)
    return keyed.withColumn(name, (F.col("__strata_offset") + F.col(pos) + 1).cast("long")) \
        .drop(pid, pos, "__strata_offset")
