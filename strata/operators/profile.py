"""Column profiling: nulls, exact distinct counts and value range per column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType


def _as_text(c: Column, data_type) -> Column:
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(data_type, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, nulls, distinct values, min and max as text.

    All columns are profiled in a single aggregation pass; minima and maxima
    are taken in the column's own type (strings by code point) and only then
    written as text.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count(c).alias(f"__n{i}"), F.count_distinct(c).alias(f"__d{i}"),
                 F.min(c).alias(f"__lo{i}"), F.max(c).alias(f"__hi{i}")]
    stats = df.agg(*aggs)
    rows = []
    for i, f in enumerate(df.schema.fields):
        rows.append(stats.select(
            F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
            F.col("__rows").alias("rows"), (F.col("__rows") - F.col(f"__n{i}")).alias("nulls"),
            F.col(f"__d{i}").alias("distinct_values"),
            _as_text(F.col(f"__lo{i}"), f.dataType).alias("min_value"),
            _as_text(F.col(f"__hi{i}"), f.dataType).alias("max_value")))
    return reduce(DataFrame.unionByName, rows)
