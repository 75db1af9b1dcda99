"""Fitting query results to declared table schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from strata.session import clock_literal
from strata.sources.schemas import LOAD_STAMP, STRING_WIDTH


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, cast to their types, in table order.

    Binding by name (not position) means a query may list columns in any
    order without swapping values between same-typed columns.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def within_width(df: DataFrame, width: int = STRING_WIDTH) -> DataFrame:
    """``df`` unchanged, but reading a string longer than ``width`` characters fails."""
    def checked(name: str):
        value = F.col(f"`{name}`")
        return F.when(F.length(value) > width, F.raise_error(F.lit(f"{name} holds more than {width} characters")).cast("string")).otherwise(value).alias(name)

    return df.select(*[checked(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`") for f in df.schema.fields])


def with_load_time(df: DataFrame, at: dt.datetime) -> DataFrame:
    """Stamp every row with the run's load time."""
    return df.withColumn(LOAD_STAMP, clock_literal(at))
