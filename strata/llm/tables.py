"""Reading tables and keeping intermediate results where every executor finds them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import scratch_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs a reread and not a
    recomputation, and gives the planner the true size of what follows.  The
    files stay for as long as the cluster keeps its checkpoint folder.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str) -> Column:
    """The text as it is; NULL counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
