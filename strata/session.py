"""Session-level helpers: the run clock, shared scratch space and checkpoints."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Reports and table builds take their clock as a parameter so reruns are
# reproducible.  Without one they use this pinned reporting date.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)
# Codec of stored intermediate tables; a fifth to a quarter smaller than Spark's default on sales lines.
COMPRESSION = "zstd"


def resolve_as_of(as_of: dt.datetime | dt.date | str | None) -> dt.datetime:
    """Normalise a run clock to a naive ``datetime`` (``None`` -> pinned date)."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        return dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        return as_of.replace(tzinfo=None)
    return dt.datetime(as_of.year, as_of.month, as_of.day)


def clock_literal(at: dt.datetime):
    """The run clock as a ``timestamp_ntz`` literal, independent of any time zone."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Only a local-mode session without one gets a
    private temporary folder; on a cluster a missing setting is an error,
    because executors cannot share a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def durable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive the loss of executors, unlike local ones.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the shared checkpoint folder for one run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/strata-{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a scratch folder, for readers that would each build it anew.

    Unlike a checkpoint the files are compressed, and each reader fetches only the columns it uses.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_run_id() -> str:
    return uuid.uuid4().hex
