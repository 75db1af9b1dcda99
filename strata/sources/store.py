"""A warehouse of Parquet tables with safe full refreshes and a load log.

Each write goes to a new version folder ``<root>/<layer>/<table>/<run_id>``;
only after it succeeds is the version published.  A failed write therefore
leaves the previous contents readable, and a rerun replaces rather than
appends.  Files of a version never change, so a reader that captured one sees a
consistent state; :meth:`Warehouse.append` only adds files.

The versions in force are listed under ``<root>/_audit/versions``.  Publishing
several tables appends one file, so they change together, and a later session
without a shared catalog finds all tables again.

Every load appends one row to the ``load_log`` table: run, layer, table, rows
written, seconds, status and error details.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.session import new_run_id
from strata.sources.folders import read_parquet_or_empty
from strata.sources.schemas import BRONZE_DDL, GOLD_DDL, TABLE_ORDER, bronze_schema, silver_schema

LOG_SCHEMA = ("run_id STRING, layer STRING, table_name STRING, rows BIGINT, seconds DOUBLE, status STRING, "
              "error_class STRING, sql_state STRING, message STRING, logged_at TIMESTAMP_NTZ")
VERSIONS_SCHEMA = "layer STRING, table_name STRING, path STRING, published_ns BIGINT"
LAYERS = ("bronze", "silver", "gold")
_DECLARED = {(layer, table): columns for layer, ddl in (("bronze", BRONZE_DDL), ("gold", GOLD_DDL)) for table, columns in ddl.items()}


@dataclass
class LoadResult:
    layer: str
    table_name: str
    rows: int | None
    seconds: float
    status: str
    error_class: str | None = None
    sql_state: str | None = None
    message: str | None = None


def _error_details(exc: BaseException) -> tuple[str, str | None, str]:
    if isinstance(exc, PySparkException):
        cls = exc.getCondition() if hasattr(exc, "getCondition") else exc.getErrorClass()
        return (cls or type(exc).__name__), exc.getSqlState(), str(exc)
    return type(exc).__name__, None, str(exc)


class Warehouse:
    """Bronze, silver and gold tables under ``root``, registered as ``<prefix>_<layer>.<table>``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "dw"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.log_path = f"{self.root}/_audit/load_log"
        self.versions_path = f"{self.root}/_audit/versions"
        for layer in LAYERS:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION '{self.root}/{layer}'")
        for (layer, table), path in self.current_versions().items():
            if not self.exists(layer, table):
                self._point(layer, table, path)

    def database(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def qualified(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(layer, table))

    def location(self, layer: str, table: str) -> str | None:
        """The folder in force; NULL for a table never loaded and for a view."""
        return None if self.kind(layer, table) == "VIEW" else self.current_versions().get((layer, table))

    def current_versions(self) -> dict[tuple[str, str], str]:
        """The folder in force of each (layer, table)."""
        log = read_parquet_or_empty(self.spark, self.versions_path, VERSIONS_SCHEMA)
        latest = log.groupBy("layer", "table_name").agg(F.max_by("path", "published_ns").alias("path"))
        return {(r["layer"], r["table_name"]): r["path"] for r in latest.collect()}

    def read(self, layer: str, table: str) -> DataFrame:
        """The table's current version, pinned to its folder."""
        loc = self.location(layer, table)
        if loc is None:
            raise ValueError(f"{self.qualified(layer, table)} has not been loaded")
        return self._files(layer, table, loc)

    def _files(self, layer: str, table: str, path: str) -> DataFrame:
        """The rows of a version.  Bronze and gold files may have further columns, which only those who name them see."""
        reader, columns = self.spark.read, _DECLARED.get((layer, table))
        return (reader.schema(columns) if columns else reader).parquet(path)

    def kind(self, layer: str, table: str) -> str | None:
        """'VIEW', 'EXTERNAL' or 'MANAGED', or None when nothing has the name."""
        if not self.exists(layer, table):
            return None
        return self.spark.catalog.getTable(self.qualified(layer, table)).tableType

    def publish(self, versions: dict[tuple[str, str], str]) -> None:
        """Put the given folders in force, all at once."""
        now = time.time_ns()
        rows = [(layer, table, path, now) for (layer, table), path in versions.items()]
        self.spark.createDataFrame(rows, VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(self.versions_path)
        for (layer, table), path in versions.items():
            self._point(layer, table, path)

    def _point(self, layer: str, table: str, path: str) -> None:
        """Let the catalog's name for the table refer to ``path``."""
        name = self.qualified(layer, table)
        if self.kind(layer, table) == "VIEW":
            # Materialising replaces a published view of the same name.
            self.spark.sql(f"DROP VIEW {name}")
        if self.exists(layer, table):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {name}")
        else:
            columns = f"({_DECLARED[layer, table]})" if (layer, table) in _DECLARED else ""
            self.spark.sql(f"CREATE TABLE {name} {columns} USING parquet LOCATION '{path}'")

    def version_path(self, layer: str, table: str, run_id: str) -> str:
        return f"{self.root}/{layer}/{table}/{run_id}"

    def write(self, layer: str, table: str, df: DataFrame, run_id: str, partition_by: list[str] | None = None) -> int:
        """Write a new version and publish it; returns the rows written."""
        rows = self.write_version(layer, table, df, run_id, partition_by)
        self.publish({(layer, table): self.version_path(layer, table, run_id)})
        return rows

    def write_version(self, layer: str, table: str, df: DataFrame, run_id: str, partition_by: list[str] | None = None) -> int:
        """Write a new version without publishing it; returns the rows written."""
        path = self.version_path(layer, table, run_id)
        obs = Observation(f"rows_{layer}_{table}_{run_id}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return int(obs.get["rows"])

    def append(self, layer: str, table: str, df: DataFrame, run_id: str) -> None:
        """Add rows to the version in force without touching stored ones; starts the table if there is none."""
        current = self.location(layer, table)
        if current is None:
            self.write(layer, table, df, run_id)
        else:
            df.write.mode("append").parquet(current)
            self.spark.sql(f"REFRESH TABLE {self.qualified(layer, table)}")

    def create_layers(self, replace: bool = False, run_id: str = "empty") -> None:
        """Create the twelve bronze and silver tables empty, in their declared schemas.

        Existing tables are kept unless ``replace`` is set, in which case they
        are repointed to new empty versions (earlier version folders stay).
        """
        for layer, schema_of in (("bronze", bronze_schema), ("silver", silver_schema)):
            for table in TABLE_ORDER:
                if self.exists(layer, table) and not replace:
                    continue
                empty = self.spark.createDataFrame([], schema_of(table))
                self.write(layer, table, empty, f"{run_id}-{new_run_id()[:8]}")

    # -- load log --------------------------------------------------------------

    def log(self, run_id: str, results: list[LoadResult]) -> None:
        now = dt.datetime.now()
        rows = [(run_id, r.layer, r.table_name, r.rows, r.seconds, r.status, r.error_class, r.sql_state,
                 r.message, now) for r in results]
        self.spark.createDataFrame(rows, LOG_SCHEMA).write.mode("append").parquet(self.log_path)

    def load_log(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, self.log_path, LOG_SCHEMA)

    def timed_load(self, run_id: str, layer: str, table: str, action) -> LoadResult:
        """Run ``action() -> rows`` as one logged load; failures are logged, not raised."""
        start = time.monotonic()
        try:
            rows = action()
            result = LoadResult(layer, table, rows, time.monotonic() - start, "ok")
        except Exception as exc:  # every failure is recorded in the log before it is reported
            cls, state, msg = _error_details(exc)
            result = LoadResult(layer, table, None, time.monotonic() - start, "failed", cls, state, msg)
        self.log(run_id, [result])
        return result
