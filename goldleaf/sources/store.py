"""Versioned table storage with an append-only commit log.

A refresh never overwrites the files that readers use.  Each write goes to a new
version folder; only after the write job has committed is a row appended to the
table's commit log, and readers always resolve the newest committed version.  A
failed or interrupted write therefore leaves the previous contents in place and no
reader ever sees a half-written table.  Appends to the commit log are Spark write
jobs too, so the log is as durable as the data.

Every commit and every append goes to a folder of its own, in one file that appears at
once when it is complete.  So any number of jobs and applications can store tables
under one root at the same time.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldleaf.sources.tables import path_exists

_LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


class TableStore:
    """Tables under one root folder, each a sequence of committed versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._entries: list[dict] | None = None

    def _log_entries(self) -> list[dict]:
        """All commits, read from storage once and then joined by this store's own.

        The log holds one small row per committed write, so it stays far smaller than
        the tables it describes.  :meth:`refresh` shows what others have committed since.
        """
        if self._entries is None:
            self._entries = [r.asDict() for r in self.read_appended("_commits", _LOG_SCHEMA).collect()]
        return self._entries

    def refresh(self) -> None:
        """Read the commit log again when next needed."""
        self._entries = None

    def current(self, table: str) -> dict | None:
        """The last committed version of ``table`` as a dict, or None."""
        rows = [e for e in self._log_entries() if e["table_name"] == table]
        return max(rows, key=lambda e: (e["committed_at"], e["version"])) if rows else None

    def committed_in_run(self, table: str, run_id: str) -> dict | None:
        """The current version of ``table`` if ``run_id`` committed it; a version replaced since doesn't count."""
        entry = self.current(table)
        return entry if entry and entry["run_id"] == run_id else None

    def read(self, table: str) -> DataFrame:
        """Read the newest committed version of ``table``."""
        entry = self.current(table)
        if entry is None:
            raise FileNotFoundError(f"table {table!r} has no committed version under {self.root}")
        return self.spark.read.parquet(entry["path"])

    def parts(self, table: str, run_id: str) -> list[str]:
        """The paths of all versions of ``table`` that ``run_id`` committed, for tables that grow by parts."""
        return [e["path"] for e in self._log_entries() if e["table_name"] == table and e["run_id"] == run_id]

    def exists(self, table: str) -> bool:
        return self.current(table) is not None

    def write(self, table: str, df: DataFrame, run_id: str | None = None,
              partition_by: list[str] | None = None) -> dict:
        """Write ``df`` as a new version of ``table`` and commit it.

        Returns ``{"rows", "seconds", "version", "path"}``.  The row count is
        observed during the write, so the data is read only once.
        """
        start = time.monotonic()
        version, path, rows = self.write_uncommitted(table, df, partition_by)
        self.commit_group([(table, version, path, rows)], run_id)
        return {"rows": rows, "seconds": max(time.monotonic() - start, 0.0), "version": version, "path": path}

    def commit_group(self, entries: list[tuple[str, str, str, int]], run_id: str | None) -> None:
        """Commit several already-written versions in one log append (one snapshot)."""
        now = _dt.datetime.now()  # without a zone, as the log gives it back
        rows = [(t, v, p, run_id, n, now) for t, v, p, n in entries]
        entries_so_far = self._log_entries()
        self.append("_commits", self.spark.createDataFrame(rows, _LOG_SCHEMA))
        entries_so_far.extend(dict(zip(_LOG_SCHEMA.fieldNames(), r)) for r in rows)

    def write_uncommitted(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> tuple[str, str, int]:
        """Write a version without committing it; see :meth:`commit_group`."""
        version = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        path = f"{self.root}/{table}/v={version}"
        obs = Observation(f"rows_{uuid.uuid4().hex}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return version, path, int(obs.get["rows"])

    def append(self, table: str, df: DataFrame) -> None:
        """Append a few rows to an append-only table (commits, audit and history), all of them or none."""
        df.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/{table}/part={uuid.uuid4().hex}")

    def read_appended(self, table: str, schema: T.StructType | str) -> DataFrame:
        """Read an append-only table; empty when nothing was appended yet."""
        path = f"{self.root}/{table}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def full_refresh(store: TableStore, table: str, df: DataFrame, run_id: str | None = None) -> dict:
    """Replace a table's contents with ``df``: a new committed version; the old one stays until then."""
    return store.write(table, df, run_id=run_id)
