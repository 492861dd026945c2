"""Tables whose every new state is written to a new folder.

A Parquet folder cannot safely be overwritten while a job is reading it, and a
writer that dies half-way must not leave readers with a broken table.  A
``VersionedTable`` therefore writes each state to a new folder
``<root>/v=<n>-<id>`` and only then appends one row to ``<root>/_log`` naming
it; readers follow the newest log row.  Replacing the table never deletes the
previous state, so a rerun cannot remove what another run wrote, and a state
left half-written by a failed writer is simply never named in the log.  The log also records what each run covered (its time range, or the
stream batch it applied), so the next run knows where to start and a replayed
stream batch can be recognised.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.sources.tables import read_if_written

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("run_start", T.TimestampType()),
        T.StructField("run_end", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class Version:
    version: int
    path: str
    run_start: datetime | None
    run_end: datetime | None
    batch_id: int | None


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    def current(self) -> Version | None:
        """The newest committed version, or ``None`` for a table never written."""
        log = read_if_written(self.spark, self.log_path, LOG_SCHEMA)
        rows = log.orderBy(F.desc("version")).limit(1).collect() if log is not None else []
        if not rows:
            return None
        r = rows[0]
        return Version(r.version, r.path, r.run_start, r.run_end, r.batch_id)

    def read(self, version: Version | None = None) -> DataFrame | None:
        """A committed state (the current one by default), or ``None`` when nothing was committed yet."""
        v = version if version is not None else self.current()
        if v is None:
            return None
        return self.spark.read.schema(self.schema).parquet(v.path).select(*self.schema.fieldNames())

    def commit(
        self,
        df: DataFrame,
        run_start: datetime | None = None,
        run_end: datetime | None = None,
        batch_id: int | None = None,
        previous: Version | None | bool = True,
        partition_by: tuple[str, ...] = (),
    ) -> Version:
        """Write ``df`` as the next version, then record it in the log.

        ``previous`` is the version the caller read (``None`` for an empty
        table); by default the log is consulted.  A single writer is assumed.
        """
        prev = self.current() if previous is True else previous
        n = 0 if prev is None else prev.version + 1
        path = f"{self.root}/v={n}-{uuid.uuid4().hex[:12]}"
        writer = df.select(*self.schema.fieldNames()).write
        if partition_by:
            writer = df.select(*self.schema.fieldNames()).hint("rebalance", *partition_by).write.partitionBy(*partition_by)
        writer.parquet(path)
        entry = (n, path, run_start, run_end, batch_id, datetime.now(timezone.utc))
        self.spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        return Version(n, path, run_start, run_end, batch_id)
