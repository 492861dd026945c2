"""Live room occupancy from the stream of entries and exits.

A visit lasts from its first entry to its last exit, and every event may change
either.  The stream keeps both per visit and day and writes them whenever they
change; a day's visits are forgotten once the day is over, so people who never
badge out aren't remembered for ever.  Since the first entry of several days is
the least of them, and the last exit the greatest, parts of a visit can be merged
at any time and in any order: visits may span midnight, a micro-batch that is
replayed changes nothing, and ``compact_visits`` can merge what has been written.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campusflow.functions.timestamps import utc_date
from campusflow.plans.visits import occupancy, visit_moves, visit_times
from campusflow.sources import schemas
from campusflow.sources.tables import read_if_written
from campusflow.sources.versioned import VersionedTable
from campusflow.streaming.events import LATENESS, trigger

_PART_KEY = ["visit_id", "room_id", "day"]
_PARTS = schemas.schema_of("visit_id BIGINT, room_id STRING, entered_at TIMESTAMP, left_at TIMESTAMP, day DATE")
_PARTS_IN_BATCH = schemas.schema_of(
    "visit_id BIGINT, room_id STRING, entered_at TIMESTAMP, left_at TIMESTAMP, batch_id BIGINT, day DATE"
)


def visit_parts(events: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """First entry and last exit per visit, room and day, for a stream of events or a table."""
    day = F.window("event_ts", "1 day")
    parts = visit_times(events.withWatermark("event_ts", lateness), "visit_id", "room_id", day.alias("_day"))
    return parts.withColumn("day", utc_date("_day.start")).select(*_PARTS.fieldNames())


def write_visit_parts(root: str):
    """A ``foreachBatch`` writer: each batch's changed visits go to their own folder, replay overwrites."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("day").parquet(f"{root}/batch_id={batch_id}")

    return write


def start_occupancy(events: DataFrame, root: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the visits under ``root`` current from the stream of visit events."""
    writer = visit_parts(events).writeStream.outputMode("update").foreachBatch(write_visit_parts(root))
    return trigger(writer.option("checkpointLocation", checkpoint), available_now).start()


def _compacted(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root.rstrip('/')}/_compacted", _PARTS)


def _merged(parts: DataFrame, *keys: str) -> DataFrame:
    return parts.groupBy(*keys).agg(F.min("entered_at").alias("entered_at"), F.max("left_at").alias("left_at"))


def _read_parts(spark: SparkSession, root: str) -> DataFrame:
    """Parts of visits from the compacted table and all batches after it; some may come more than once."""
    parts = read_if_written(spark, root, _PARTS_IN_BATCH)
    if parts is None:  # the stream has not committed a batch yet
        return spark.createDataFrame([], _PARTS)
    table = _compacted(spark, root)
    compacted = table.current()
    if compacted is None:
        return parts.select(*_PARTS.fieldNames())
    return parts.where(F.col("batch_id") > compacted.batch_id).select(*_PARTS.fieldNames()).unionByName(table.read(compacted))


def compact_visits(spark: SparkSession, root: str, through_batch: int) -> None:
    """Merge what all batches up to ``through_batch`` wrote, which the stream has committed."""
    table = _compacted(spark, root)
    previous = table.current()
    if previous is None or previous.batch_id < through_batch:
        merged = _merged(_read_parts(spark, root), *_PART_KEY)
        table.commit(merged, batch_id=through_batch, previous=previous, partition_by=("day",))


def read_occupancy(spark: SparkSession, root: str, since: date | None = None) -> DataFrame:
    """People present per room and five minutes, one current row each.

    With ``since``, only windows from that day on, for which only visits with
    events on that day, the day before it, or later are read.
    """
    parts = _read_parts(spark, root)
    if since is not None:
        parts = parts.where(F.col("day") >= since - timedelta(days=1))
    visits = _merged(parts, "visit_id", "room_id").where("left_at > entered_at")
    current = occupancy(visit_moves(visits))
    return current if since is None else current.where(F.col("event_time") >= F.lit(since).cast("timestamp"))
