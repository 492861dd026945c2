"""Streaming jobs over the campus event topic.

``start_event_ingest`` lands decoded events as a table partitioned by event
date and routes invalid or corrupt messages to a quarantine table.  Each
micro-batch is decoded once and written to both tables in ``foreachBatch``;
its folders are keyed by batch id and rewritten if the batch is replayed, so
together with the checkpoint each message lands exactly once across stops and
restarts.

``start_rollup`` keeps the five-minute (window, room, event type) counts up to
date.  Open windows must be visible, so the aggregation runs in update mode
with a watermark bounding lateness; every micro-batch writes the counts it
changed to its own ``batch_id=`` folder, replacing that folder if the batch is
replayed after a failure, and ``read_rollup`` keeps the newest count per key.
Counts are running totals, so readers never add batches together.  With
``dedup=True`` producer retries are dropped by event id within the lateness
bound first.

The number of shuffle partitions of a stateful query is fixed by its first
checkpoint; set ``spark.sql.shuffle.partitions`` for the cluster before the
first start.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from campusflow.functions.timestamps import utc_date
from campusflow.operators.dedup import keep_greatest
from campusflow.plans.campus import window_counts
from campusflow.sources import schemas
from campusflow.sources.messages import decode_events
from campusflow.sources.tables import append_table, read_if_written
from campusflow.sources.versioned import VersionedTable

LATENESS = "10 minutes"
ROLLUP_KEY = ["event_time", "room_id", "event_type"]
EVENT_COLUMNS = schemas.CAMPUS_EVENTS.fieldNames()


def read_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The event topic as a stream of broker rows from Parquet files under ``path`` (declared schema)."""
    reader = spark.readStream.schema(schemas.EVENT_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def trigger(writer, available_now: bool):
    """Run ``writer`` until the messages present are used up, or twice a minute for good."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


_EVENTS_WITH_BATCH = T.StructType([*schemas.CAMPUS_EVENTS.fields, T.StructField("batch_id", T.LongType())])


def write_ingest_batch(
    table_path: str, quarantine_path: str, and_then: Callable[[DataFrame, int], None] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer landing one micro-batch into both tables.

    The batch is decoded once and kept while both outputs are written: valid
    events under ``batch_id=<n>/event_date=<day>``, invalid and corrupt
    messages (with partition and offset) under ``batch_id=<n>``.  A batch
    replayed after a failure rewrites exactly its own folders, so every
    message lands once.  ``and_then`` gets the batch's valid events too.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_events(batch).persist()
        try:
            events = decoded.where("valid").withColumn("event_date", utc_date("event_ts")).select(*EVENT_COLUMNS)
            events.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(f"{table_path}/batch_id={batch_id}")
            bad = decoded.where(~F.col("valid"))
            bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
            if and_then is not None:
                and_then(decoded.where("valid"), batch_id)
        finally:
            decoded.unpersist()

    return write


def start_event_ingest(
    messages: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = False,
    and_then: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start the ingest job: one read and one decode of the topic per micro-batch, two outputs or more."""
    write = write_ingest_batch(table_path, quarantine_path, and_then)
    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now).start()


def read_events(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed event table; readers filter on ``event_date`` to prune days."""
    parts = [part.select(*EVENT_COLUMNS) for part in _event_parts(spark, table_path)]
    return reduce(DataFrame.unionByName, parts)


# Files of a day are merged up to about this size.
EVENT_FILE_BYTES = 128 << 20

_MERGED_EVENTS = T.StructType([*schemas.CAMPUS_EVENTS.fields, T.StructField("run", T.StringType())])
_LISTED = schemas.schema_of("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY")
_MERGED_DAYS = schemas.schema_of("event_date DATE, run STRING, through_batch BIGINT")


def _merged_days(spark: SparkSession, table_path: str) -> tuple[dict[date, str], int]:
    """The merge run that holds each day, and the last batch merged so far (-1: none)."""
    log = read_if_written(spark, f"{table_path}/_merged/log", _MERGED_DAYS)
    if log is None:
        return {}, -1
    newest = log.groupBy("event_date").agg(F.max_by("run", "through_batch").alias("run"), F.max("through_batch").alias("through"))
    rows = newest.collect()  # one small row per day
    return {row.event_date: row.run for row in rows}, max((row.through for row in rows), default=-1)


def _event_parts(spark: SparkSession, table_path: str, through_batch: int | None = None, listed: bool = False) -> list[DataFrame]:
    """What makes up the table: batches not merged yet, and the newest merged files of every day.

    Both filters use partition columns only, so replaced files are never opened.
    With ``listed``, there is a row for each file, with its ``length``, instead of
    the events, and no file is opened at all.
    """

    def read(path: str, schema: T.StructType) -> DataFrame:
        if not listed:
            return spark.read.schema(schema).parquet(path)
        partitions = [field for field in schema if field.name in ("event_date", "batch_id", "run")]
        return spark.read.format("binaryFile").schema(T.StructType([*_LISTED.fields, *partitions])).load(path)

    days, merged = _merged_days(spark, table_path)
    batches = read(table_path, _EVENTS_WITH_BATCH).where(F.col("batch_id") > merged)
    if through_batch is not None:
        batches = batches.where(F.col("batch_id") <= through_batch)
    if not days:
        return [batches]
    run_of_day = F.create_map(*[F.lit(x) for day in days.items() for x in day])
    files = read(f"{table_path}/_merged/days", _MERGED_EVENTS)
    return [batches, files.where(F.col("run") == run_of_day[F.col("event_date")])]


def event_files(spark: SparkSession, table_path: str, through_batch: int | None = None) -> DataFrame:
    """Per day, the number of ``events``, of data ``files`` that a reader uses, and their ``bytes``.

    Files and bytes come from listing the folders.  Events are only read if ``events`` is asked for.
    """
    parts = [part.select("event_date", "length") for part in _event_parts(spark, table_path, through_batch, listed=True)]
    files = reduce(DataFrame.unionByName, parts).groupBy("event_date").agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    days = [part.select("event_date") for part in _event_parts(spark, table_path, through_batch)]
    events = reduce(DataFrame.unionByName, days).groupBy("event_date").agg(F.count("*").alias("events"))
    # There is one row per day on either side, so Spark leaves the join out when no column of the events is used.
    return files.join(events, "event_date", "left").select("event_date", "events", "files", "bytes")


def compact_events(spark: SparkSession, table_path: str, through_batch: int) -> None:
    """Merge the files of every day that the batches up to ``through_batch`` added to.

    Run it for batches the stream has committed; the stream may go on meanwhile.
    The merged days are written first and then named in a log by one small file,
    so readers see either the old files or the new ones, and a run that was cut
    short leaves nothing behind that is read.  Nothing is deleted.
    """
    _, merged = _merged_days(spark, table_path)
    if merged >= through_batch:
        return
    batches = _event_parts(spark, table_path, through_batch, listed=True)[0]
    grown = [row.event_date for row in batches.select("event_date").distinct().collect()]
    if not grown:
        return
    wanted = F.least("files", F.ceil(F.col("bytes") / EVENT_FILE_BYTES)).alias("wanted")
    sizes = event_files(spark, table_path, through_batch).where(F.col("event_date").isin(grown)).select("event_date", wanted)
    parts = _event_parts(spark, table_path, through_batch)
    rows = reduce(DataFrame.unionByName, [part.select(*EVENT_COLUMNS) for part in parts])
    share = F.pmod(F.xxhash64("topic_partition", "msg_offset"), "wanted")
    run = f"run-{uuid.uuid4().hex}"
    (
        rows.join(F.broadcast(sizes), "event_date")  # one row per day
        .repartition("event_date", share)
        .select(*EVENT_COLUMNS)
        .write.partitionBy("event_date")
        .parquet(f"{table_path}/_merged/days/run={run}")
    )
    named = spark.createDataFrame([(day, run, through_batch) for day in grown], _MERGED_DAYS)
    append_table(named.coalesce(1), f"{table_path}/_merged/log")


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Quarantined messages with their decode result (``corrupt_record`` holds unparseable payloads)."""
    return spark.read.parquet(quarantine_path)


def rollup_stream(messages: DataFrame, lateness: str = LATENESS, dedup: bool = False) -> DataFrame:
    """The streaming five-minute counts of valid events, late data bounded by ``lateness``."""
    events = decode_events(messages).where("valid").withWatermark("event_ts", lateness)
    if dedup:
        events = events.dropDuplicatesWithinWatermark(["event_id"])
    return window_counts(events)


def write_rollup_batch(root: str):
    """A ``foreachBatch`` writer: each batch's changed counts go to their own folder, replay overwrites."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    return write


def start_rollup(
    messages: DataFrame,
    rollup_root: str,
    checkpoint: str,
    lateness: str = LATENESS,
    dedup: bool = False,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep the rollup table under ``rollup_root`` current from the message stream."""
    counts = rollup_stream(messages, lateness, dedup)
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_rollup_batch(rollup_root))
        .option("checkpointLocation", checkpoint)
    )
    return trigger(writer, available_now).start()


_ROLLUP_WITH_BATCH = T.StructType([*schemas.ROLLUP_5M.fields, T.StructField("batch_id", T.LongType())])


def _compacted(spark: SparkSession, rollup_root: str) -> VersionedTable:
    return VersionedTable(spark, f"{rollup_root.rstrip('/')}/_compacted", _ROLLUP_WITH_BATCH)


def _batches(spark: SparkSession, rollup_root: str, after: int | None) -> DataFrame:
    # Reading the root discovers batch_id= folders; the filter prunes older ones unread.
    batches = read_if_written(spark, rollup_root, _ROLLUP_WITH_BATCH)
    if batches is None:  # the stream has not committed a batch yet
        batches = spark.createDataFrame([], _ROLLUP_WITH_BATCH)
    return batches if after is None else batches.where(F.col("batch_id") > F.lit(after))


def read_rollup(spark: SparkSession, rollup_root: str) -> DataFrame:
    """The current rollup: for each key, the count written by the newest batch.

    When the rollup was compacted, the snapshot stands in for every batch up
    to its last one, and only later batch folders are read.
    """
    snapshot = _compacted(spark, rollup_root).current()
    rows = _batches(spark, rollup_root, snapshot.batch_id if snapshot else None)
    if snapshot is not None:
        rows = rows.unionByName(_compacted(spark, rollup_root).read(snapshot))
    return keep_greatest(rows, ROLLUP_KEY, ["batch_id"]).select(*schemas.ROLLUP_5M.fieldNames())


def compact_rollup(spark: SparkSession, rollup_root: str, through_batch: int) -> None:
    """Fold every batch up to ``through_batch`` into a new compacted snapshot.

    Run it for batches the stream has committed.  Nothing is deleted; later
    reads simply skip the folded batch folders.
    """
    table = _compacted(spark, rollup_root)
    previous = table.current()
    if previous is not None and previous.batch_id >= through_batch:
        return
    rows = _batches(spark, rollup_root, previous.batch_id if previous else None).where(
        F.col("batch_id") <= F.lit(through_batch)
    )
    if previous is not None:
        rows = rows.unionByName(table.read(previous))
    latest = keep_greatest(rows, ROLLUP_KEY, ["batch_id"])
    table.commit(latest, batch_id=through_batch, previous=previous)
