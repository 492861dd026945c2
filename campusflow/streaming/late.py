"""Events that come too late for the live rollup, and its repair.

The live rollup may ignore an event that is more than ten minutes older than the
newest one before it.  The ingest job therefore also keeps such events in a table
of their own.  ``repair_rollup`` counts the windows they belong to again, from the
landed events, and stores these counts beside the live ones.  Counts only grow, so
readers take the greater of both and see one count per key throughout, also while
the stream goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.functions.timestamps import utc_date
from campusflow.plans.campus import ROLLUP_WIDTH, window_counts
from campusflow.sources import schemas
from campusflow.sources.tables import read_if_written
from campusflow.sources.versioned import VersionedTable
from campusflow.streaming.events import LATENESS, ROLLUP_KEY, read_events, read_rollup

# Of all messages up to a batch: the last broker time, and the newest event time before it and in all (microseconds).
_HIGHS = schemas.schema_of("last_broker BIGINT, high_before BIGINT, high BIGINT")
_HIGHS_IN_BATCH = schemas.schema_of("last_broker BIGINT, high_before BIGINT, high BIGINT, batch_id BIGINT")
_LATE = schemas.schema_of("event_time TIMESTAMP, room_id STRING, event_type STRING, late_events BIGINT, batch_id BIGINT")
REPAIRED = schemas.schema_of("event_time TIMESTAMP, room_id STRING, event_type STRING, cnt BIGINT, late_events BIGINT")


def late_events(
    events: DataFrame, earlier: tuple[int | None, int | None, int | None] = (None, None, None), lateness: str = LATENESS
) -> DataFrame:
    """Those of ``events`` that are older, by more than ``lateness``, than one with an earlier ``broker_ts``.

    ``earlier`` sums up the messages before these.  Rows are compared within
    minutes of broker time, and minutes by their newest event, so no task gets
    more than a minute's messages.
    """
    last_broker, high_before, high = (F.lit(known).cast("long") for known in earlier)
    minute, broker = F.date_trunc("minute", "broker_ts").alias("minute"), F.unix_micros("broker_ts")
    one_per_minute = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    newest = events.groupBy(minute).agg(F.max(F.unix_micros("event_ts")).alias("newest"))
    before = newest.select("minute", F.max("newest").over(one_per_minute).alias("minutes_high"))
    within = Window.partitionBy("minute").orderBy(broker).rangeBetween(Window.unboundedPreceding, -1)
    kept = F.when(broker > last_broker, high).otherwise(high_before)
    highest = F.greatest("minutes_high", F.max(F.unix_micros("event_ts")).over(within), kept)
    marked = events.select("*", minute).join(before, "minute").withColumn("highest", F.timestamp_micros(highest))
    return marked.where(F.col("event_ts") < F.col("highest") - F.expr(f"INTERVAL {lateness}")).select(*events.columns)


def message_highs(events: DataFrame, earlier: tuple[int | None, int | None, int | None]) -> DataFrame:
    """One row that sums up ``events`` and the messages before them, which ``earlier`` sums up.

    All three values are plain maxima, so no message is shuffled for them.
    """
    spark = events.sparkSession
    moments = events.select(F.unix_micros("broker_ts").alias("broker"), F.unix_micros("event_ts").alias("newest"))
    before = spark.createDataFrame([(earlier[0], earlier[2]), (None, earlier[1])], schemas.schema_of("broker BIGINT, newest BIGINT"))
    every = moments.unionByName(before)
    last = every.agg(F.max("broker")).first()[0]
    high_before = F.max(F.when(F.coalesce(F.col("broker") < last, F.lit(True)), F.col("newest")))
    return every.agg(F.lit(last).cast("long").alias("last_broker"), high_before.alias("high_before"), F.max("newest").alias("high"))


def write_late_batch(events: DataFrame, late_path: str, batch_id: int) -> None:
    """Store how many of a micro-batch's valid events are late, per window; a replay overwrites."""
    spark = events.sparkSession
    highs = read_if_written(spark, f"{late_path}/highs", _HIGHS_IN_BATCH)
    row = highs.where(F.col("batch_id") < batch_id).orderBy(F.desc("batch_id")).first() if highs is not None else None
    earlier = (row.last_broker, row.high_before, row.high) if row else (None, None, None)
    counts = window_counts(late_events(events, earlier)).withColumnRenamed("cnt", "late_events")
    counts.write.mode("overwrite").parquet(f"{late_path}/counts/batch_id={batch_id}")
    message_highs(events, earlier).coalesce(1).write.mode("overwrite").parquet(f"{late_path}/highs/batch_id={batch_id}")


def _repairs(spark: SparkSession, rollup_root: str) -> VersionedTable:
    return VersionedTable(spark, f"{rollup_root.rstrip('/')}/_repairs", REPAIRED)


def repair_rollup(spark: SparkSession, rollup_root: str, events_path: str, late_path: str, through_batch: int) -> None:
    """Count the windows again that got late events up to ``through_batch`` and since the last repair.

    Run it for batches the ingest job has committed.  Only the days and windows
    concerned are read from the landed events.
    """
    table = _repairs(spark, rollup_root)
    previous = table.current()
    counts = read_if_written(spark, f"{late_path}/counts", _LATE)
    if counts is None or (previous is not None and previous.batch_id >= through_batch):
        return
    late = counts.where(F.col("batch_id") <= through_batch)
    fresh = late if previous is None else late.where(F.col("batch_id") > previous.batch_id)
    touched = fresh.select(*ROLLUP_KEY).distinct()
    days = [row.day for row in touched.select(utc_date("event_time").alias("day")).distinct().collect()]
    events = read_events(spark, events_path).where(F.col("event_date").isin(days))
    start = F.window("event_ts", ROLLUP_WIDTH).start
    concerned = events.withColumn("event_time", start).join(touched, ROLLUP_KEY, "left_semi").drop("event_time")
    totals = late.groupBy(*ROLLUP_KEY).agg(F.sum("late_events").alias("late_events"))
    repaired = window_counts(concerned).join(totals, ROLLUP_KEY)
    if previous is not None:
        repaired = repaired.unionByName(table.read(previous).join(touched, ROLLUP_KEY, "left_anti"))
    table.commit(repaired, batch_id=through_batch, previous=previous)


def read_repaired_rollup(spark: SparkSession, rollup_root: str) -> DataFrame:
    """The rollup with late events counted in: one row per key, with the number of its ``late_events``."""
    live = read_rollup(spark, rollup_root).withColumn("late_events", F.lit(0).cast("long"))
    repairs = _repairs(spark, rollup_root).read()
    rows = live if repairs is None else live.unionByName(repairs)
    return rows.groupBy(*ROLLUP_KEY).agg(F.max("cnt").alias("cnt"), F.max("late_events").alias("late_events"))
