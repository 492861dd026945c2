"""From which room an assignment was handed in: the last one its student had entered before.

Each micro-batch of the event stream is answered by one as-of join, so a badge that
many people share costs no more than its events.  A submission's entry may arrive
after it.  Submissions that are recent enough for that are therefore answered again
with the next batch, and readers take the latest entry found for each.  Entries that
no such submission can need any more are no longer read.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campusflow.functions.timestamps import utc_date
from campusflow.operators.asof_views import AsOfView, asof_views
from campusflow.plans.campus import ENTERED, SUBMITTED
from campusflow.sources import schemas
from campusflow.sources.messages import valid_events
from campusflow.sources.tables import read_if_written
from campusflow.streaming.events import LATENESS, trigger

# How long before a submission its student may have entered the room.
REACH = timedelta(hours=2)

MESSAGE = ["topic_partition", "msg_offset"]
_MOVES = "topic_partition INT, msg_offset BIGINT, student_id STRING, room_id STRING, event_type STRING, event_ts TIMESTAMP"
_KNOWN = schemas.schema_of(f"{_MOVES}, batch_id BIGINT, day DATE")
_HIGHS = schemas.schema_of("high TIMESTAMP, batch_id BIGINT")
_ANSWERS = schemas.schema_of(
    "topic_partition INT, msg_offset BIGINT, student_id STRING, submitted_at TIMESTAMP, entered_at TIMESTAMP, room_id STRING"
)


def submission_rooms(events: DataFrame, reach: timedelta = REACH) -> DataFrame:
    """One row per submission whose student entered a room up to ``reach`` before, with the last such entry."""
    submissions = events.where(F.col("event_type") == SUBMITTED).select(
        *MESSAGE, "student_id", F.col("event_ts").alias("submitted_at")
    )
    entries = events.where(F.col("event_type") == ENTERED).select("student_id", F.col("event_ts").alias("entered_at"), "room_id")
    latest = AsOfView(entries, ("student_id",), "entered_at", ("entered_at", "room_id"), reach)
    answered = asof_views(submissions, "submitted_at", [latest], bucket=reach / 8)
    return answered.where(F.col("entered_at").isNotNull()).select(*_ANSWERS.fieldNames())


def write_submission_batch(root: str):
    """A ``foreachBatch`` writer that answers the submissions a batch brings or may complete; replay overwrites."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = valid_events(batch).where(F.col("event_type").isin(ENTERED, SUBMITTED))
        fields = schemas.schema_of(_MOVES).fieldNames()
        named = events.select(*fields, utc_date("event_ts").alias("day"))
        named.write.mode("overwrite").partitionBy("day").parquet(f"{root}/events/batch_id={batch_id}")
        known = spark.read.schema(_KNOWN).parquet(f"{root}/events").where(F.col("batch_id") <= batch_id)
        fresh = F.col("batch_id") == batch_id

        highs = read_if_written(spark, f"{root}/highs", _HIGHS)
        earlier = highs.where(F.col("batch_id") < batch_id).agg(F.max("high").alias("high")) if highs is not None else None
        newest = known.where(fresh).agg(F.max("event_ts").alias("high"))
        high = newest if earlier is None else newest.unionByName(earlier).agg(F.max("high").alias("high"))
        high.coalesce(1).write.mode("overwrite").parquet(f"{root}/highs/batch_id={batch_id}")
        if earlier is not None:
            # Events on time aren't older than this.
            on_time = earlier.select((F.col("high") - F.expr(f"INTERVAL {LATENESS}")).alias("at")).first().at
            if on_time is not None:
                needed = F.when(F.col("event_type") == SUBMITTED, F.lit(on_time)).otherwise(F.lit(on_time - REACH))
                days = F.col("day") >= F.lit((on_time - REACH - timedelta(days=1)).date())
                known = known.where(fresh | (days & (F.col("event_ts") >= needed)))
        submission_rooms(known.select(*fields)).write.mode("overwrite").parquet(f"{root}/answers/batch_id={batch_id}")

    return write


def start_submission_rooms(messages: DataFrame, root: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the rooms of submissions under ``root`` current from the stream of event messages."""
    writer = messages.writeStream.foreachBatch(write_submission_batch(root)).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now).start()


def read_submission_rooms(spark: SparkSession, root: str) -> DataFrame:
    """One row per submission with the last room its student had entered, as far as known."""
    answers = read_if_written(spark, f"{root}/answers", _ANSWERS)
    if answers is None:
        return spark.createDataFrame([], _ANSWERS)
    last = F.max(F.struct("entered_at", "room_id")).alias("last")
    found = answers.groupBy(*MESSAGE, "student_id", "submitted_at").agg(last)
    return found.select(*MESSAGE, "student_id", "submitted_at", "last.entered_at", "last.room_id")
