"""Campus event analytics: the five-minute rollup and the queries built on it.

The event topic is decoded (``sources.messages``) and counted per five-minute
window, room and event type.  The dashboards read that rollup rather than raw
events: busiest rooms over the last 30 minutes and a per-minute activity
series for one event type.  Room utilization, student engagement and
approximate daily visitors read the decoded events directly.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.functions.scoring import capped_ratio
from campusflow.functions.timestamps import DEFAULT_AS_OF, since, utc_date
from campusflow.operators.sizing import broadcast_if_small
from campusflow.operators.windows import tumbling_counts
from campusflow.session import run_dir, use_utc
from campusflow.sources.messages import EVENT_TYPES, decode_events, encode_events, valid_events
from campusflow.sources.tables import read_input

ROLLUP_WIDTH = "5 minutes"
ENTERED = "entered_classroom"
SUBMITTED = "submitted_assignment"
TOP_ROOMS = 20
# Engagement targets: entries and submissions that count as fully engaged in 30 days.
ENTRY_TARGET = 20
SUBMISSION_TARGET = 5
# Relative standard deviation of the visitor estimate (about 1%).
VISITORS_RSD = 0.01
# Width of the time buckets that make the slot/entry interval join an equi-join.
UTILIZATION_BUCKET = "1 hour"

# NULL has a marker of its own, so an empty id stays an empty id; spaces at the ends of ids are kept.
TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# --------------------------------------------------------------------------- rollup


def window_counts(events: DataFrame, width: str = ROLLUP_WIDTH) -> DataFrame:
    """Five-minute tumbling counts per (event_time, room_id, event_type) of valid events."""
    return tumbling_counts(events, "event_ts", width, ["room_id", "event_type"])


def room_entries(rollup: DataFrame, as_of: datetime = DEFAULT_AS_OF, minutes: int = 30) -> DataFrame:
    """Classroom entries per room from rollup windows starting at or after ``as_of - minutes``.

    A window that starts before the cut-off is left out whole.  This counts
    entries, not people present.
    """
    return (
        rollup.where((F.col("event_type") == F.lit(ENTERED)) & since("event_time", as_of, timedelta(minutes=minutes)))
        .groupBy("room_id")
        .agg(F.sum("cnt").alias("events"))
    )


def top_rooms(rollup: DataFrame, as_of: datetime = DEFAULT_AS_OF, k: int = TOP_ROOMS) -> DataFrame:
    """The ``k`` busiest rooms by recent entries, ties broken by room id (a top-k, not a sort)."""
    return room_entries(rollup, as_of).orderBy(F.desc("events"), F.asc("room_id")).limit(k)


def activity_timeline(
    rollup: DataFrame, event_type: str = ENTERED, as_of: datetime = DEFAULT_AS_OF, hours: int = 1
) -> DataFrame:
    """Events per minute of one event type over the last ``hours``, in time order.

    ``event_type`` is compared as a value, never spliced into query text.
    """
    if event_type not in EVENT_TYPES:
        raise ValueError(f"unknown event type {event_type!r}")
    return (
        rollup.where((F.col("event_type") == F.lit(event_type)) & since("event_time", as_of, timedelta(hours=hours)))
        .groupBy(F.date_trunc("minute", "event_time").alias("t"))
        .agg(F.sum("cnt").alias("events"))
        .orderBy("t")
    )


def export_tsv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Hand a result over as tab-separated text with a header line."""
    out = df.coalesce(1) if single_file else df
    out.write.options(**TSV_OPTIONS).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a tab-separated export with a header under a declared schema."""
    return spark.read.schema(schema).options(mode="FAILFAST", **TSV_OPTIONS).csv(path)


# --------------------------------------------------------------------------- event metrics


def _utilization_buckets(start: F.Column, end: F.Column) -> F.Column:
    """Hour buckets overlapping ``[start, end)``; empty for an empty or inverted slot."""
    first = F.date_trunc("hour", start)
    last = F.date_trunc("hour", end - F.expr("INTERVAL 1 MICROSECOND"))
    return F.when(end > start, F.sequence(first, last, F.expr(f"INTERVAL {UTILIZATION_BUCKET}")))


def room_utilization(events: DataFrame, timetable: DataFrame) -> DataFrame:
    """Per timetable slot: distinct students entering its room during the slot, over capacity.

    The interval condition is turned into an equi-join on (room, hour bucket):
    each slot is listed under the hours it overlaps, each entry under its own
    hour, so a busy room is spread over many join keys instead of pairing every
    entry with every slot of that room.  The timetable side is broadcast only
    after its size is checked.  Every slot is kept; overlapping slots each
    count the same entries.
    """
    slots = timetable.select("slot_id", "room_id", "slot_start", "slot_end", "capacity")
    slot_hours = slots.select(
        "slot_id",
        "room_id",
        "slot_start",
        "slot_end",
        F.explode(_utilization_buckets(F.col("slot_start"), F.col("slot_end"))).alias("bucket"),
    )
    entries = events.where(F.col("event_type") == F.lit(ENTERED)).select(
        "room_id", "student_id", "event_ts", F.date_trunc("hour", "event_ts").alias("bucket")
    )
    matched = entries.join(broadcast_if_small(slot_hours), ["room_id", "bucket"]).where(
        (F.col("event_ts") >= F.col("slot_start")) & (F.col("event_ts") < F.col("slot_end"))
    )
    per_slot = (
        matched.select("slot_id", "student_id")
        .distinct()
        .groupBy("slot_id")
        .agg(F.count(F.lit(1)).alias("students"))
    )
    cap = F.col("capacity")
    return (
        slots.join(per_slot, "slot_id", "left")
        .withColumn("students", F.coalesce(F.col("students"), F.lit(0).cast("bigint")))
        .withColumn("utilization", F.when(cap != 0, F.col("students").cast("double") / cap))
        .select("slot_id", "room_id", "slot_start", "slot_end", "capacity", "students", "utilization")
    )


def engagement_score(
    events: DataFrame,
    as_of: datetime = DEFAULT_AS_OF,
    entry_target: int = ENTRY_TARGET,
    submission_target: int = SUBMISSION_TARGET,
    days: int = 30,
) -> DataFrame:
    """Per student: distinct entries and submissions since ``as_of - days`` and a 0..1 score.

    Events are first reduced to distinct (student, type, event id), which
    removes producer retries and spreads a very active badge over many keys
    before the per-student count.
    """
    recent = events.where(since("event_ts", as_of, timedelta(days=days)))
    distinct_events = recent.select("student_id", "event_type", "event_id").distinct()
    counts = distinct_events.groupBy("student_id").agg(
        F.count_if(F.col("event_type") == F.lit(ENTERED)).alias("entries"),
        F.count_if(F.col("event_type") == F.lit(SUBMITTED)).alias("submissions"),
    )
    score = (capped_ratio(F.col("entries"), entry_target) + capped_ratio(F.col("submissions"), submission_target)) / 2
    return counts.select("student_id", "entries", "submissions", score.alias("engagement_score"))


def room_visitors_approx(events: DataFrame, rsd: float = VISITORS_RSD) -> DataFrame:
    """Approximate distinct students entering each room per UTC day (HyperLogLog++).

    Sketches are merged on the map side, so the cost per (room, day) does not
    depend on how busy the room is.
    """
    return (
        events.where(F.col("event_type") == F.lit(ENTERED))
        .groupBy("room_id", utc_date("event_ts").alias("day"))
        .agg(F.approx_count_distinct("student_id", rsd).alias("visitors"))
    )


def event_quality_by_day(messages: DataFrame) -> DataFrame:
    """Per broker day (UTC), how many messages were valid, retried, or bad and why.

    Every message falls in exactly one of ``valid``, ``null_payload``,
    ``corrupt`` (not one JSON object), ``incomplete`` (an id, time, student or
    room missing or unreadable) and ``unknown_type``.  ``retries`` counts valid
    messages whose event id already arrived earlier (by broker time, partition,
    offset); first arrivals are found with a per-event ``min`` that is combined
    on the map side, so an event retried very often costs no more than others.
    """
    flagged = messages.withColumn("_null_payload", F.col("payload").isNull())
    decoded = decode_events(flagged).withColumn("day", F.to_date("broker_ts"))
    complete = (
        F.col("event_id").isNotNull() & F.col("event_ts").isNotNull()
        & F.col("student_id").isNotNull() & F.col("room_id").isNotNull()
    )
    flags = {
        "messages": F.lit(True),
        "valid": F.col("valid"),
        "null_payload": F.col("_null_payload"),
        "corrupt": F.col("corrupt_record").isNotNull(),
        "incomplete": ~F.col("_null_payload") & F.col("corrupt_record").isNull() & ~complete,
        "unknown_type": ~F.col("valid") & complete,
    }
    # One chain over one decode: counts per (day, event id of a valid message);
    # then per event its first arrival and its (at most one per day) rows; then
    # per day the summed counts and the events that first arrived that day.
    per_event = decoded.groupBy("day", F.when(F.col("valid"), F.col("event_id")).alias("_event")).agg(
        *[F.count_if(cond).alias(name) for name, cond in flags.items()],
        F.min(F.when(F.col("valid"), F.struct("broker_ts", "topic_partition", "msg_offset"))).alias("_first"),
    )
    per_id = per_event.groupBy("_event").agg(
        F.min("_first").alias("_first"), F.collect_list(F.struct("day", *flags)).alias("_days")
    )
    # The group of non-valid messages has no first arrival, so it adds no first day.
    per_day = (
        per_id.select("_first", F.inline("_days"))
        .groupBy("day")
        .agg(
            *[F.sum(name).alias(name) for name in flags],
            F.count_if(F.col("day") == F.to_date("_first.broker_ts")).alias("_firsts"),
        )
    )
    return per_day.select(
        "day",
        "messages",
        "valid",
        (F.col("valid") - F.col("_firsts")).alias("retries"),
        "null_payload",
        "corrupt",
        "incomplete",
        "unknown_type",
    )


# --------------------------------------------------------------------------- jobs


def _events(spark: SparkSession, root: str) -> DataFrame:
    return valid_events(read_input(spark, root, "event_messages"))


def _rollup(spark: SparkSession, root: str) -> DataFrame:
    return window_counts(_events(spark, root))


def run_decode_event_messages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return decode_events(read_input(spark, root, "event_messages"))


def run_encode_campus_events(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return encode_events(_events(spark, root))


def run_event_window_counts(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return _rollup(spark, root)


def run_room_entries_30m(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    use_utc(spark)
    return room_entries(_rollup(spark, root), as_of)


TOP_ROOMS_SCHEMA = T.StructType(
    [T.StructField("room_id", T.StringType()), T.StructField("events", T.LongType())]
)
TIMELINE_SCHEMA = T.StructType(
    [T.StructField("t", T.TimestampType()), T.StructField("events", T.LongType())]
)


def run_top_rooms_30m(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Top rooms exported as TSV with a header; returns the export as read back, in rank order."""
    use_utc(spark)
    path = f"{run_dir(spark, 'top_rooms_30m')}/top_rooms.tsv"
    export_tsv(top_rooms(_rollup(spark, root), as_of), path, single_file=True)
    return read_tsv(spark, path, TOP_ROOMS_SCHEMA).orderBy(F.desc("events"), F.asc("room_id"))


def run_activity_timeline_1h(
    spark: SparkSession, root: str, event_type: str = ENTERED, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Per-minute activity exported as TSV with a header; returns the export as read back, in time order."""
    use_utc(spark)
    path = f"{run_dir(spark, 'activity_timeline_1h')}/timeline.tsv"
    export_tsv(activity_timeline(_rollup(spark, root), event_type, as_of), path)
    return read_tsv(spark, path, TIMELINE_SCHEMA).orderBy("t")


def run_room_utilization(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return room_utilization(_events(spark, root), read_input(spark, root, "room_timetable"))


def run_engagement_score(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    use_utc(spark)
    return engagement_score(_events(spark, root), as_of)


def run_event_quality_by_day(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return event_quality_by_day(read_input(spark, root, "event_messages"))


def run_room_visitors_approx(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return room_visitors_approx(_events(spark, root))
