"""Codec for the campus event topic.

Messages are keyed by student id and carry one JSON object per event.
``decode_events`` turns broker rows into typed events without dropping
anything: a payload that is not a JSON object keeps its text in
``corrupt_record`` and every message gets a ``valid`` flag, so the ingest job
can route bad messages to quarantine.  ``encode_events`` is the inverse used by
producers and replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions import jsonfields as J
from campusflow.functions.timestamps import format_instant, parse_instant

# The three event types producers emit, compared exactly.
EVENT_TYPES = ["entered_classroom", "left_classroom", "submitted_assignment"]

MESSAGE_COLUMNS = ["topic_partition", "msg_offset", "msg_key", "payload", "broker_ts"]
DECODED_COLUMNS = [
    "topic_partition",
    "msg_offset",
    "msg_key",
    "event_id",
    "event_ts",
    "event_type",
    "student_id",
    "room_id",
    "broker_ts",
    "corrupt_record",
    "valid",
]


def from_kafka(records: DataFrame) -> DataFrame:
    """Rows of Spark's Kafka source (batch or stream) as broker messages of the event topic.

    Kafka's binary ``key`` and ``value`` are read as UTF-8 text; ``partition``,
    ``offset`` and the broker ``timestamp`` keep their meaning.
    """
    return records.select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").cast("timestamp").alias("broker_ts"),
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """One typed row per message, malformed payloads kept visible.

    Works on batch and streaming DataFrames alike.  The payload is parsed once
    into a VARIANT; string fields are taken only when they are JSON strings.
    The typed fields are emitted through a generator (``inline``), which
    filters are never pushed through: a later ``where("valid")`` therefore
    reads the decoded columns instead of re-parsing the payload once per
    field it mentions.  Input columns beyond the broker's five pass through
    after ``valid``.
    """
    extra = [c for c in messages.columns if c not in MESSAGE_COLUMNS]
    parsed = messages.select(*MESSAGE_COLUMNS, *extra, J.parse("payload").alias("_doc")).select(
        *MESSAGE_COLUMNS, *extra, F.when(J.is_object(F.col("_doc")), F.col("_doc")).alias("_obj")
    )
    obj = F.col("_obj")
    decoded = F.struct(
        J.string_field(obj, "event_id").alias("event_id"),
        parse_instant(J.string_field(obj, "event_ts")).alias("event_ts"),
        J.string_field(obj, "event_type").alias("event_type"),
        J.string_field(obj, "student_id").alias("student_id"),
        J.string_field(obj, "room_id").alias("room_id"),
        F.when(F.col("payload").isNotNull() & obj.isNull(), F.col("payload")).alias("corrupt_record"),
    )
    fields = parsed.select(
        "topic_partition", "msg_offset", "msg_key", "broker_ts", *extra, F.inline(F.array(decoded))
    ).select(*[c for c in DECODED_COLUMNS if c != "valid"], *extra)
    valid = (
        F.col("event_id").isNotNull()
        & F.col("event_ts").isNotNull()
        & F.col("student_id").isNotNull()
        & F.col("room_id").isNotNull()
        & F.col("event_type").isin(*EVENT_TYPES)
    )
    return fields.select(*[c for c in DECODED_COLUMNS if c != "valid"], F.coalesce(valid, F.lit(False)).alias("valid"), *extra)


def valid_events(messages: DataFrame) -> DataFrame:
    """The decoded messages that are well-formed campus events (retries included)."""
    return decode_events(messages).where("valid")


def encode_events(events: DataFrame) -> DataFrame:
    """Typed events to keyed messages: UTF-8 ``key`` (student id) and JSON ``value``.

    ``event_ts`` is written in UTC with six fraction digits and a ``+00:00``
    offset, which ``decode_events`` reads back to the same instant.
    """
    body = F.to_json(
        F.struct(
            F.col("event_id"),
            F.col("event_type"),
            F.col("student_id"),
            F.col("room_id"),
            format_instant("event_ts").alias("event_ts"),
        )
    )
    return events.select(
        F.encode(F.col("student_id"), "UTF-8").alias("key"),
        F.encode(body, "UTF-8").alias("value"),
    )
