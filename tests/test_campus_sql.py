"""Campus event jobs compared row for row with their plain-SQL statements."""

import pytest
from pyspark.sql import functions as F

from campusflow.plans import campus
from campusflow.sources.tables import read_input
from tests.conftest import data_root

JOBS = {
    "decode_event_messages": campus.run_decode_event_messages,
    "encode_campus_events": campus.run_encode_campus_events,
    "event_window_counts": campus.run_event_window_counts,
    "room_entries_30m": campus.run_room_entries_30m,
    "top_rooms_30m": campus.run_top_rooms_30m,
    "activity_timeline_1h": campus.run_activity_timeline_1h,
    "room_utilization": campus.run_room_utilization,
    "engagement_score": campus.run_engagement_score,
    "event_quality_by_day": campus.run_event_quality_by_day,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_visitor_estimate_within_tolerance(spark, scale):
    root = data_root(scale)
    approx = campus.run_room_visitors_approx(spark, root)
    events = campus.valid_events(read_input(spark, root, "event_messages")).where(
        F.col("event_type") == "entered_classroom"
    )
    exact = events.groupBy("room_id", F.to_date("event_ts").alias("day")).agg(
        F.countDistinct("student_id").alias("exact")
    )
    joined = exact.join(approx, ["room_id", "day"], "full").collect()
    assert joined
    for row in joined:
        assert row.exact is not None and row.visitors is not None
        assert abs(row.visitors - row.exact) <= max(2, 0.05 * row.exact)


def test_top_rooms_order(spark):
    rows = campus.run_top_rooms_30m(spark, data_root("sf0.01")).collect()
    keys = [(-r.events, r.room_id) for r in rows]
    assert keys == sorted(keys) and len(rows) <= 20


def test_encode_round_trip(spark):
    root = data_root("odd")
    events = campus.valid_events(read_input(spark, root, "event_messages"))
    encoded = campus.encode_events(events)
    as_messages = encoded.select(
        F.lit(0).alias("topic_partition"),
        F.lit(0).cast("bigint").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        F.current_timestamp().alias("broker_ts"),
    )
    cols = ["event_id", "event_ts", "event_type", "student_id", "room_id"]
    back = campus.decode_events(as_messages).select(*cols)
    assert back.exceptAll(events.select(*cols)).count() == 0
    assert events.select(*cols).exceptAll(back).count() == 0


def test_kafka_records_decode_like_topic_rows(spark):
    from campusflow.sources.messages import from_kafka

    topic = read_input(spark, data_root("odd"), "event_messages")
    kafka = topic.select(
        F.col("msg_key").cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
        F.lit("campus.events.v1").alias("topic"),
        F.col("topic_partition").alias("partition"),
        F.col("msg_offset").alias("offset"),
        F.col("broker_ts").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    direct = campus.decode_events(topic)
    via_kafka = campus.decode_events(from_kafka(kafka))
    assert via_kafka.exceptAll(direct).count() == 0 and direct.exceptAll(via_kafka).count() == 0
