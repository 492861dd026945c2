"""Rollup readers: newest count per key, and compaction that changes nothing but the read cost."""

import tempfile
from datetime import datetime

from campusflow.streaming import events

SCHEMA = "event_time timestamp, room_id string, event_type string, cnt bigint"
T0 = datetime(2024, 1, 30, 10, 0)
T1 = datetime(2024, 1, 30, 10, 5)


def _batch(spark, root, batch_id, rows):
    events.write_rollup_batch(root)(spark.createDataFrame(rows, SCHEMA), batch_id)


def test_newest_batch_wins_and_replay_overwrites(spark):
    root = tempfile.mkdtemp(prefix="campusflow-rollup-") + "/rollup"
    _batch(spark, root, 0, [(T0, "r1", "entered_classroom", 2)])
    _batch(spark, root, 1, [(T0, "r1", "entered_classroom", 3), (T1, "r1", "entered_classroom", 1)])
    _batch(spark, root, 1, [(T0, "r1", "entered_classroom", 3), (T1, "r1", "entered_classroom", 1)])
    got = sorted((r.event_time, r.cnt) for r in events.read_rollup(spark, root).collect())
    assert got == [(T0, 3), (T1, 1)]


def test_compaction_keeps_the_current_counts(spark):
    root = tempfile.mkdtemp(prefix="campusflow-rollup-") + "/rollup"
    _batch(spark, root, 0, [(T0, "r1", "entered_classroom", 2), (T0, "r2", "left_classroom", 1)])
    _batch(spark, root, 1, [(T0, "r1", "entered_classroom", 5)])
    before = sorted(map(tuple, events.read_rollup(spark, root).collect()))
    events.compact_rollup(spark, root, 1)
    assert sorted(map(tuple, events.read_rollup(spark, root).collect())) == before
    _batch(spark, root, 2, [(T0, "r2", "left_classroom", 4), (T1, "r3", "entered_classroom", 1)])
    events.compact_rollup(spark, root, 1)
    got = {(r.room_id, r.event_time): r.cnt for r in events.read_rollup(spark, root).collect()}
    assert got == {("r1", T0): 5, ("r2", T0): 4, ("r3", T1): 1}
    events.compact_rollup(spark, root, 2)
    assert {(r.room_id, r.event_time): r.cnt for r in events.read_rollup(spark, root).collect()} == got


def test_push_deltas_replay_and_compaction(spark):
    from campusflow.plans import features
    from campusflow.streaming import features as fs

    root = tempfile.mkdtemp(prefix="campusflow-online-") + "/store"
    cols = ("driver_id bigint, event_timestamp timestamp, created timestamp, conv_rate float, acc_rate float, "
            "avg_daily_trips bigint")
    store = features.online_store(spark, root)
    store.commit(spark.createDataFrame([(1, T0, T0, 0.5, 0.5, 10), (2, T0, T0, 0.5, 0.5, 20)], cols))
    apply = fs.apply_push_batch(root)
    pushes = cols + ", push_to string"
    apply(spark.createDataFrame([(1, T1, T1, 1.0, 1.0, 11, "online"), (2, T0 - (T1 - T0), T1, 1.0, 1.0, 99, "online")], pushes), 0)
    apply(spark.createDataFrame([(1, T1, T1, 1.0, 1.0, 11, "online"), (2, T0 - (T1 - T0), T1, 1.0, 1.0, 99, "online")], pushes), 0)
    apply(spark.createDataFrame([(3, T1, T1, 1.0, 1.0, 30, "offline")], pushes), 1)
    expected = {1: 11, 2: 20}
    assert {r.driver_id: r.avg_daily_trips for r in fs.read_online(spark, root).collect()} == expected
    fs.compact_online(spark, root, 1)
    assert {r.driver_id: r.avg_daily_trips for r in fs.read_online(spark, root).collect()} == expected
    history = spark.read.parquet(f"{root}/pushed_history").collect()
    assert [(r.driver_id, r.batch_id) for r in history] == [(3, 1)]


def test_ingest_batch_replay_lands_each_message_once(spark):
    from campusflow.sources.tables import read_input
    from tests.conftest import data_root

    messages = read_input(spark, data_root("odd"), "event_messages")
    root = tempfile.mkdtemp(prefix="campusflow-ingest-")
    write = events.write_ingest_batch(f"{root}/events", f"{root}/quarantine")
    first, second = messages.where("topic_partition < 6"), messages.where("topic_partition >= 6")
    write(first, 0)
    write(second, 1)
    write(second, 1)
    landed = events.read_events(spark, f"{root}/events")
    quarantined = events.read_quarantine(spark, f"{root}/quarantine")
    assert landed.count() + quarantined.count() == messages.count()
    assert landed.select("topic_partition", "msg_offset").distinct().count() == landed.count()
    assert quarantined.where("valid").count() == 0


def test_readers_before_the_first_batch(spark):
    from campusflow.streaming import features as fs

    root = tempfile.mkdtemp(prefix="campusflow-empty-")
    assert events.read_rollup(spark, f"{root}/rollup").count() == 0
    assert fs.read_online(spark, f"{root}/store").count() == 0


def test_dashboards_read_the_landed_event_table(spark):
    from pyspark.sql import functions as F

    from campusflow.plans import campus
    from campusflow.sources.tables import read_input
    from tests.conftest import data_root

    messages = read_input(spark, data_root("sf0.01"), "event_messages")
    root = tempfile.mkdtemp(prefix="campusflow-ingest-")
    events.write_ingest_batch(f"{root}/events", f"{root}/quarantine")(messages, 0)
    landed = events.read_events(spark, f"{root}/events").where("event_date >= '2024-01-27'")
    direct = campus.valid_events(messages).where(F.to_date("event_ts") >= F.lit("2024-01-27").cast("date"))
    got = campus.room_visitors_approx(landed).orderBy("room_id", "day").collect()
    want = campus.room_visitors_approx(direct).orderBy("room_id", "day").collect()
    assert got == want and len(got) > 0
