"""Live occupancy and late events, on small streams that stop and start again."""

import tempfile
from datetime import datetime, timedelta, timezone

from campusflow.session import use_utc
from campusflow.sources import schemas
from campusflow.streaming import events, late, occupancy
from campusflow.streaming.features import read_stream

T0 = datetime(2024, 1, 24, 10)
MINUTE = timedelta(minutes=1)


def _visit(visit, minute, kind, room="r"):
    return (visit, T0 + minute * MINUTE, f"{kind}_classroom", "s", room)


def _run_occupancy(spark, root, rows, since=None):
    spark.createDataFrame(rows, schemas.VISIT_EVENTS).write.mode("append").parquet(f"{root}/landing")
    stream = read_stream(spark, f"{root}/landing", schemas.VISIT_EVENTS)
    query = occupancy.start_occupancy(stream, f"{root}/visits", f"{root}/checkpoint", available_now=True)
    query.awaitTermination()
    found = {(int((r.event_time - T0) / MINUTE), r.room_id): (r.people_at_start, r.people_peak)
             for r in occupancy.read_occupancy(spark, f"{root}/visits", since).collect()}
    return found, query.lastProgress["stateOperators"][0]["numRowsTotal"]


def test_open_visits_survive_restarts_and_later_exits_extend_them(spark):
    use_utc(spark)
    root = tempfile.mkdtemp(prefix="campusflow-occupancy-")
    assert _run_occupancy(spark, root, [_visit(1, 0, "entered"), _visit(2, 1, "entered"), _visit(3, 1, "left")])[0] == {}
    second = [_visit(1, 4, "left"), _visit(1, 4, "left"), _visit(2, 6, "left")]
    assert _run_occupancy(spark, root, second)[0] == {(0, "r"): (1, 2), (5, "r"): (1, 1)}
    occupancy.compact_visits(spark, f"{root}/visits", 0)
    occupancy.compact_visits(spark, f"{root}/visits", 1)
    third = [_visit(1, 11, "left"), _visit(2, 7, "entered"), _visit(9, 12, "entered", "q")]
    assert _run_occupancy(spark, root, third)[0] == {(0, "r"): (1, 2), (5, "r"): (2, 2), (10, "r"): (1, 1)}


def test_visits_span_midnight_while_the_state_forgets_past_days(spark):
    use_utc(spark)
    root = tempfile.mkdtemp(prefix="campusflow-occupancy-")
    midnight, day = 14 * 60, 24 * 60
    found, _ = _run_occupancy(spark, root, [_visit(n, 0, "entered") for n in range(50)] + [_visit(99, midnight - 5, "entered")])
    assert found == {}
    _run_occupancy(spark, root, [_visit(99, midnight + 5, "left")])
    found, kept = _run_occupancy(spark, root, [_visit(100, midnight + 60, "entered")])
    assert found == {(midnight - 5, "r"): (1, 1), (midnight, "r"): (1, 1)} and kept < 5
    today = (T0 + timedelta(days=1)).date()
    assert _run_occupancy(spark, root, [_visit(101, day, "entered")], today)[0] == {(midnight, "r"): (1, 1)}


MESSAGE = "event_id string, event_ts timestamp, event_type string, student_id string, room_id string, broker_ts timestamp"


def _event(n, event, broker):
    return (str(n), T0 + event * MINUTE, "entered_classroom", "s", "r", T0 + broker * MINUTE)


def test_late_events_are_those_behind_earlier_messages(spark):
    use_utc(spark)
    # Third: 11 minutes behind the first; fourth: exactly 10; the last two came together.
    rows = [_event(0, 20, 20), _event(1, 40, 40), _event(2, 29, 41), _event(3, 30, 41), _event(4, 90, 95), _event(5, 60, 95)]
    root = tempfile.mkdtemp(prefix="campusflow-late-")

    def counts(path, batches):
        for i, batch in enumerate(batches):
            late.write_late_batch(spark.createDataFrame(batch, MESSAGE), path, i)
        found = spark.read.parquet(f"{path}/counts").groupBy("event_time").agg({"late_events": "sum"}).collect()
        return {int((r[0] - T0) / MINUTE): r[1] for r in found}

    whole = late.late_events(spark.createDataFrame(rows, MESSAGE)).collect()
    assert [r.event_id for r in whole] == ["2"]
    # The same, however the messages are cut into batches; also within one moment, and with a batch replayed.
    assert counts(f"{root}/a", [rows]) == {25: 1}
    assert counts(f"{root}/b", [rows[:2], [], rows[2:5], rows[5:]]) == {25: 1}
    late.write_late_batch(spark.createDataFrame(rows[2:5], MESSAGE), f"{root}/b", 2)
    assert counts(f"{root}/c", [[row] for row in rows]) == {25: 1}


def test_highs_are_kept_without_a_shuffle_of_the_messages(spark):
    use_utc(spark)

    def micros(minute):
        return int((T0 + minute * MINUTE).replace(tzinfo=timezone.utc).timestamp()) * 1_000_000

    def highs(rows, earlier=(None, None, None)):
        found = late.message_highs(spark.createDataFrame(rows, MESSAGE), earlier)
        assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        return tuple(found.first())

    untimed = ("9", T0 + 70 * MINUTE, "entered_classroom", "s", "r", None)
    assert highs([]) == (None, None, None)
    assert highs([untimed]) == (None, micros(70), micros(70))
    assert highs([_event(0, 20, 20), _event(1, 90, 95), _event(2, 80, 95)]) == (micros(95), micros(20), micros(90))
    known = (micros(95), micros(20), micros(90))
    assert highs([], known) == known
    assert highs([_event(3, 60, 95), untimed], known) == (micros(95), micros(70), micros(90))
    assert highs([_event(3, 60, 96)], known) == (micros(96), micros(90), micros(90))


def test_repair_counts_only_windows_with_late_events_and_again_changes_nothing(spark):
    use_utc(spark)
    root = tempfile.mkdtemp(prefix="campusflow-repair-")
    rollup, landed, kept = f"{root}/rollup", f"{root}/events", f"{root}/late"
    rows = [_event(0, 20, 20), _event(1, 40, 40), _event(2, 21, 41)]
    cols = ["topic_partition", "msg_offset", "event_date"]
    table = spark.createDataFrame(rows, MESSAGE).selectExpr("*", "0 AS topic_partition", "cast(event_id AS BIGINT) AS msg_offset",
                                                            "to_date(event_ts) AS event_date")
    assert set(cols) <= set(table.columns)
    table.select(*events.EVENT_COLUMNS).write.partitionBy("event_date").parquet(f"{landed}/batch_id=0")
    late.write_late_batch(table, kept, 0)
    live = "event_time timestamp, room_id string, event_type string, cnt bigint"
    # The live rollup has missed the late event; 7 shows which window is left alone.
    seen = [(T0 + 20 * MINUTE, "r", "entered_classroom", 1), (T0 + 40 * MINUTE, "r", "entered_classroom", 7)]
    events.write_rollup_batch(rollup)(spark.createDataFrame(seen, live), 0)
    for _ in range(2):
        late.repair_rollup(spark, rollup, landed, kept, 0)
        got = {int((r.event_time - T0) / MINUTE): (r.cnt, r.late_events) for r in late.read_repaired_rollup(spark, rollup).collect()}
        assert got == {20: (2, 1), 40: (7, 0)}
