"""The room a student had last entered before a submission, from a stream with restarts."""

import json
import random
import tempfile
from datetime import datetime, timedelta

from campusflow.session import use_utc
from campusflow.sources import schemas
from campusflow.streaming import events, submissions

T0 = datetime(2024, 1, 24, 23)


def test_equals_a_plain_search_however_the_stream_is_cut(spark):
    use_utc(spark)
    rng = random.Random(8)
    made = []
    for n in range(150):  # messages arrive up to nine minutes after their events
        at = T0 + timedelta(minutes=3 * n)
        kind = rng.choice(["entered_classroom", "submitted_assignment", "left_classroom"])
        made.append((at + timedelta(minutes=rng.randrange(10)), n, at, kind, rng.choice("xyz"), rng.choice("ABC")))
    made.sort()
    root = tempfile.mkdtemp(prefix="campusflow-submissions-")
    for start, stop in ((0, 40), (40, 41), (41, 120), (120, 150)):
        rows = []
        for broker, n, at, kind, student, room in made[start:stop]:
            payload = {"event_id": str(n), "event_ts": at.isoformat() + "Z", "event_type": kind, "student_id": student, "room_id": room}
            rows.append((0, n, student, json.dumps(payload), broker))
        spark.createDataFrame(rows, schemas.EVENT_MESSAGES).write.mode("append").parquet(f"{root}/landing")
        messages = events.read_messages(spark, f"{root}/landing")
        submissions.start_submission_rooms(messages, f"{root}/rooms", f"{root}/checkpoint", available_now=True).awaitTermination()
    expected = {}
    for _, n, at, kind, student, _ in made:
        near = [(e[2], e[5]) for e in made if e[3] == "entered_classroom" and e[4] == student and at - timedelta(hours=2) <= e[2] <= at]
        if kind == "submitted_assignment" and near:
            expected[n] = (student, at, *max(near))
    found = submissions.read_submission_rooms(spark, f"{root}/rooms").collect()
    assert {r.msg_offset: (r.student_id, r.submitted_at, r.entered_at, r.room_id) for r in found} == expected
    assert len(found) == len(expected) > 30
