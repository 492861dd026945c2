"""Fetching LMS endpoints on executors with an injected client, then landing the responses."""

import json
import tempfile
from datetime import date

from campusflow.plans import ingestion
from campusflow.sources.lms import fetch_responses, store_responses

DAY = date(2024, 1, 29)
GRADES = "https://lms-00-00.campus.example/api/v1/grades"
ATTENDANCE = "https://lms-00-00.campus.example/api/v1/attendance"


def fake_fetch(url, dt, timeout):
    """Made up for the test: the grades shard fails once, attendance times out once."""
    fake_fetch.calls[url] = fake_fetch.calls.get(url, 0) + 1
    n = fake_fetch.calls[url]
    if url == GRADES:
        if n == 1:
            return 502, None
        body = [{"grade_id": "g1", "student_id": "st1", "course_id": "MATH-101", "grade": 4.0,
                 "graded_at": "2024-01-28T10:00:00+00:00"}]
        return 200, json.dumps(body)
    if n == 1:
        raise TimeoutError("read timed out")
    return 200, json.dumps([{"student_id": "st1", "course_id": "MATH-101",
                             "session_dt": "2024-01-28T09:00:00Z", "attended": True}])


fake_fetch.calls = {}


def test_fetch_records_every_attempt_and_lands_the_last_success(spark):
    endpoints = spark.createDataFrame([(GRADES, DAY), (ATTENDANCE, DAY)], "endpoint string, dt date").coalesce(1)
    fake_fetch.calls = {}
    fetched = fetch_responses(endpoints, fake_fetch, sleep=lambda s: None)
    root = tempfile.mkdtemp(prefix="campusflow-fetch-")
    stored = store_responses(fetched, f"{root}/responses")
    rows = sorted((r.endpoint, r.http_status) for r in stored.collect())
    assert rows == [(ATTENDANCE, 200), (ATTENDANCE, 599), (GRADES, 200), (GRADES, 502)]
    assert stored.select("response_id").distinct().count() == 4
    summary = {(r.dataset, r.dt): (r.responses, r.objects, r.quarantined)
               for r in ingestion.land_days(spark, stored, f"{root}/raw").collect()}
    assert summary == {("grades", DAY): (1, 1, 0), ("attendance", DAY): (1, 1, 0)}
    landed = spark.read.parquet(f"{root}/raw/grades").collect()
    assert [(r.grade_id, r.grade) for r in landed] == [("g1", 4)]
