"""Declared schemas for every table the jobs read or write.

Inputs are read with these schemas instead of inferring them, so a changed
upstream file fails loudly at the scan rather than deep inside a job.
"""

from pyspark.sql import types as T


_TYPES = {
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "FLOAT": T.FloatType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "BINARY": T.BinaryType(),
}


def schema_of(columns: str) -> T.StructType:
    """A flat schema from ``"name TYPE, name TYPE"`` (usable before a session exists)."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Landed LMS batches, one row per delivered object.
LMS_GRADES = schema_of(
    "grade_id STRING, student_id STRING, course_id STRING, grade BIGINT, graded_at STRING, dt DATE"
)
LMS_ATTENDANCE = schema_of(
    "student_id STRING, course_id STRING, session_dt STRING, attended BOOLEAN, dt DATE"
)
# Raw HTTP responses from the LMS shards, before landing.
LMS_RESPONSES = schema_of(
    "response_id BIGINT, endpoint STRING, dt DATE, fetched_at TIMESTAMP, http_status INT, body STRING"
)
# The campus event topic as read from the broker.
EVENT_MESSAGES = schema_of(
    "topic_partition INT, msg_offset BIGINT, msg_key STRING, payload STRING, broker_ts TIMESTAMP"
)
# Feature history, entity rows and pushes of the driver statistics views.
DRIVER_STATS = schema_of(
    "driver_id BIGINT, event_timestamp TIMESTAMP, created TIMESTAMP, conv_rate FLOAT, "
    "acc_rate FLOAT, avg_daily_trips BIGINT"
)
DRIVER_REQUESTS = schema_of(
    "driver_id BIGINT, event_timestamp TIMESTAMP, label_driver_reported_satisfaction BIGINT, "
    "val_to_add BIGINT, val_to_add_2 BIGINT"
)
STAT_PUSHES = schema_of(
    "driver_id BIGINT, event_timestamp TIMESTAMP, created TIMESTAMP, conv_rate FLOAT, "
    "acc_rate FLOAT, avg_daily_trips BIGINT, push_to STRING"
)
# Entries and exits seen by the door readers, paired by visit.
VISIT_EVENTS = schema_of(
    "visit_id BIGINT, event_ts TIMESTAMP, event_type STRING, student_id STRING, room_id STRING"
)
# Dean's-office tables.
STUDENT_ROSTER = schema_of(
    "student_id STRING, active BOOLEAN, faculty STRING, cohort_year INT, enrolled_on DATE"
)
STUDENT_WITHDRAWALS = schema_of("student_id STRING, withdrawn_on DATE, reason STRING")
ASSIGNMENT_WORK = schema_of(
    "work_id STRING, assignment_id STRING, student_id STRING, course_id STRING, "
    "due_at TIMESTAMP, submitted_at TIMESTAMP"
)
ROOM_TIMETABLE = schema_of(
    "slot_id BIGINT, room_id STRING, course_id STRING, slot_start TIMESTAMP, "
    "slot_end TIMESTAMP, capacity BIGINT"
)

INPUTS = {
    "lms_grades": LMS_GRADES,
    "lms_attendance": LMS_ATTENDANCE,
    "lms_responses": LMS_RESPONSES,
    "event_messages": EVENT_MESSAGES,
    "driver_stats": DRIVER_STATS,
    "driver_requests": DRIVER_REQUESTS,
    "stat_pushes": STAT_PUSHES,
    "student_roster": STUDENT_ROSTER,
    "assignment_work": ASSIGNMENT_WORK,
    "room_timetable": ROOM_TIMETABLE,
    "student_withdrawals": STUDENT_WITHDRAWALS,
    "visit_events": VISIT_EVENTS,
}

# Curated tables.
SILVER_GRADES = schema_of(
    "grade_id STRING, student_id STRING, course_id STRING, grade INT, graded_at TIMESTAMP, "
    "dt DATE, event_date DATE"
)
SILVER_ATTENDANCE = schema_of(
    "student_id STRING, course_id STRING, session_dt TIMESTAMP, attended BOOLEAN, dt DATE, "
    "event_date DATE"
)
STUDENT_FEATURES = schema_of(
    "student_id STRING, avg_grade_last_30d DOUBLE, grades_count_30d BIGINT, "
    "attendance_rate_30d DOUBLE, risk_score DOUBLE, event_ts TIMESTAMP"
)
CAMPUS_EVENTS = schema_of(
    "event_id STRING, event_ts TIMESTAMP, event_type STRING, student_id STRING, room_id STRING, "
    "topic_partition INT, msg_offset BIGINT, broker_ts TIMESTAMP, event_date DATE"
)
ROLLUP_5M = schema_of("event_time TIMESTAMP, room_id STRING, event_type STRING, cnt BIGINT")
QUALITY_REPORT = schema_of(
    "check STRING, target STRING, evaluated BIGINT, failed BIGINT, success BOOLEAN"
)
