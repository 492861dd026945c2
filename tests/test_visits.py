"""Room visits: occupancy and the attendance audit."""

from datetime import datetime, timedelta, timezone

import pytest

from campusflow.plans import visits
from campusflow.session import use_utc
from campusflow.sources import schemas
from tests.compare import assert_matches_sql
from tests.conftest import data_root

JOBS = {"room_occupancy_5m": visits.run_room_occupancy, "slot_attendance_audit": visits.run_slot_attendance}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, name, scale):
    root = data_root(scale)
    assert_matches_sql(JOBS[name](spark, root), root, name)


def test_people_present_between_changes(spark):
    use_utc(spark)
    noon = datetime(2024, 1, 24, 12, tzinfo=timezone.utc)

    def visit(number, start, end):
        return [
            (number, noon + timedelta(minutes=start), "entered_classroom", "s", "r"),
            (number, noon + timedelta(minutes=end), "left_classroom", "s", "r"),
        ]

    # The second person leaves in the moment in which the third arrives; the fourth never entered.
    rows = visit(1, 0, 20) + visit(2, 1, 3) + visit(3, 3, 4) + visit(4, 1, 2)[1:]
    found = visits.room_occupancy(spark.createDataFrame(rows, schemas.VISIT_EVENTS)).orderBy("event_time").collect()
    minutes = [(int((r.event_time.replace(tzinfo=timezone.utc) - noon).total_seconds() // 60), r.people_at_start, r.people_peak) for r in found]
    assert minutes == [(0, 1, 2), (5, 1, 1), (10, 1, 1), (15, 1, 1)]
