"""Room visits: how full rooms are, and whether students marked present were there.

Door readers give every stay a visit id.  A visit lasts from its earliest entry
to its latest exit; stays without either are left out, since nobody can say how
long they took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.operators.sizing import broadcast_if_small
from campusflow.plans.academic import silver_attendance
from campusflow.plans.campus import ENTERED, ROLLUP_WIDTH
from campusflow.session import use_utc
from campusflow.sources.tables import read_input

LEFT = "left_classroom"


def visit_times(events: DataFrame, *keys: str | Column) -> DataFrame:
    """First entry (``entered_at``) and last exit (``left_at``) per ``keys``; NULL where there was none.

    Events without a time or room, and of other kinds, don't count.
    """
    entered, left = (F.when(F.col("event_type") == kind, F.col("event_ts")) for kind in (ENTERED, LEFT))
    known = events.where(F.col("event_ts").isNotNull() & F.col("room_id").isNotNull() & F.col("event_type").isin(ENTERED, LEFT))
    return known.groupBy(*keys).agg(F.min(entered).alias("entered_at"), F.max(left).alias("left_at"))


def _stays(events: DataFrame) -> DataFrame:
    return visit_times(events, "visit_id", "room_id", "student_id")


def _visits(stays: DataFrame) -> DataFrame:
    whole = stays.groupBy("visit_id", "room_id").agg(F.min("entered_at").alias("entered_at"), F.max("left_at").alias("left_at"))
    return whole.where("left_at > entered_at")


def visits(events: DataFrame) -> DataFrame:
    """One row per visit (``visit_id``, ``room_id``) with the times between which its person was present."""
    return _visits(_stays(events))


def room_occupancy(events: DataFrame, width: str = ROLLUP_WIDTH) -> DataFrame:
    """People present at the start of each window and at its fullest moment, per room."""
    return occupancy(visit_moves(visits(events)), width)


def visit_moves(visits: DataFrame) -> DataFrame:
    """Arrivals and departures: ``people`` more or fewer in a room from the moment ``at`` on."""

    def move(at: str, people: int) -> Column:
        return F.struct(F.col(at).alias("at"), F.lit(people).alias("people"))

    return visits.select("room_id", F.inline(F.array(move("entered_at", 1), move("left_at", -1))))


def occupancy(moves: DataFrame, width: str = ROLLUP_WIDTH) -> DataFrame:
    """People present per room and window, from their arrivals and departures.

    These are summed up per moment and then per window.  Only these sums - one row per room and window - are carried
    from window to window, so a crowded room costs no more than others and a long
    visit isn't copied into every window it spans.
    """
    moments = moves.groupBy("room_id", F.window("at", width).start.alias("event_time"), "at").agg(F.sum("people").alias("people"))
    within = Window.partitionBy("room_id", "event_time").orderBy("at")
    opening = F.coalesce(F.sum(F.when(F.col("at") == F.col("event_time"), F.col("people"))), F.lit(0))
    changes = (
        moments.withColumn("level", F.sum("people").over(within))
        .groupBy("room_id", "event_time")
        .agg(F.sum("people").alias("net"), opening.alias("opening"), F.max("level").alias("top"))
    )
    by_time = Window.partitionBy("room_id").orderBy("event_time")
    before = F.coalesce(F.sum("net").over(by_time.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    carried = changes.withColumns({"before": before, "next": F.lead("event_time").over(by_time)})
    changing = carried.select(
        "event_time",
        "room_id",
        (F.col("before") + F.col("opening")).alias("people_at_start"),
        (F.col("before") + F.greatest("opening", "top")).alias("people_peak"),
    )
    # Windows in which nobody came or went, up to the next one with a change.
    step = F.expr(f"INTERVAL {width}")
    staying = F.col("before") + F.col("net")
    following = F.sequence(F.col("event_time") + step, F.col("next") - step, step)
    quiet = carried.where((staying > 0) & (F.col("event_time") + step < F.col("next"))).select(
        F.explode(following).alias("event_time"),
        "room_id",
        staying.alias("people_at_start"),
        staying.alias("people_peak"),
    )
    return changing.where("people_peak > 0").unionByName(quiet)


def _hours(start: Column, end: Column) -> Column:
    """Every hour that the time between ``start`` and ``end`` touches."""
    first, last = (F.date_trunc("hour", pick(start, end)) for pick in (F.least, F.greatest))
    return F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR")))


def slot_attendance(timetable: DataFrame, attendance: DataFrame, events: DataFrame) -> DataFrame:
    """Per class, the students marked present, those seen in its room, and those marked but never seen.

    Slots meet marks and visits by course or room and hour, so neither a large
    course nor a busy room is paired with every slot it ever had.
    """
    classes = timetable.where(F.col("course_id").isNotNull()).select("slot_id", "room_id", "course_id", "slot_start", "slot_end")
    hourly = broadcast_if_small(classes.select("*", _hours(F.col("slot_start"), F.col("slot_end")).alias("hour")))
    marks = attendance.where(F.col("attended") & F.col("student_id").isNotNull())
    marked = (
        marks.select("student_id", "course_id", "session_dt", F.date_trunc("hour", "session_dt").alias("hour"))
        .join(hourly.drop("room_id"), ["course_id", "hour"])
        .where("session_dt >= slot_start AND session_dt < slot_end")
        .select("slot_id", "student_id", F.lit(True).alias("marked"), F.lit(False).alias("present"))
    )
    stays = _stays(events)
    people = stays.where(F.col("student_id").isNotNull()).select("visit_id", "room_id", "student_id")
    present = (
        people.join(_visits(stays), ["visit_id", "room_id"])
        .select("room_id", "student_id", "entered_at", "left_at", _hours(F.col("entered_at"), F.col("left_at")).alias("hour"))
        .join(hourly.drop("course_id"), ["room_id", "hour"])
        .where("entered_at < slot_end AND left_at > slot_start")
        .select("slot_id", "student_id", F.lit(False).alias("marked"), F.lit(True).alias("present"))
    )
    students = marked.unionByName(present).groupBy("slot_id", "student_id").agg(F.max("marked").alias("marked"), F.max("present").alias("present"))
    counts = students.groupBy("slot_id").agg(
        F.count_if("marked").alias("marked"),
        F.count_if("present").alias("present"),
        F.count_if(F.col("marked") & F.col("present")).alias("confirmed"),
        F.count_if(F.col("marked") & ~F.col("present")).alias("unconfirmed"),
    )
    names = ["marked", "present", "confirmed", "unconfirmed"]
    return classes.drop("slot_end").join(counts, "slot_id", "left").fillna(0, names).select(
        "slot_id", "room_id", "course_id", "slot_start", *names
    )


def run_room_occupancy(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return room_occupancy(read_input(spark, root, "visit_events"))


def run_slot_attendance(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    attendance = silver_attendance(read_input(spark, root, "lms_attendance"))
    return slot_attendance(read_input(spark, root, "room_timetable"), attendance, read_input(spark, root, "visit_events"))
