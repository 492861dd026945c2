"""Scores computed from student features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dropout-risk rule of the gold student table: thresholds and the three levels.
LOW_GRADE_THRESHOLD = 3.0
LOW_ATTENDANCE_THRESHOLD = 0.6
RISK_LOW_GRADE = 0.8
RISK_LOW_ATTENDANCE = 0.6
RISK_BASE = 0.2


def dropout_risk(avg_grade: Column | str, attendance_rate: Column | str) -> Column:
    """First matching rule wins: low grade average, then low attendance, else base risk.

    Comparisons with NULL are not true, so missing data falls through to the
    next rule and never raises the risk.  The thresholds are strict.
    """
    g = F.col(avg_grade) if isinstance(avg_grade, str) else avg_grade
    a = F.col(attendance_rate) if isinstance(attendance_rate, str) else attendance_rate
    return (
        F.when(g < LOW_GRADE_THRESHOLD, F.lit(RISK_LOW_GRADE))
        .when(a < LOW_ATTENDANCE_THRESHOLD, F.lit(RISK_LOW_ATTENDANCE))
        .otherwise(F.lit(RISK_BASE))
    )


def capped_ratio(count: Column, target: float) -> Column:
    """``min(count / target, 1)`` as a double."""
    return F.least(count.cast("double") / F.lit(float(target)), F.lit(1.0))
