"""Time expressions: ISO-8601 parsing, trailing cut-offs and buckets.

Every campus time is an instant.  Text arrives as ISO-8601 with an explicit
offset (``Z`` or ``+hh:mm``); anything else - missing offsets, day-first dates,
``n/a``, impossible months - is treated as unknown (NULL) rather than guessed.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nominal "now" the campus tables are centred on; jobs take as_of as a
# parameter and default to it so results are reproducible.
DEFAULT_AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)

# Date, 'T', time, optional fraction and a mandatory offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"


def parse_instant(text: Column | str) -> Column:
    """ISO-8601 text with an offset to a UTC timestamp; NULL when it is not one."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(ISO_INSTANT_PATTERN), c.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp (the session zone is UTC)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def instant(value: datetime) -> Column:
    """A timestamp literal for an aware (or UTC-naive) datetime."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")


def cutoff(as_of: datetime, span: timedelta) -> Column:
    """``as_of - span`` as a timestamp literal, folded to a constant by the optimizer."""
    return instant(as_of - span)


def since(ts: Column | str, as_of: datetime, span: timedelta, until: datetime | None = None) -> Column:
    """Trailing-window predicate ``ts >= as_of - span``.

    There is no upper bound unless ``until`` is given (``ts < until``), which
    backfills use so later rows never leak into a past snapshot.  A NULL time
    never qualifies.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    cond = c >= cutoff(as_of, span)
    if until is not None:
        cond = cond & (c < instant(until))
    return cond


def format_instant(ts: Column | str) -> Column:
    """UTC text with six fraction digits and an explicit ``+00:00`` offset."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def day_range(first: datetime, last: datetime) -> list[datetime]:
    """Midnights from ``first`` to ``last`` inclusive (a short parameter list, not data)."""
    days = []
    d = first
    while d <= last:
        days.append(d)
        d += timedelta(days=1)
    return days
