"""Time-bucket aggregation for batch and streaming event frames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tumbling_counts(
    events: DataFrame,
    ts_col: str,
    width: str,
    keys: Sequence[str],
    time_col: str = "event_time",
    count_col: str = "cnt",
) -> DataFrame:
    """Count events per epoch-aligned ``[start, start + width)`` window and ``keys``.

    ``time_col`` is the window start.  The same plan runs on a streaming
    frame (with a watermark on ``ts_col``) and on a batch frame; partial counts
    are combined before the shuffle, so a busy room costs no more than a quiet one.
    """
    return (
        events.groupBy(F.window(ts_col, width).alias("_w"), *keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .select(F.col("_w.start").alias(time_col), *keys, count_col)
    )
