"""Latest-value tables: one current row per entity key.

A row replaces the stored one only when it is newer by (event time, creation
time), so late or replayed rows can be folded in any order and any number of
times with the same result.  The fold is an associative, idempotent ``max``,
which is what lets incremental runs, pushes and streaming micro-batches all
share it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from campusflow.operators.dedup import keep_greatest


def latest_per_key(rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the greatest ``order_by`` (NULLs last); full-row ties resolve deterministically."""
    return keep_greatest(rows, keys, order_by)


def fold_latest(
    current: DataFrame | None, updates: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """The latest-value table after folding ``updates`` into ``current`` (``None`` for an empty table)."""
    cols = current.columns if current is not None else updates.columns
    merged = updates.select(*cols) if current is None else current.unionByName(updates.select(*cols))
    return latest_per_key(merged, keys, order_by)
