"""Merging per-key aggregates from several sources.

Two ways are offered.  ``full_merge`` is the plain full outer equi-join; when
both sides were aggregated on the key, the sort-merge join reuses their hash
partitioning and adds no shuffle.  ``merge_by_key`` merges any number of
one-row-per-key frames with a single shuffle: the frames are stacked with
their missing columns as NULL and grouped on the key, which is cheaper than a
chain of full joins (each of which would re-shuffle its coalesced key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def full_merge(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer join on ``key`` with one merged key column.

    NULL keys never match, so a NULL-key row from each side stays separate.
    """
    return left.join(right, on=key, how="full")


def merge_by_key(frames: Sequence[DataFrame], key: str, drop_null_keys: bool = True) -> DataFrame:
    """Merge frames that each hold at most one row per ``key`` into one row per key.

    Columns other than the key must be distinct across frames.  A key missing
    from a frame gets NULL for that frame's columns.  NULL keys are dropped
    (they cannot be told apart once merged).
    """
    value_cols: list[str] = []
    for f in frames:
        value_cols += [c for c in f.columns if c != key]
    if len(set(value_cols)) != len(value_cols):
        raise ValueError("merge_by_key needs distinct value columns across frames")
    stacked = None
    for f in frames:
        part = f.where(F.col(key).isNotNull()) if drop_null_keys else f
        stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=True)
    # Each key has at most one non-NULL value per column, so max() picks it.
    return stacked.groupBy(key).agg(*[F.max(c).alias(c) for c in value_cols])
