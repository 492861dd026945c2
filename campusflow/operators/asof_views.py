"""Point-in-time features of several views in one pass.

Joining a training set with one view after another shuffles and sorts it once per
view.  Here the rows of all views are stacked with the entity rows and sorted
together; each entity takes the latest row of every view before it.  The views'
keys may differ as long as they share some: rows are dealt by the shared keys and
by time, and views with further keys are sorted within these parts.

As in ``operators.asof``, time is cut into buckets, so that a key holding many rows
is spread over many tasks.  What holds at the start of a bucket is carried in from
a summary with one row per key and bucket, which views with the same keys share.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_US = timedelta(microseconds=1)
_BEFORE, _ENTITY, _AFTER = 0, 1, 2


@dataclass(frozen=True)
class AsOfView:
    """Feature rows with their ``keys`` and time; of equally new rows, that with the greatest ``fields`` counts.

    ``ttl`` is how old a row may be (``None``: any age).  With ``strict``, a row
    counts only after its own time, else from that time on.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    ts: str
    fields: tuple[str, ...]
    ttl: timedelta | None = None
    strict: bool = False


def _bucket(ts: str, width: timedelta) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width // _US)).alias("_bucket")


def _stack(upper: DataFrame, lower: DataFrame) -> DataFrame:
    return upper.unionByName(lower, allowMissingColumns=True)


def _features(view: AsOfView, name: str, width: timedelta) -> DataFrame:
    """The view's rows that have keys and a time, their fields as the struct ``name``."""
    known = view.rows.dropna(subset=[*view.keys, view.ts])
    found = F.struct(F.col(view.ts).alias("_at"), *view.fields).alias(name)
    turn = F.lit(_AFTER if view.strict else _BEFORE).alias("_turn")
    return known.select(*view.keys, _bucket(view.ts, width), F.col(view.ts).alias("_ts"), turn, found)


def _carried_in(features: DataFrame, asking: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """For each key and bucket with entities, the latest row of every view in ``names`` from earlier buckets."""
    asked = asking.where(F.col("_ts").isNotNull()).select(*keys, "_bucket", "_turn")
    rows = _stack(features.select(*keys, "_bucket", "_turn", *names), asked)
    summary = rows.groupBy(*keys, "_bucket").agg(
        F.bool_or(F.col("_turn") == _ENTITY).alias("_asked"), *[F.max(name).alias(name) for name in names]
    )
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.withColumns({name: F.last(name, ignorenulls=True).over(earlier) for name in names})
    # Without a time, these rows sort before all others of their bucket.
    return carried.where("_asked").dropna("all", subset=names).select(*keys, "_bucket", F.lit(_BEFORE).alias("_turn"), *names)


def asof_views(entities: DataFrame, entity_ts: str, views: Sequence[AsOfView], bucket: timedelta = timedelta(days=7)) -> DataFrame:
    """All entity rows with the fields of every view as they stood at each row's time, NULL where there was none.

    Field names must be distinct across views and entity columns.  Any ``bucket``
    width gives the same result.
    """
    shared = [key for key in views[0].keys if all(key in view.keys for view in views)]
    if not shared:
        raise ValueError("the views need a key in common")
    keys = list(dict.fromkeys(key for view in views for key in view.keys))
    row = F.struct(*entities.columns).alias("_row")
    asking = entities.select(*keys, _bucket(entity_ts, bucket), F.col(entity_ts).alias("_ts"), F.lit(_ENTITY).alias("_turn"), row)
    stacked, names = asking, [f"_view{i}" for i in range(len(views))]
    views_of: dict[tuple[str, ...], dict[str, AsOfView]] = {}
    for name, view in zip(names, views):
        views_of.setdefault(view.keys, {})[name] = view
    for own, same in views_of.items():
        features = reduce(_stack, [_features(view, name, bucket) for name, view in same.items()])
        stacked = reduce(_stack, [stacked, features, _carried_in(features, asking, own, list(same))])
    # Fewer keys first: that way of dealing the rows also suits the views with more keys.
    for own in sorted(views_of, key=len):
        until = Window.partitionBy(*own, "_bucket").orderBy("_ts", "_turn", *views_of[own]).rowsBetween(Window.unboundedPreceding, 0)
        stacked = stacked.withColumns({f"{name}_found": F.last(name, ignorenulls=True).over(until) for name in views_of[own]})
    answered = stacked.where(F.col("_turn") == _ENTITY)
    features = []
    for name, view in zip(names, views):
        fresh = F.lit(True)
        if view.ttl is not None:
            fresh = F.col(f"{name}_found._at") >= F.col("_ts") - F.expr(f"INTERVAL {view.ttl // _US} MICROSECONDS")
        features += [F.when(fresh, F.col(f"{name}_found.{field}")).alias(field) for field in view.fields]
    return answered.select("_row.*", *features)
