"""Point-in-time (as-of) join with a time-to-live.

Each entity row receives the feature row of the same key with the greatest
feature time in ``[entity time - ttl, entity time]`` (ties broken by the
latest creation time, then by the greatest feature values).  Spark has no
as-of join on DataFrames, and a range join would pair every entity row with
every feature row of its key, so the join is expressed as a sort:

1. Time is cut into buckets (by default 1/24 of the TTL).  Every row goes to
   the bucket of its own time, so one sort group holds one key's rows of one
   bucket only - a key holding a large share of all rows is spread over as
   many tasks as it has buckets.
2. An entity early in its bucket may need a feature from an earlier bucket.
   For that, each (key, bucket) that holds features is reduced to its latest
   feature (a map-side-combined aggregate), and a running ``last`` over these
   small summaries gives, for each (key, bucket) that holds entities, the
   latest feature before the bucket: its *carry-in*.  The summaries have at
   most one row per key and bucket, so this step stays small for any key.
3. Entity rows, feature rows and carry-in rows are stacked and sorted per
   (key, bucket) by time, with features before entities at equal times; each
   entity takes the running ``last`` non-NULL feature struct.  The whole
   struct is carried, so a NULL feature value is never filled from an older
   row.
4. A match older than the TTL is masked to NULL.

Every entity row is kept, repeats included; feature rows with a NULL key or
time never match.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TS, _KIND, _CREATED, _FEAT, _ROW, _BUCKET, _MATCH, _CARRY = (
    "__ts", "__kind", "__created", "__feat", "__row", "__bucket", "__match", "__carry"
)
_FEATURE_TS = "__feature_ts"
_FEATURE, _ENTITY = 0, 1
_MARKER, _SUMMARY = 0, 1
BUCKETS_PER_TTL = 24


def asof_join(
    entities: DataFrame,
    features: DataFrame,
    keys: Sequence[str],
    entity_ts: str,
    feature_ts: str,
    ttl: timedelta,
    feature_cols: Sequence[str],
    created: str | None = None,
    feature_ts_alias: str | None = None,
    bucket: timedelta | None = None,
) -> DataFrame:
    """Entity columns plus ``feature_cols`` valid at each entity row's own time.

    ``feature_ts_alias`` optionally adds the matched feature time as a column.
    ``bucket`` is the width of the sort buckets (default ``ttl / 24``); any
    positive width gives the same result.
    """
    keys = list(keys)
    feature_cols = list(feature_cols)
    one_us = timedelta(microseconds=1)
    ttl_us = int(ttl / one_us)
    width_us = int((bucket if bucket is not None else ttl / BUCKETS_PER_TTL) / one_us)
    if ttl_us <= 0 or width_us <= 0:
        raise ValueError("ttl and bucket width must be positive")

    def bucket_of(ts: F.Column) -> F.Column:
        return F.floor(F.unix_micros(ts) / F.lit(width_us))

    no_ts = F.lit(None).cast(T.TimestampType())
    feat_struct = F.struct(F.col(feature_ts).alias(_FEATURE_TS), *[F.col(c) for c in feature_cols])
    row_struct = F.struct(*[F.col(c) for c in entities.columns])
    feat_type = features.select(feat_struct.alias(_FEAT)).schema[_FEAT].dataType
    row_type = entities.select(row_struct.alias(_ROW)).schema[_ROW].dataType

    feats = features.where(F.col(feature_ts).isNotNull())
    for k in keys:
        feats = feats.where(F.col(k).isNotNull())
    feats = feats.select(
        *keys,
        F.col(feature_ts).alias(_TS),
        F.lit(_FEATURE).alias(_KIND),
        (F.col(created) if created else no_ts).alias(_CREATED),
        feat_struct.alias(_FEAT),
        F.lit(None).cast(row_type).alias(_ROW),
        bucket_of(F.col(feature_ts)).alias(_BUCKET),
    )
    ents = entities.select(
        *keys,
        F.col(entity_ts).alias(_TS),
        F.lit(_ENTITY).alias(_KIND),
        no_ts.alias(_CREATED),
        F.lit(None).cast(feat_type).alias(_FEAT),
        row_struct.alias(_ROW),
        bucket_of(F.col(entity_ts)).alias(_BUCKET),
    )

    # Latest feature of each (key, bucket), in the same order the main sort uses.
    order_struct = F.struct(F.col(_TS), F.col(_CREATED), F.col(_FEAT))
    summary = feats.groupBy(*keys, _BUCKET).agg(F.max(order_struct).alias(_CARRY)).withColumn(
        _KIND, F.lit(_SUMMARY)
    )
    markers = (
        ents.where(F.col(_TS).isNotNull())
        .select(*keys, _BUCKET)
        .distinct()
        .select(*keys, _BUCKET, F.lit(None).cast(summary.schema[_CARRY].dataType).alias(_CARRY), F.lit(_MARKER).alias(_KIND))
    )
    # A marker sorts before the summary of its own bucket, so it only sees earlier buckets.
    before = (
        Window.partitionBy(*keys)
        .orderBy(_BUCKET, _KIND)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carry_in = (
        markers.unionByName(summary)
        .withColumn(_CARRY, F.last(_CARRY, ignorenulls=True).over(before))
        .where((F.col(_KIND) == _MARKER) & F.col(_CARRY).isNotNull())
        .select(
            *keys,
            F.col(f"{_CARRY}.{_TS}").alias(_TS),
            F.lit(_FEATURE).alias(_KIND),
            F.col(f"{_CARRY}.{_CREATED}").alias(_CREATED),
            F.col(f"{_CARRY}.{_FEAT}").alias(_FEAT),
            F.lit(None).cast(row_type).alias(_ROW),
            _BUCKET,
        )
    )

    w = (
        Window.partitionBy(*keys, _BUCKET)
        .orderBy(_TS, _KIND, _CREATED, _FEAT)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    stacked = ents.unionByName(feats).unionByName(carry_in)
    matched = stacked.withColumn(_MATCH, F.last(_FEAT, ignorenulls=True).over(w)).where(F.col(_KIND) == _ENTITY)
    hit = F.col(f"{_MATCH}.{_FEATURE_TS}") >= F.col(_TS) - F.expr(f"INTERVAL {ttl_us} MICROSECONDS")
    return matched.select(
        *[F.col(f"{_ROW}.{c}").alias(c) for c in entities.columns],
        *[F.when(hit, F.col(f"{_MATCH}.{c}")).alias(c) for c in feature_cols],
        *([F.when(hit, F.col(f"{_MATCH}.{_FEATURE_TS}")).alias(feature_ts_alias)] if feature_ts_alias else []),
    )
