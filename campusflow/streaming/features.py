"""Streaming feature jobs: pushes to the online table and online enrichment.

``start_push_stream`` applies a stream of pushed feature rows with
``foreachBatch``.  The latest-value fold keeps the greatest (event time,
creation time) per key, which does not depend on order, so a micro-batch does
not rewrite the online table: it writes only its own online pushes, reduced to
one row per key, as a delta folder ``online_deltas/batch_id=<n>`` (a replayed
batch overwrites its folder), and its offline pushes to the history the same
way.  ``read_online`` folds the last committed state with the later deltas,
and ``compact_online`` periodically folds deltas into a new state version, so
both the per-batch cost and the read cost stay bounded as the stream runs.

``start_online_lookup`` joins a stream of request rows to the online table,
held fixed for the run (a stream-static left join), into an exactly-once
file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from campusflow.operators.latest import fold_latest
from campusflow.plans.features import (
    DRIVER_HOURLY_STATS_FRESH,
    FeatureView,
    online_lookup,
    online_store,
    push_features,
)
from campusflow.sources import schemas
from campusflow.sources.tables import read_if_written
from campusflow.streaming.events import trigger


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _deltas_path(store_root: str) -> str:
    return f"{store_root.rstrip('/')}/online_deltas"


_DELTA_SCHEMA = T.StructType([*schemas.DRIVER_STATS.fields, T.StructField("batch_id", T.LongType())])


def apply_push_batch(store_root: str, view: FeatureView = DRIVER_HOURLY_STATS_FRESH):
    """A ``foreachBatch`` function writing one micro-batch of pushes as deltas (idempotent on replay)."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        online, offline = push_features(batch, None, view)
        online.write.mode("overwrite").parquet(f"{_deltas_path(store_root)}/batch_id={batch_id}")
        offline.write.mode("overwrite").parquet(f"{store_root.rstrip('/')}/pushed_history/batch_id={batch_id}")

    return apply


def _deltas_after(spark: SparkSession, store_root: str, after: int | None) -> DataFrame:
    # Batch folders up to ``after`` are already folded into the state; pruning skips them unread.
    deltas = read_if_written(spark, _deltas_path(store_root), _DELTA_SCHEMA)
    if deltas is None:  # no batch has been applied yet
        deltas = spark.createDataFrame([], _DELTA_SCHEMA)
    return deltas if after is None else deltas.where(F.col("batch_id") > F.lit(after))


def read_online(spark: SparkSession, store_root: str, view: FeatureView = DRIVER_HOURLY_STATS_FRESH) -> DataFrame:
    """The online table: the last committed state folded with every later delta."""
    store = online_store(spark, store_root)
    current = store.current()
    deltas = _deltas_after(spark, store_root, current.batch_id if current else None).drop("batch_id")
    base = store.read(current) if current is not None else None
    return fold_latest(base, deltas, view.keys, view.order)


def compact_online(
    spark: SparkSession, store_root: str, through_batch: int, view: FeatureView = DRIVER_HOURLY_STATS_FRESH
) -> None:
    """Fold the deltas of batches up to ``through_batch`` into a new state version."""
    store = online_store(spark, store_root)
    current = store.current()
    if current is not None and current.batch_id is not None and current.batch_id >= through_batch:
        return
    after = current.batch_id if current is not None else None
    deltas = _deltas_after(spark, store_root, after).where(F.col("batch_id") <= F.lit(through_batch))
    base = store.read(current) if current is not None else None
    store.commit(
        fold_latest(base, deltas.drop("batch_id"), view.keys, view.order), batch_id=through_batch, previous=current
    )


def start_push_stream(
    pushes: DataFrame, store_root: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Apply the push stream to the online table under ``store_root``."""
    writer = pushes.writeStream.foreachBatch(apply_push_batch(store_root)).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now).start()


def start_online_lookup(
    requests: DataFrame, online: DataFrame, out_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Enrich each arriving request row with the online features of its driver."""
    enriched = online_lookup(requests, online, DRIVER_HOURLY_STATS_FRESH)
    writer = (
        enriched.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return trigger(writer, available_now).start(out_path)


ONLINE_LOOKUP_SCHEMA = schemas.schema_of(
    "driver_id BIGINT, val_to_add BIGINT, val_to_add_2 BIGINT, conv_rate FLOAT, acc_rate FLOAT, avg_daily_trips BIGINT"
)


def read_lookups(spark: SparkSession, out_path: str) -> DataFrame:
    """Rows committed by the lookup sink."""
    return spark.read.schema(ONLINE_LOOKUP_SCHEMA).parquet(out_path)
