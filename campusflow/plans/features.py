"""Feature retrieval and serving.

Feature views describe a source table: entity keys, the event-time column,
an optional creation-time column, typed fields and a time-to-live (TTL).
From them the module builds

- training sets: every entity row gets the features valid at its own time
  (``historical_features``, a point-in-time join);
- scoring sets: the latest features within the TTL at one instant
  (``scoring_features``);
- request-time features computed from stored features plus values sent with
  the request (``conv_rate_plus_vals`` natively, ``apply_transform`` for a
  user's pandas function);
- named bundles of the above (``FeatureService``);
- the online latest-value table, maintained by incremental runs
  (``materialize_incremental``) and by pushes of fresh rows
  (``push_features``), and bulk lookups against it (``online_lookup``);
- a log of served values (``log_features``).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.functions.timestamps import DEFAULT_AS_OF, day_range, instant, utc_date
from campusflow.operators.asof import asof_join
from campusflow.operators.latest import fold_latest, latest_per_key
from campusflow.plans import academic
from campusflow.session import run_dir, use_utc
from campusflow.sources import schemas
from campusflow.sources.tables import append_table, read_input
from campusflow.sources.versioned import Version, VersionedTable

# --------------------------------------------------------------------------- definitions


@dataclass(frozen=True)
class FeatureView:
    """A typed projection of a feature source with a time-to-live."""

    name: str
    keys: tuple[str, ...]
    timestamp: str
    fields: tuple[tuple[str, str], ...]
    ttl: timedelta
    created: str | None = None

    @property
    def field_names(self) -> list[str]:
        return [f for f, _ in self.fields]

    def project(self, source: DataFrame) -> DataFrame:
        """Keys, times and the declared fields cast to their served types."""
        cols = [F.col(k) for k in self.keys] + [F.col(self.timestamp)]
        if self.created:
            cols.append(F.col(self.created))
        cols += [F.col(f).cast(t).alias(f) for f, t in self.fields]
        return source.select(*cols)

    @property
    def order(self) -> list[str]:
        """Recency order of rows: event time, then creation time."""
        return [self.timestamp] + ([self.created] if self.created else [])


@dataclass(frozen=True)
class RequestTransform:
    """Features computed at request time from stored features and request values."""

    name: str
    inputs: tuple[str, ...]
    outputs: tuple[str, ...]
    apply: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FeatureService:
    """A named bundle: some fields of one view plus a request-time transform."""

    name: str
    view: FeatureView
    fields: tuple[str, ...]
    transform: RequestTransform | None = None

    @property
    def fetched_fields(self) -> list[str]:
        """View fields to retrieve: the requested ones plus the transform's inputs."""
        need = list(self.fields)
        if self.transform:
            need += [f for f in self.transform.inputs if f not in need]
        return [f for f in self.view.field_names if f in need]


_DRIVER_FIELDS = (("conv_rate", "float"), ("acc_rate", "float"), ("avg_daily_trips", "bigint"))
# Hourly driver statistics (batch source) and the same view fed by pushes.
DRIVER_HOURLY_STATS = FeatureView(
    "driver_hourly_stats", ("driver_id",), "event_timestamp", _DRIVER_FIELDS, timedelta(days=1), "created"
)
DRIVER_HOURLY_STATS_FRESH = FeatureView(
    "driver_hourly_stats_fresh", ("driver_id",), "event_timestamp", _DRIVER_FIELDS, timedelta(days=1), "created"
)
# The gold student table as a served view.
STUDENT_FEATURES_V1 = FeatureView(
    "student_features_v1",
    ("student_id",),
    "event_ts",
    (
        ("avg_grade_last_30d", "float"),
        ("attendance_rate_30d", "float"),
        ("grades_count_30d", "bigint"),
        ("risk_score", "float"),
    ),
    timedelta(days=2),
)
REQUEST_FIELDS = ("val_to_add", "val_to_add_2")


def conv_rate_plus_vals(df: DataFrame) -> DataFrame:
    """``conv_rate`` plus each request value, in double precision from the exact 32-bit rate."""
    rate = F.col("conv_rate").cast("double")
    return df.withColumns(
        {
            "conv_rate_plus_val1": rate + F.col("val_to_add").cast("double"),
            "conv_rate_plus_val2": rate + F.col("val_to_add_2").cast("double"),
        }
    )


TRANSFORMED_CONV_RATE = RequestTransform(
    "transformed_conv_rate", ("conv_rate",), ("conv_rate_plus_val1", "conv_rate_plus_val2"), conv_rate_plus_vals
)
DRIVER_ACTIVITY_V1 = FeatureService("driver_activity_v1", DRIVER_HOURLY_STATS, ("conv_rate",), TRANSFORMED_CONV_RATE)
DRIVER_ACTIVITY_V2 = FeatureService(
    "driver_activity_v2", DRIVER_HOURLY_STATS, ("conv_rate", "acc_rate", "avg_daily_trips"), TRANSFORMED_CONV_RATE
)
DRIVER_ACTIVITY_V3 = FeatureService(
    "driver_activity_v3", DRIVER_HOURLY_STATS_FRESH, ("conv_rate", "acc_rate", "avg_daily_trips"),
    TRANSFORMED_CONV_RATE,
)

# --------------------------------------------------------------------------- offline retrieval


def historical_features(
    entities: DataFrame,
    view: FeatureView,
    source: DataFrame,
    fields: Sequence[str] | None = None,
    entity_ts: str | None = None,
) -> DataFrame:
    """Training rows: each entity row with the view's features valid at its own time.

    Only the part of the source that the entity rows' times can reach is read.
    """
    fields = list(fields) if fields is not None else view.field_names
    entity_ts = entity_ts or view.timestamp
    first, last = entities.agg(F.unix_micros(F.min(entity_ts)), F.unix_micros(F.max(entity_ts))).first()
    if first is not None:
        reach = (F.timestamp_micros(F.lit(first - view.ttl // timedelta(microseconds=1))), F.timestamp_micros(F.lit(last)))
        source = source.where(F.col(view.timestamp).between(*reach))
    return asof_join(
        entities,
        view.project(source),
        view.keys,
        entity_ts,
        view.timestamp,
        view.ttl,
        fields,
        created=view.created,
    )


def scoring_features(
    keys: DataFrame,
    view: FeatureView,
    source: DataFrame,
    as_of: datetime = DEFAULT_AS_OF,
    fields: Sequence[str] | None = None,
    feature_ts_alias: str | None = None,
) -> DataFrame:
    """For each row of ``keys``, the newest feature row in ``[as_of - ttl, as_of]`` (NULLs when none)."""
    fields = list(fields) if fields is not None else view.field_names
    ts = F.col(view.timestamp)
    window = view.project(source).where((ts >= instant(as_of - view.ttl)) & (ts <= instant(as_of)))
    latest = latest_per_key(window, view.keys, view.order).select(
        *view.keys,
        *([F.col(view.timestamp).alias(feature_ts_alias)] if feature_ts_alias else []),
        *fields,
    )
    return keys.join(latest, list(view.keys), "left")


def apply_transform(
    df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], inputs: Sequence[str], output: T.StructType
) -> DataFrame:
    """Append the ``output`` columns that a user's pandas function makes of the ``inputs`` columns.

    ``fn`` gets a frame of the inputs and returns one of the outputs for the same
    rows.  The other columns stay in Spark, so they keep their exact values.
    """
    made = F.pandas_udf(fn, output)(F.struct(*inputs))
    return df.select("*", made.alias("_made")).select(*df.columns, "_made.*")


ACCEPTED_TRIPS = T.StructType(
    [T.StructField("accepted_trips", T.DoubleType()), T.StructField("trip_level", T.StringType())]
)


def accepted_trips(stats: pd.DataFrame) -> pd.DataFrame:
    """Trips a driver accepts per day, and whether that is low, medium or high."""
    trips = stats["avg_daily_trips"].astype("float64") * stats["acc_rate"].astype("float64")
    level = pd.cut(trips, [float("-inf"), 100, 500, float("inf")], labels=["low", "medium", "high"])
    return pd.DataFrame({"accepted_trips": trips, "trip_level": level.astype(object).where(trips.notna(), None)})


def retrieve_training(entities: DataFrame, service: FeatureService, source: DataFrame) -> DataFrame:
    """A feature service's training set: entity columns, requested fields, transform outputs."""
    fetched = historical_features(entities, service.view, source, service.fetched_fields)
    return _finish(fetched, entities.columns, service)


def _finish(fetched: DataFrame, entity_cols: Sequence[str], service: FeatureService) -> DataFrame:
    out = service.transform.apply(fetched) if service.transform else fetched
    extra = list(service.transform.outputs) if service.transform else []
    return out.select(*entity_cols, *service.fields, *extra)


# --------------------------------------------------------------------------- features by reference

TRANSFORMED_CONV_RATE_FRESH = RequestTransform(
    "transformed_conv_rate_fresh", TRANSFORMED_CONV_RATE.inputs, TRANSFORMED_CONV_RATE.outputs, conv_rate_plus_vals
)


def features_by_reference(
    entities: DataFrame,
    references: Sequence[str],
    fetch: Callable[[DataFrame, str, list[str]], DataFrame],
    transforms: Mapping[str, tuple[RequestTransform, str]] | None = None,
) -> DataFrame:
    """Entity rows with one column ``view__field`` per reference ``view:field``, in the order given.

    ``fetch`` adds the named fields of one stored view to rows: a point-in-time
    join for training sets, a lookup of current values for serving.
    ``transforms`` names request-time views, each with the stored view that
    provides its inputs.  Each stored view is fetched once.
    """
    asked = [tuple(reference.split(":", 1)) for reference in references]
    transforms = transforms or {}
    stored: dict[str, list[str]] = {}
    for view, field in asked:
        source, fields = (transforms[view][1], transforms[view][0].inputs) if view in transforms else (view, (field,))
        known = stored.setdefault(source, [])
        known += [f for f in fields if f not in known]
    rows = entities
    for view, fields in stored.items():
        rows = fetch(rows, view, fields).withColumnsRenamed({f: f"{view}__{f}" for f in fields})
    for view in dict.fromkeys(view for view, _ in asked if view in transforms):
        transform, source = transforms[view]
        given = rows.withColumns({f: F.col(f"{source}__{f}") for f in transform.inputs})
        rows = transform.apply(given).drop(*transform.inputs).withColumnsRenamed({f: f"{view}__{f}" for f in transform.outputs})
    return rows.select(*entities.columns, *[f"{view}__{field}" for view, field in asked])


# --------------------------------------------------------------------------- online table


ONLINE_SCHEMA = schemas.DRIVER_STATS


def online_store(spark: SparkSession, root: str, schema: T.StructType = ONLINE_SCHEMA) -> VersionedTable:
    """The versioned latest-value table under ``root``."""
    return VersionedTable(spark, f"{root.rstrip('/')}/online", schema)


def materialize_incremental(
    spark: SparkSession,
    history: DataFrame,
    store: VersionedTable,
    view: FeatureView,
    end: datetime,
    current: Version | None | bool = True,
) -> Version:
    """Fold history rows since the previous run's end into the latest-value table.

    The first run starts one TTL before ``end``.  Each run reads rows with
    ``start <= event time <= end``, folds them into the current state, writes
    the new state to a new location and records ``end`` as the next start.
    ``current`` is the table's latest version when the caller already knows it
    (``None`` for an empty table); by default the commit log is read.
    """
    if current is True:
        current = store.current()
    start = current.run_end if current is not None else end - view.ttl
    ts = F.col(view.timestamp)
    rows = view.project(history).where((ts >= instant(start)) & (ts <= instant(end)))
    state = store.read(current) if current is not None else None
    new_state = fold_latest(state, rows, view.keys, view.order)
    return store.commit(new_state, run_start=start, run_end=end, previous=current)


PUSH_ONLINE = ("online", "online_and_offline")
PUSH_OFFLINE = ("offline", "online_and_offline")


def push_features(
    pushes: DataFrame,
    online: DataFrame | None,
    view: FeatureView,
) -> tuple[DataFrame, DataFrame]:
    """Split pushed rows into (new online table, rows to append to the offline history).

    Online pushes are folded into the latest-value table, so a push older than
    the stored value changes nothing; offline pushes go to history without
    their ``push_to`` marker.
    """
    cols = [*view.keys, view.timestamp, *([view.created] if view.created else []), *view.field_names]
    to_online = pushes.where(F.col("push_to").isin(*PUSH_ONLINE)).select(*cols)
    to_offline = pushes.where(F.col("push_to").isin(*PUSH_OFFLINE)).select(*cols)
    return fold_latest(online, to_online, view.keys, view.order), to_offline


def online_lookup(entities: DataFrame, online: DataFrame, view: FeatureView, fields: Sequence[str] | None = None) -> DataFrame:
    """Add each entity's current online features (NULL when it has none); no TTL applies."""
    fields = list(fields) if fields is not None else view.field_names
    return entities.join(online.select(*view.keys, *fields), list(view.keys), "left")


def log_features(served: DataFrame, service: FeatureService, path: str, as_of: datetime, run_id: str) -> None:
    """Append served rows with the service name and log time, partitioned by log date."""
    logged = served.withColumns(
        {
            "feature_service": F.lit(service.name),
            "log_ts": instant(as_of),
            "log_run": F.lit(run_id),
        }
    ).withColumn("log_date", utc_date("log_ts"))
    append_table(logged, path, partition_by=["log_date"])


# --------------------------------------------------------------------------- jobs


def _stats(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "driver_stats")


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "driver_requests")


def run_historical_features(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return historical_features(_requests(spark, root), DRIVER_HOURLY_STATS, _stats(spark, root))


def run_scoring_features(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    use_utc(spark)
    drivers = _requests(spark, root).select("driver_id").distinct()
    scored = scoring_features(drivers, DRIVER_HOURLY_STATS, _stats(spark, root), as_of)
    return scored.select(
        "driver_id", instant(as_of).alias("event_timestamp"), *DRIVER_HOURLY_STATS.field_names
    )


def run_training_features_after_push(spark: SparkSession, root: str) -> DataFrame:
    """The training set over a history to which the offline pushes were appended."""
    use_utc(spark)
    path = f"{run_dir(spark, 'training_features_after_push')}/pushed_history"
    view = DRIVER_HOURLY_STATS
    append_table(push_features(read_input(spark, root, "stat_pushes"), None, view)[1], path)
    pushed = spark.read.schema(schemas.DRIVER_STATS).parquet(path)
    return historical_features(_requests(spark, root), view, _stats(spark, root).unionByName(pushed))


def run_on_demand_transform(spark: SparkSession, root: str) -> DataFrame:
    return conv_rate_plus_vals(run_historical_features(spark, root))


def run_python_transform(spark: SparkSession, root: str) -> DataFrame:
    """Accepted trips per request, by a user-supplied pandas function over the training set."""
    stats = run_historical_features(spark, root)
    return apply_transform(stats, accepted_trips, ["avg_daily_trips", "acc_rate"], ACCEPTED_TRIPS)


def run_feature_service_v1(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return retrieve_training(_requests(spark, root), DRIVER_ACTIVITY_V1, _stats(spark, root))


def run_feature_service_v2(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return retrieve_training(_requests(spark, root), DRIVER_ACTIVITY_V2, _stats(spark, root))


MATERIALIZE_FIRST_END = datetime(2024, 1, 18, tzinfo=timezone.utc)
MATERIALIZE_LAST_END = datetime(2024, 1, 31, tzinfo=timezone.utc)


def run_materialize_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Daily incremental runs ending 2024-01-18 .. 2024-01-31; returns the final latest-value table."""
    use_utc(spark)
    store = online_store(spark, run_dir(spark, "materialize_incremental"))
    history = _stats(spark, root)
    last = store.current()
    for end in day_range(MATERIALIZE_FIRST_END, MATERIALIZE_LAST_END):
        last = materialize_incremental(spark, history, store, DRIVER_HOURLY_STATS, end, current=last)
    return store.read(last)


def seed_online(store: VersionedTable, history: DataFrame, view: FeatureView = DRIVER_HOURLY_STATS_FRESH) -> Version:
    """Start an empty online table from the latest history row per key (greatest event, then creation time)."""
    current = store.current()
    if current is not None:
        return current
    return store.commit(latest_per_key(view.project(history), view.keys, view.order), previous=None)


def apply_pushes(spark: SparkSession, root: str, pushes: DataFrame, store_root: str) -> DataFrame:
    """Start the online table from the latest history rows, then apply ``pushes``.

    Offline pushes are appended to ``<store_root>/pushed_history``; the new
    online state is written to a new location.  Returns the online table.
    """
    store = online_store(spark, store_root)
    view = DRIVER_HOURLY_STATS_FRESH
    current = seed_online(store, _stats(spark, root), view)
    online, offline = push_features(pushes, store.read(current), view)
    append_table(offline, f"{store_root.rstrip('/')}/pushed_history")
    return store.read(store.commit(online, previous=current))


def run_push_features(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return apply_pushes(spark, root, read_input(spark, root, "stat_pushes"), run_dir(spark, "push_features"))


def _online_rows(spark: SparkSession, root: str) -> DataFrame:
    return _requests(spark, root).select("driver_id", *REQUEST_FIELDS)


def run_online_lookup(spark: SparkSession, root: str) -> DataFrame:
    online = run_push_features(spark, root)
    return online_lookup(_online_rows(spark, root), online, DRIVER_HOURLY_STATS_FRESH)


def run_feature_service_v3(spark: SparkSession, root: str) -> DataFrame:
    online = run_push_features(spark, root)
    service = DRIVER_ACTIVITY_V3
    fetched = online_lookup(_online_rows(spark, root), online, service.view, service.fetched_fields)
    return _finish(fetched, ["driver_id", *REQUEST_FIELDS], service)


ONLINE_REFERENCES = (
    "driver_hourly_stats:acc_rate",
    "transformed_conv_rate:conv_rate_plus_val1",
    "transformed_conv_rate:conv_rate_plus_val2",
    "driver_hourly_stats_fresh:conv_rate",
    "driver_hourly_stats_fresh:acc_rate",
    "driver_hourly_stats_fresh:avg_daily_trips",
    "transformed_conv_rate_fresh:conv_rate_plus_val1",
    "transformed_conv_rate_fresh:conv_rate_plus_val2",
)


def run_online_features_by_reference(
    spark: SparkSession, root: str, references: Sequence[str] = ONLINE_REFERENCES
) -> DataFrame:
    """Current features of the stored and the pushed view and their transforms, in one call."""
    use_utc(spark)
    batch, fresh = DRIVER_HOURLY_STATS, DRIVER_HOURLY_STATS_FRESH
    tables = {
        batch.name: (batch, latest_per_key(batch.project(_stats(spark, root)), batch.keys, batch.order)),
        fresh.name: (fresh, run_push_features(spark, root)),
    }

    def current(rows: DataFrame, name: str, fields: list[str]) -> DataFrame:
        view, table = tables[name]
        return online_lookup(rows, table, view, fields)

    transforms = {
        t.name: (t, view.name) for t, view in ((TRANSFORMED_CONV_RATE, batch), (TRANSFORMED_CONV_RATE_FRESH, fresh))
    }
    return features_by_reference(_online_rows(spark, root), references, current, transforms)


LOG_SCHEMA = T.StructType(
    [
        *[f for f in schemas.DRIVER_REQUESTS.fields],
        T.StructField("conv_rate", T.FloatType()),
        T.StructField("conv_rate_plus_val1", T.DoubleType()),
        T.StructField("conv_rate_plus_val2", T.DoubleType()),
        T.StructField("feature_service", T.StringType()),
        T.StructField("log_ts", T.TimestampType()),
        T.StructField("log_run", T.StringType()),
        T.StructField("log_date", T.DateType()),
    ]
)


def run_feature_logging(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Serve the first bundle, append it to the dated log and return this run's log rows."""
    use_utc(spark)
    folder = run_dir(spark, "feature_logging")
    run_id = folder.rsplit("/", 1)[-1]
    path = f"{folder}/feature_logs"
    served = retrieve_training(_requests(spark, root), DRIVER_ACTIVITY_V1, _stats(spark, root))
    log_features(served, DRIVER_ACTIVITY_V1, path, as_of, run_id)
    logged = spark.read.schema(LOG_SCHEMA).parquet(path).where(F.col("log_run") == F.lit(run_id))
    return logged.drop("log_run")


# --------------------------------------------------------------------------- student view

STUDENT_TRAINING_DAYS = day_range(datetime(2024, 1, 25, 12, tzinfo=timezone.utc), datetime(2024, 1, 31, 12, tzinfo=timezone.utc))


def student_training_rows(roster: DataFrame, times: Sequence[datetime] = STUDENT_TRAINING_DAYS) -> DataFrame:
    """Every active student at each of the given times, as ``entity_ts``."""
    return roster.where(F.col("active")).select(
        "student_id", F.explode(F.array(*[instant(t) for t in times])).alias("entity_ts")
    )


def _midnight_on_or_after(t: datetime) -> datetime:
    day = t.replace(hour=0, minute=0, second=0, microsecond=0)
    return day if day == t else day + timedelta(days=1)


def student_history(spark: SparkSession, root: str, earliest: datetime, latest: datetime) -> DataFrame:
    """Daily gold snapshots, served types, of the days in ``[earliest, latest]``.

    Only snapshots a lookup can match are built, so a week of training rows
    needs nine snapshots, not thirty.
    """
    first = _midnight_on_or_after(earliest)
    last = latest.replace(hour=0, minute=0, second=0, microsecond=0)
    use_utc(spark)
    history = academic.feature_backfill(
        academic.silver_grades(read_input(spark, root, "lms_grades")),
        academic.silver_attendance(read_input(spark, root, "lms_attendance")),
        first,
        last,
    )
    return academic.student_feature_view(history)


def run_student_historical_features(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    rows = student_training_rows(read_input(spark, root, "student_roster"))
    history = student_history(
        spark, root, min(STUDENT_TRAINING_DAYS) - STUDENT_FEATURES_V1.ttl, max(STUDENT_TRAINING_DAYS)
    )
    return historical_features(rows, STUDENT_FEATURES_V1, history, entity_ts="entity_ts")


def run_student_scoring_features(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    use_utc(spark)
    active = read_input(spark, root, "student_roster").where(F.col("active")).select("student_id")
    history = student_history(spark, root, as_of - STUDENT_FEATURES_V1.ttl, as_of)
    return scoring_features(active, STUDENT_FEATURES_V1, history, as_of, feature_ts_alias="feature_ts")
