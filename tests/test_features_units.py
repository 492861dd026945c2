"""Hand-built cases for the point-in-time join, pushes and user transforms."""

from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from campusflow.operators.asof import asof_join
from campusflow.plans import features
from tests.conftest import data_root

T0 = datetime(2024, 1, 10, 12, 0, 0)
US = timedelta(microseconds=1)
DAY = timedelta(days=1)


def _features(spark, rows):
    return spark.createDataFrame(
        rows, "driver_id bigint, event_timestamp timestamp, created timestamp, conv_rate float"
    )


def _entities(spark, rows):
    return spark.createDataFrame(rows, "driver_id bigint, event_timestamp timestamp, tag string")


def _join(spark, ents, feats):
    results = []
    for width in (None, timedelta(minutes=7), DAY):
        out = asof_join(
            _entities(spark, ents), _features(spark, feats), ["driver_id"], "event_timestamp",
            "event_timestamp", DAY, ["conv_rate"], created="created", bucket=width,
        )
        results.append({r.tag: r.conv_rate for r in out.collect()})
    assert results[0] == results[1] == results[2]
    return results[0]


def test_bounds_are_inclusive(spark):
    feats = [(1, T0, T0, 0.5), (2, T0 - DAY, T0, 0.25)]
    ents = [(1, T0, "at"), (2, T0, "ttl_edge")]
    assert _join(spark, ents, feats) == {"at": 0.5, "ttl_edge": 0.25}


def test_outside_bounds_and_unknown_keys_are_null(spark):
    feats = [(1, T0 + US, T0, 0.5), (2, T0 - DAY - US, T0, 0.25)]
    ents = [(1, T0, "future"), (2, T0, "too_old"), (3, T0, "unknown")]
    assert _join(spark, ents, feats) == {"future": None, "too_old": None, "unknown": None}


def test_newest_null_is_not_filled_and_created_breaks_ties(spark):
    feats = [
        (1, T0 - timedelta(hours=2), T0, 0.5),
        (1, T0 - timedelta(hours=1), T0, None),
        (2, T0, T0, 0.125),
        (2, T0, T0 + US, 0.75),
    ]
    ents = [(1, T0, "null_kept"), (2, T0, "latest_created")]
    assert _join(spark, ents, feats) == {"null_kept": None, "latest_created": 0.75}


def test_repeated_entity_rows_are_all_kept(spark):
    feats = [(1, T0, T0, 0.5)]
    ents = [(1, T0, "a"), (1, T0, "a"), (1, T0 + 2 * DAY, "b")]
    out = asof_join(
        _entities(spark, ents), _features(spark, feats), ["driver_id"], "event_timestamp",
        "event_timestamp", DAY, ["conv_rate"], created="created",
    )
    assert sorted((r.tag, r.conv_rate) for r in out.collect()) == [("a", 0.5), ("a", 0.5), ("b", None)]


def test_stale_push_does_not_win(spark):
    view = features.DRIVER_HOURLY_STATS_FRESH
    online = spark.createDataFrame(
        [(1001, T0, T0, 0.5, 0.5, 10)],
        "driver_id bigint, event_timestamp timestamp, created timestamp, conv_rate float, acc_rate float, "
        "avg_daily_trips bigint",
    )
    pushes = spark.createDataFrame(
        [(1001, T0 - DAY, T0 + DAY, 1.0, 1.0, 1000, "online_and_offline"), (1002, T0, T0, 1.0, 1.0, 1000, "offline")],
        "driver_id bigint, event_timestamp timestamp, created timestamp, conv_rate float, acc_rate float, "
        "avg_daily_trips bigint, push_to string",
    )
    new_online, offline = features.push_features(pushes, online, view)
    assert [(r.driver_id, r.avg_daily_trips) for r in new_online.collect()] == [(1001, 10)]
    assert sorted(r.driver_id for r in offline.collect()) == [1001, 1002]
    assert "push_to" not in offline.columns


def test_push_then_lookup_adds_request_values(spark):
    view = features.DRIVER_HOURLY_STATS_FRESH
    pushes = spark.createDataFrame(
        [(1001, T0, T0, 1.0, 1.0, 1000, "online")],
        "driver_id bigint, event_timestamp timestamp, created timestamp, conv_rate float, acc_rate float, "
        "avg_daily_trips bigint, push_to string",
    )
    online, _ = features.push_features(pushes, None, view)
    rows = spark.createDataFrame([(1001, 1000, 2000)], "driver_id bigint, val_to_add bigint, val_to_add_2 bigint")
    out = features.conv_rate_plus_vals(features.online_lookup(rows, online, view)).collect()[0]
    assert (out.conv_rate_plus_val1, out.conv_rate_plus_val2) == (1001.0, 2001.0)


def test_python_transform_equals_native_expression(spark):
    root = data_root("odd")
    stats = features.run_historical_features(spark, root)
    python = features.run_python_transform(spark, root)
    trips = F.col("avg_daily_trips").cast("double") * F.col("acc_rate").cast("double")
    level = F.when(trips <= 100, "low").when(trips <= 500, "medium").when(trips.isNotNull(), "high")
    native = stats.select("*", trips.alias("accepted_trips"), level.alias("trip_level"))
    assert python.columns == native.columns
    assert python.exceptAll(native).count() == 0 and native.exceptAll(python).count() == 0


def test_python_transform_leaves_other_columns_exact(spark):
    rows = [(9007199254740993, 10, 0.5), (None, None, None)]
    frame = spark.createDataFrame(rows, "val_to_add long, avg_daily_trips long, acc_rate float").coalesce(1)
    out = features.apply_transform(frame, features.accepted_trips, ["avg_daily_trips", "acc_rate"], features.ACCEPTED_TRIPS)
    assert {(r.val_to_add, r.accepted_trips, r.trip_level) for r in out.collect()} == {
        (9007199254740993, 5.0, "low"), (None, None, None),
    }


def test_scoring_follows_the_date_it_is_asked_for(spark):
    as_of = datetime(2024, 2, 3, tzinfo=timezone.utc)
    scored = features.run_student_scoring_features(spark, data_root("sf0.01"), as_of)
    assert scored.where("grades_count_30d > 0").count() > 100
    assert scored.agg(F.max("feature_ts")).first()[0] is not None


def test_references_give_what_each_view_gives_alone(spark):
    root = data_root("odd")
    every = features.run_online_features_by_reference(spark, root)
    assert every.columns[3:] == [r.replace(":", "__") for r in features.ONLINE_REFERENCES]
    for reference in features.ONLINE_REFERENCES:
        alone = features.run_online_features_by_reference(spark, root, [reference])
        same = every.select(alone.columns)
        assert alone.count() == same.count() and alone.exceptAll(same).isEmpty()
    native = features.run_feature_service_v3(spark, root)
    fresh = every.select(*native.columns[:3], *[c for c in every.columns if "_fresh__" in c])
    assert fresh.exceptAll(native).isEmpty()


def test_references_join_views_at_each_rows_time(spark):
    root = data_root("odd")
    view, stats = features.DRIVER_HOURLY_STATS, spark.read.parquet(f"{root}/driver_stats.parquet")
    requests = spark.read.parquet(f"{root}/driver_requests.parquet")

    def at_its_time(rows, name, fields):
        return features.historical_features(rows, view, stats, fields)

    transform = {"plus": (features.TRANSFORMED_CONV_RATE, "stats")}
    got = features.features_by_reference(requests, ["stats:conv_rate", "plus:conv_rate_plus_val1"], at_its_time, transform)
    native = features.run_feature_service_v1(spark, root).drop("conv_rate_plus_val2")
    assert got.exceptAll(native).isEmpty() and got.count() == native.count()


def test_incremental_runs_equal_one_run(spark):
    root = data_root("sf0.01")
    incremental = features.run_materialize_incremental(spark, root)
    history = spark.read.parquet(f"{root}/driver_stats.parquet")
    view = features.DRIVER_HOURLY_STATS
    ts = F.col(view.timestamp)
    window = view.project(history).where(
        (ts >= F.lit("2024-01-17 00:00:00").cast("timestamp")) & (ts <= F.lit("2024-01-31 00:00:00").cast("timestamp"))
    )
    single = features.latest_per_key(window, view.keys, view.order)
    assert incremental.exceptAll(single).count() == 0 and single.exceptAll(incremental).count() == 0


def test_bucket_width_does_not_change_training_set(spark):
    root = data_root("sf0.01")
    view = features.DRIVER_HOURLY_STATS
    stats = spark.read.parquet(f"{root}/driver_stats.parquet")
    requests = spark.read.parquet(f"{root}/driver_requests.parquet")
    fine = features.asof_join(requests, view.project(stats), view.keys, "event_timestamp", "event_timestamp",
                              view.ttl, view.field_names, created="created", bucket=timedelta(minutes=5))
    coarse = features.asof_join(requests, view.project(stats), view.keys, "event_timestamp", "event_timestamp",
                                view.ttl, view.field_names, created="created", bucket=timedelta(days=3))
    assert fine.exceptAll(coarse).count() == 0 and coarse.exceptAll(fine).count() == 0


def _brute_force_asof(entities, feats, ttl):
    """For each entity row, the newest feature row in [t - ttl, t]: greatest (time, created, values)."""
    out = []
    for key, t, tag in entities:
        cands = [f for f in feats if f[0] == key and t - ttl <= f[1] <= t]
        best = max(cands, key=lambda f: (f[1], f[2], f[3] is not None, f[3] or 0), default=None)
        out.append((key, t, tag, best[3] if best else None))
    return sorted(out, key=repr)


BASE = datetime(2024, 1, 10)
TIMES = st.integers(0, 48 * 6).map(lambda n: BASE + timedelta(minutes=10 * n))


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 3), TIMES, st.integers(0, 2), st.one_of(st.none(), st.sampled_from([0.25, 0.5, 0.75]))), max_size=20),
    st.lists(st.tuples(st.integers(1, 4), TIMES, st.sampled_from(["a", "b"])), max_size=12),
    st.sampled_from([timedelta(minutes=7), timedelta(hours=1), timedelta(days=2)]),
)
def test_asof_join_matches_brute_force(spark, feats, ents, width):
    feats = [(k, t, BASE + timedelta(seconds=c), v) for k, t, c, v in feats]
    got = asof_join(
        _entities(spark, ents), _features(spark, feats), ["driver_id"], "event_timestamp", "event_timestamp",
        DAY, ["conv_rate"], created="created", bucket=width,
    )
    rows = sorted(((r.driver_id, r.event_timestamp, r.tag, r.conv_rate) for r in got.collect()), key=repr)
    assert rows == _brute_force_asof(ents, feats, DAY)
