"""Features of several views in one pass."""

import random
from datetime import datetime, timedelta

import pytest

from campusflow.operators.asof_views import AsOfView, asof_views
from campusflow.plans import marks
from campusflow.session import use_utc
from tests.compare import assert_matches_sql
from tests.conftest import data_root

T0 = datetime(2024, 1, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_training_set_matches_sql(spark, scale):
    root = data_root(scale)
    assert_matches_sql(marks.run_grade_training_set(spark, root), root, "grade_training_set")


def _expected(entities, views):
    out = []
    for n, a, b, at in entities:
        values = []
        for rows, size, ttl, strict in views:
            key = (a, b)[:size]
            found = [r[size:] for r in rows if None not in r[: size + 1] and r[:size] == key and at is not None
                     and (r[size] < at or (not strict and r[size] == at)) and (ttl is None or r[size] >= at - ttl)]
            values.append(max(found, key=lambda r: (r[0], r[1] is not None, r[1] or 0))[1] if found else None)
        out.append((n, *values))
    return sorted(out)


@pytest.mark.parametrize("bucket", [timedelta(hours=1), timedelta(days=3), timedelta(days=400)])
def test_equals_asking_each_view_on_its_own(spark, bucket):
    use_utc(spark)
    rng = random.Random(6)

    def time():
        return rng.choice([None, *[T0 + timedelta(hours=rng.randrange(300))] * 30])

    def key():
        return rng.choice(["x", "x", "x", "y", None])

    def value():
        return rng.choice([None, rng.randrange(9)])

    wide = [(key(), time(), value()) for _ in range(150)]
    other = [(key(), time(), value()) for _ in range(60)]
    narrow = [(key(), key(), time(), value()) for _ in range(200)]
    entities = [(n, key(), key(), time()) for n in range(200)]
    one, two = "a string, t timestamp", "a string, b string, t timestamp"
    views = [
        AsOfView(spark.createDataFrame(wide, f"{one}, v int"), ("a",), "t", ("v",), timedelta(hours=20)),
        AsOfView(spark.createDataFrame(other, f"{one}, w int"), ("a",), "t", ("w",), strict=True),
        AsOfView(spark.createDataFrame(narrow, f"{two}, u int"), ("a", "b"), "t", ("u",), strict=True),
    ]
    got = asof_views(spark.createDataFrame(entities, "n int, a string, b string, at timestamp"), "at", views, bucket)
    plain = [(wide, 1, timedelta(hours=20), False), (other, 1, None, True), (narrow, 2, None, True)]
    assert sorted((r.n, r.v, r.w, r.u) for r in got.collect()) == _expected(entities, plain)


def test_requests_are_shuffled_once(spark):
    rows = spark.createDataFrame([("x", "y", T0, 1)], "a string, b string, t timestamp, v int")
    requests = spark.createDataFrame([("x", "y", T0, 7)], "a string, b string, at timestamp, label int")
    views = [AsOfView(rows, ("a",), "t", ("v",)), AsOfView(rows.withColumnRenamed("v", "w"), ("a", "b"), "t", ("w",))]
    plan = asof_views(requests, "at", views)._jdf.queryExecution().executedPlan().toString()
    shuffled = plan[: plan.index("Union")].count("Exchange hashpartitioning")
    assert shuffled == 1, plan


def test_views_with_the_same_keys_share_a_summary(spark):
    rows = spark.createDataFrame([("x", T0, 1)], "a string, t timestamp, v int")
    requests = spark.createDataFrame([("x", T0, 7)], "a string, at timestamp, label int")
    views = [AsOfView(rows.withColumnRenamed("v", name), ("a",), "t", (name,)) for name in ("v", "w", "u")]
    plan = asof_views(requests, "at", views)._jdf.queryExecution().executedPlan().toString()
    # The rows themselves, their summary per bucket, and the summary in the order of time.
    assert plan.count("Exchange hashpartitioning") == 3, plan
