"""Data-quality checks as distributed aggregates.

Each check yields one report row ``(check, target, evaluated, failed,
success)``.  Row-level checks (NULLs, sets, ranges, row counts, freshness) are
aggregate expressions evaluated together in a single pass over the data;
uniqueness checks need one grouped aggregation on their key each, combined on
the map side so a hot key is cheap; schema and coverage checks compare against
metadata or another table.  With ``by`` columns the suite is evaluated per
group (for example per landing day) in the same passes.

Counting rules: NULL-value checks count every row; set, range and uniqueness
checks skip NULLs (a NULL has its own check); uniqueness counts every row of a
repeated value; a row-count check fails with the row count as ``failed``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.functions.timestamps import cutoff

REPORT_COLUMNS = ["check", "target", "evaluated", "failed", "success"]


class QualityError(RuntimeError):
    """Raised after a report was produced, when one of its checks failed."""


@dataclass(frozen=True)
class NotNull:
    column: str
    name = "not_null"

    @property
    def target(self) -> str:
        return self.column

    def measures(self) -> tuple[Column, Column]:
        return F.count(F.lit(1)), F.count_if(F.col(self.column).isNull())


@dataclass(frozen=True)
class InSet:
    column: str
    values: tuple
    name = "in_set"

    @property
    def target(self) -> str:
        return self.column

    def measures(self) -> tuple[Column, Column]:
        c = F.col(self.column)
        return F.count(c), F.count_if(c.isNotNull() & ~c.isin(*self.values))


@dataclass(frozen=True)
class Between:
    column: str
    low: float
    high: float
    name = "between"

    @property
    def target(self) -> str:
        return self.column

    def measures(self) -> tuple[Column, Column]:
        c = F.col(self.column)
        return F.count(c), F.count_if(c.isNotNull() & ~c.between(self.low, self.high))


@dataclass(frozen=True)
class RowCountBetween:
    low: int
    high: int
    name = "row_count_between"
    target = "*"

    def measures(self) -> tuple[Column, Column]:
        n = F.count(F.lit(1))
        return n, F.when(n.between(self.low, self.high), F.lit(0).cast("bigint")).otherwise(n)

    def success(self, evaluated: Column, failed: Column) -> Column:
        """Within bounds - so an empty batch fails even though its ``failed`` count is 0."""
        return evaluated.between(self.low, self.high)


@dataclass(frozen=True)
class Freshness:
    column: str
    max_age: timedelta
    as_of: datetime
    name = "freshness"

    @property
    def target(self) -> str:
        return self.column

    def measures(self) -> tuple[Column, Column]:
        fresh = F.max(self.column) >= cutoff(self.as_of, self.max_age)
        return F.count(F.lit(1)), F.when(fresh, F.lit(0)).otherwise(F.lit(1)).cast("bigint")


@dataclass(frozen=True)
class Unique:
    columns: tuple[str, ...]
    name = "unique"

    @property
    def target(self) -> str:
        return "+".join(self.columns)


@dataclass(frozen=True)
class CompoundUnique(Unique):
    name = "compound_unique"


@dataclass(frozen=True)
class SchemaIs:
    expected: T.StructType
    name = "schema"
    target = "*"


@dataclass(frozen=True)
class Coverage:
    """Share of reference keys (e.g. active roster students) present in the table."""

    reference: DataFrame
    column: str
    min_share: float
    name = "coverage"

    @property
    def target(self) -> str:
        return self.column


def _report_row(name: str, target: str, evaluated: Column, failed: Column, success: Column | None = None) -> Column:
    failed = failed.cast("bigint")
    return F.struct(
        F.lit(name).alias("check"),
        F.lit(target).alias("target"),
        evaluated.cast("bigint").alias("evaluated"),
        failed.alias("failed"),
        (success if success is not None else failed == 0).alias("success"),
    )


def _same_schema(actual: T.StructType, expected: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in actual.fields] == [(f.name, f.dataType) for f in expected.fields]


def run_checks(df: DataFrame, checks: Sequence, by: Sequence[str] = ()) -> DataFrame:
    """Evaluate ``checks`` on ``df`` and return the report, one row per check (and group)."""
    by = list(by)
    order = {id(c): i for i, c in enumerate(checks)}
    simple = [c for c in checks if hasattr(c, "measures")]
    aggs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(simple):
        evaluated, failed = c.measures()
        aggs += [evaluated.alias(f"__e{i}"), failed.alias(f"__f{i}")]
    base = df.groupBy(*by).agg(*aggs)

    structs: list[tuple[int, Column]] = []
    for i, c in enumerate(simple):
        e, f = F.col(f"__e{i}"), F.col(f"__f{i}")
        ok = c.success(e, f) if hasattr(c, "success") else None
        structs.append((order[id(c)], _report_row(c.name, c.target, e, f, ok)))
    for c in checks:
        if isinstance(c, SchemaIs):
            bad = 0 if _same_schema(df.schema, c.expected) else 1
            structs.append((order[id(c)], _report_row(c.name, c.target, F.col("__rows"), F.lit(bad))))

    for j, c in enumerate([c for c in checks if isinstance(c, Unique)]):
        cols = list(c.columns)
        present = reduce(lambda a, b: a & b, [F.col(x).isNotNull() for x in cols])
        per_value = df.where(present).groupBy(*by, *cols).agg(F.count(F.lit(1)).alias("__n"))
        summary = per_value.groupBy(*by).agg(
            F.sum("__n").alias(f"__ue{j}"), F.sum(F.when(F.col("__n") > 1, F.col("__n"))).alias(f"__uf{j}")
        )
        if by:
            base = base.join(summary, by, "left")
        else:
            base = _attach_global(base, summary)
        structs.append(
            (
                order[id(c)],
                _report_row(
                    c.name,
                    c.target,
                    F.coalesce(F.col(f"__ue{j}"), F.lit(0)),
                    F.coalesce(F.col(f"__uf{j}"), F.lit(0)),
                ),
            )
        )

    for c in checks:
        if isinstance(c, Coverage):
            evaluated, failed = _coverage_counts(df, c)
            base = _attach_global(base, _attach_global(evaluated, failed))
            ok = F.col("__cf") <= F.lit(1.0 - c.min_share) * F.col("__ce")
            structs.append((order[id(c)], _report_row(c.name, c.target, F.col("__ce"), F.col("__cf"), ok)))

    structs.sort(key=lambda t: t[0])
    report = base.select(*by, F.inline(F.array(*[s for _, s in structs])))
    return report.select(*by, *REPORT_COLUMNS)


def _attach_global(base: DataFrame, single_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``base`` (an equi-join on a constant)."""
    key = "__one"
    return base.withColumn(key, F.lit(1)).join(single_row.withColumn(key, F.lit(1)), key, "left").drop(key)


def _coverage_counts(df: DataFrame, c: Coverage) -> tuple[DataFrame, DataFrame]:
    ref = c.reference.select(F.col(c.column).alias("__k")).where(F.col("__k").isNotNull())
    present = df.select(F.col(c.column).alias("__k")).where(F.col("__k").isNotNull())
    evaluated = ref.agg(F.count(F.lit(1)).alias("__ce"))
    missing = ref.join(present, "__k", "left_anti").agg(F.count(F.lit(1)).alias("__cf"))
    return evaluated, missing


def assert_passed(report: DataFrame) -> None:
    """Raise ``QualityError`` naming the failed checks, if any (after the report exists)."""
    failed = report.where(~F.col("success")).select("check", "target").collect()
    if failed:
        names = ", ".join(f"{r.check}({r.target})" for r in failed)
        raise QualityError(f"quality checks failed: {names}")
