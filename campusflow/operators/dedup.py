"""Keep one row per key, choosing the survivor by an explicit order.

The survivor is found with a grouped ``max`` over a struct whose leading
fields are the ordering columns.  Spark compares structs field by field with
NULL lowest, so ``max`` picks the greatest value of each ordering column with
NULLs last - and, unlike a window ranking, the aggregate is combined on the map
side before the shuffle, so a key that holds a large share of all rows is
reduced to one row per input partition instead of being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PICK = "__pick"


def keep_greatest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_by`` values, NULLs last.

    Every other column is carried in the compared struct too, so rows still
    tied on ``order_by`` are resolved deterministically (the greatest whole
    row wins).  Output columns keep the input order.  NULL keys form one group.
    """
    keys = list(keys)
    order = [c for c in order_by if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = order + rest
    picked = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in fields])).alias(_PICK))
    return picked.select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in fields]).select(*df.columns)
