"""Reading corpus tables and keeping intermediate ones on shared storage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.operators.sizing import broadcast_if_small
from campusflow.session import run_dir


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The corpus table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def utf8(name: str) -> Column:
    """A text column as its UTF-8 bytes; a missing text is an empty one."""
    return F.coalesce(F.col(name).cast("binary"), F.lit(b""))


def document_key() -> Column:
    """What tells documents apart: their id, which may be missing, and a checksum of the text, as texts may share an id.

    The parts make one value that is never missing; those without an id sort last.
    """
    return F.struct(F.isnull("doc_id").alias("nameless"), F.col("doc_id"), F.xxhash64(utf8("text")).alias("sum"))


def by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` whose key is in the one column of ``keys`` (``left_semi``), or the others (``left_anti``)."""
    rows = docs.select(F.struct("*").alias("row"), document_key().alias("key"))
    return rows.join(broadcast_if_small(keys.toDF("key")), "key", how).select("row.*")


def schema_like(df: DataFrame, names: list[str], added: str) -> T.StructType:
    """The fields ``names`` of ``df``, then those that the DDL text ``added`` declares."""
    return T.StructType([df.schema[name] for name in names] + T.StructType.fromDDL(added).fields)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """``batches`` in slices of at most ``rows`` rows, so that a task holds results for few texts at a time.

    Gives unused memory back at the end, as workers stay on for later tasks.
    """
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()


def stored(df: DataFrame, job: str, *partition_by: str) -> DataFrame:
    """``df`` written to the shared folder, in one folder per value of ``partition_by``, and read back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs a read rather than the steps before.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
