"""Reading and writing the campus tables.

Every reader applies a declared schema.  Writers follow the layout the jobs
rely on: raw days under ``dt=`` folders where a rerun replaces only its day,
and append-only logs.  Tables replaced whole are ``VersionedTable``s
(``sources.versioned``), which never delete the state they replace.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from campusflow.sources.schemas import INPUTS


def table_path(root: str, name: str) -> str:
    """Location of the input table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the campus input tables under ``root`` with its declared schema."""
    return spark.read.schema(INPUTS[name]).parquet(table_path(root, name))


def read_table(
    spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Read a curated table or feature source in any batch format."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_if_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` if nothing was ever written there.

    Only a missing folder counts as such; a table that cannot be read is an error.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Iterable[str], fmt: str = "parquet"
) -> None:
    """Replace only the partitions present in ``df``; other partitions stay.

    This is how a rerun of one landing day or one snapshot date replaces that
    day alone.
    """
    cols = list(partition_by)
    (
        df.hint("rebalance", *cols)
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .save(path)
    )


def append_table(df: DataFrame, path: str, partition_by: Iterable[str] = (), fmt: str = "parquet") -> None:
    """Append rows to a log-style table."""
    cols = list(partition_by)
    writer = df.write.format(fmt).mode("append")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.save(path)


def read_back(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table written by a job, with its columns in declared order."""
    return spark.read.format(fmt).schema(schema).load(path).select(*schema.fieldNames())
