"""Delimited-text exchange with the dean's office.

The timetable arrives as a CSV export with a header line, empty fields for
NULL and UTC timestamps with six fraction digits.  It is read under a declared
schema in fail-fast mode, so a line that does not fit the schema fails the
import instead of turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campusflow.sources import schemas

# Timestamp text of the dean's-office exports (UTC).
EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "mode": "FAILFAST",
    "timestampFormat": EXPORT_TIMESTAMP_FORMAT,
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_timetable_csv(spark: SparkSession, path: str) -> DataFrame:
    """The room timetable from a CSV export: one row per data line, empty fields as NULL."""
    return spark.read.schema(schemas.ROOM_TIMETABLE).options(**CSV_OPTIONS).csv(path)


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write a table the way the dean's office exports it (header, empty NULLs, fixed timestamps)."""
    df.write.options(**{k: v for k, v in CSV_OPTIONS.items() if k != "mode"}).csv(path)
