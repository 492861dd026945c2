"""Fetching LMS responses on the executors.

Each row of the endpoint table (``endpoint``, ``dt``) is fetched by an injected
``fetch(url, dt, timeout) -> (http_status, body)`` function - an HTTP client in
production, a file reader in tests.  Every attempt, failed ones included, is
recorded as one response row with its fetch time, so retries stay visible and
the landing step (``plans.ingestion``) decides which response counts: the
latest successful one per endpoint and day.  Fetches run in Arrow batches on
the executors, spread over as many partitions as the endpoint table has.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from datetime import date, datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.sources import schemas

Fetch = Callable[[str, date, float], tuple[int, str | None]]

# Request timeout and retry policy of an extraction.
TIMEOUT_SECONDS = 30.0
MAX_ATTEMPTS = 4
BACKOFF_SECONDS = 60.0

ATTEMPT_SCHEMA = schemas.schema_of(
    "endpoint STRING, dt DATE, attempt INT, fetched_at TIMESTAMP, http_status INT, body STRING"
)


def _attempts(
    fetch: Fetch, timeout: float, max_attempts: int, backoff: float, sleep: Callable[[float], None]
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for endpoint, dt in zip(batch["endpoint"], batch["dt"]):
                for attempt in range(max_attempts):
                    if attempt:
                        sleep(backoff * 2 ** (attempt - 1))
                    fetched_at = datetime.now(timezone.utc)
                    try:
                        status, body = fetch(endpoint, dt, timeout)
                    except Exception as exc:  # a transport error is a failed attempt, not a failed job
                        status, body = 599, f"{type(exc).__name__}: {exc}"
                    rows.append((endpoint, dt, attempt, fetched_at, int(status), body))
                    if 200 <= status <= 299:
                        break
            yield pd.DataFrame(rows, columns=ATTEMPT_SCHEMA.fieldNames())

    return run


def fetch_responses(
    endpoints: DataFrame,
    fetch: Fetch,
    timeout: float = TIMEOUT_SECONDS,
    max_attempts: int = MAX_ATTEMPTS,
    backoff: float = BACKOFF_SECONDS,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Fetch every (endpoint, dt) and return one row per attempt, shaped like ``lms_responses``.

    An attempt is retried after a non-2xx status or a transport error, with
    exponential backoff, up to ``max_attempts``.  ``response_id`` is a hash
    of the endpoint, day, attempt number and fetch time, so responses stored
    by different runs keep distinct ids.
    """
    attempts = endpoints.select("endpoint", "dt").mapInPandas(
        _attempts(fetch, timeout, max_attempts, backoff, sleep), ATTEMPT_SCHEMA
    )
    return attempts.select(
        F.xxhash64("endpoint", "dt", "attempt", "fetched_at").alias("response_id"),
        "endpoint",
        "dt",
        "fetched_at",
        "http_status",
        "body",
    )


def store_responses(responses: DataFrame, path: str) -> DataFrame:
    """Append fetched responses to the raw response table at ``path`` and return the whole table.

    Fetching is a side effect, so the attempts are written once, before any
    step reads them; landing then reads this table, where the latest
    successful response per endpoint and day wins across runs.
    """
    responses.write.mode("append").partitionBy("dt").parquet(path)
    return (
        responses.sparkSession.read.schema(schemas.LMS_RESPONSES)
        .parquet(path)
        .select(*schemas.LMS_RESPONSES.fieldNames())
    )
