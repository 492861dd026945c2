"""Quality rules judged per host: drop the pages of sites that mostly publish junk.

Every document is measured against a few rules.  Failures are counted per host
and rule, and each host's failure rate is drawn towards the rate of the whole
corpus by a beta prior fitted to the spread between hosts, so that a host with
two documents is not condemned for one of them.  A document stays if it passes
the base rules itself and its host's shrunk rates stay within the limit.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.storage import read_corpus, schema_like, stored, utf8

MIN_WORDS = 50
SYMBOLS = b"#*$%&|<>"

# Rules whose failures count against a host.
RULES = {
    "short": f"n_words < {MIN_WORDS}",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 10",
}
BASE_RULES = ("short", "repetitive")

# A host is dropped if more than this share of its documents breaks one rule.
MAX_FAILURE_RATE = 0.5

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated three-word windows."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, reached = Counter(windows), 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, reached)
                reached = i + 3
    return (
        len(words),
        len(b"".join(words).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


def measured(docs: DataFrame, host: str) -> DataFrame:
    """``doc_id``, ``host`` and the measures of every document; a missing text has none of anything."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(text.as_py()) for text in batch.column("text")]
            counts = [pa.array([row[i] for row in rows], pa.int64()) for i in range(len(_COUNTS))]
            names = ["doc_id", "host", *_COUNTS]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("host"), *counts], names)

    texts = docs.select("doc_id", F.col(host).cast("string").alias("host"), utf8("text").alias("text"))
    added = ", ".join(f"{name} long" for name in _COUNTS)
    return texts.mapInArrow(mapped, schema_like(texts, ["doc_id", "host"], added))


def _prior(hosts: DataFrame, rule: str) -> tuple[float, float]:
    """Parameters of the beta distribution that the hosts' failure rates seem to come from.

    Matches the mean and the spread of the rates, less the spread that chance
    alone gives hosts of these sizes.
    """
    failed, n = F.col(rule), F.col("n")
    total = hosts.agg(F.sum(failed), F.sum(n), F.sum(n * n), F.count("*"), F.sum(failed * failed / n)).first()
    if not total[1]:
        return 1.0, 1.0
    documents, mean = float(total[1]), min(max(total[0] / total[1], 1e-6), 1 - 1e-6)
    spread = float(total[4]) - documents * mean * mean
    chance = mean * (1 - mean)
    room = documents - float(total[2]) / documents - (total[3] - 1)
    likeness = (spread / chance - (total[3] - 1)) / room if room > 0 else 0.0
    weight = 1 / min(max(likeness, 1e-3), 1 - 1e-3) - 1
    return mean * weight, (1 - mean) * weight


def host_rates(documents: DataFrame) -> DataFrame:
    """Per ``host``: its documents ``n`` and the shrunk failure rate of every rule."""
    counts = [F.sum(F.expr(rule).cast("long")).alias(name) for name, rule in RULES.items()]
    hosts = stored(documents.where("host IS NOT NULL").groupBy("host").agg(F.count("*").alias("n"), *counts), "hosts")

    def shrunk(rule: str) -> Column:
        failures, passes = _prior(hosts, rule)
        return ((F.col(rule) + failures) / (F.col("n") + failures + passes)).alias(rule)

    return hosts.select("host", "n", *[shrunk(rule) for rule in RULES])


def judge(docs: DataFrame, host: str = "source", max_rate: float = MAX_FAILURE_RATE) -> DataFrame:
    """Measures and verdict of every row of ``docs``; ``host`` names the column with its site.

    ``base_failed`` tells that the document breaks a base rule itself, ``kept``
    that neither it nor its host is rejected.  Documents without a host are
    judged on their own.  Repeated rows count and are returned as often as they
    occur; an empty table gives an empty result.
    """
    documents = stored(measured(docs, host), "measures")
    worst = F.greatest(*[F.col(rule) for rule in RULES])
    verdicts = stored(host_rates(documents).select("host", (worst > max_rate).alias("rejected")), "host-verdicts")
    base_failed = F.expr(" OR ".join(RULES[name] for name in BASE_RULES))
    return documents.join(verdicts, "host", "left").select(
        "doc_id",
        *_COUNTS,
        base_failed.alias("base_failed"),
        (~base_failed & ~F.coalesce("rejected", F.lit(False))).alias("kept"),
    )


def run_host_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document, its source taken as the host."""
    return judge(read_corpus(spark, root, "documents"))
