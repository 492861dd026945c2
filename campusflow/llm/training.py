"""Labelled documents for fitting a small classifier."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.storage import utf8

# Bounds of the labelled sample that a classifier is fitted on: texts, and bytes of each.
SAMPLE_TEXTS = 4000
SAMPLE_BYTES = 1 << 15


def fold(modulus: int) -> Column:
    """A fixed part, 0 to ``modulus`` - 1, for every ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def sample(docs: DataFrame, labels: DataFrame, label: str, chosen: Column) -> tuple[list[bytes], np.ndarray]:
    """At most ``SAMPLE_TEXTS`` texts with their labels, from the ``chosen`` labelled documents.

    Documents are taken in the order of a hash of their id.  Longer texts than
    ``SAMPLE_BYTES`` are only scored, not learned from.
    """
    known = labels.where(F.col(label).isNotNull() & chosen).select("doc_id", F.col(label).cast("int").alias("label"))
    order = F.xxhash64("doc_id")
    # Somewhat more than needed, for documents that are missing or too long.
    first = known.orderBy(order, "doc_id").limit(SAMPLE_TEXTS * 3 // 2)
    texts = docs.select("doc_id", utf8("text").alias("text")).where(F.octet_length("text") <= SAMPLE_BYTES)
    rows = texts.join(F.broadcast(first), "doc_id").orderBy(order, "doc_id").limit(SAMPLE_TEXTS).collect()
    return [bytes(row.text) for row in rows], np.array([row.label for row in rows], dtype=np.float32)


class Adam:
    """Adam steps for a dictionary of arrays, which change in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self._weights, self._rate, self._step = weights, rate, 0
        self._mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self._square = {k: np.zeros_like(v) for k, v in weights.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        """Take one step against ``gradients``."""
        self._step += 1
        for k, g in gradients.items():
            self._mean[k] += 0.1 * (g - self._mean[k])
            self._square[k] += 0.001 * (g * g - self._square[k])
            scale = self._rate * np.sqrt(1 - 0.999**self._step) / (1 - 0.9**self._step)
            self._weights[k] -= scale * self._mean[k] / (np.sqrt(self._square[k]) + 1e-7)


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return 0.5 * np.tanh(0.5 * x) + 0.5
