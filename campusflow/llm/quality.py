"""Text quality from raw bytes: a small convolutional network in numpy.

Every filter looks at chunks of ``WIDTH`` bytes that start every ``STRIDE``
bytes, so the chunks overlap and cover the whole text.  The strongest response
of each filter anywhere in the text goes into a logistic output.  A filter is a
table with one weight per place and byte value, so applying it is a lookup.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.storage import read_corpus, schema_like, utf8
from campusflow.llm.training import Adam, fold, sample, sigmoid

WIDTH = 8
STRIDE = 4
FILTERS = 16
EPOCHS = 12
BATCH = 32
BLOCK = 1 << 18

# Documents of this fold are never learned from.
FOLDS, HELD_OUT = 5, 0
THRESHOLD = 0.3


class ByteNetwork:
    """The network; all weights are plain arrays."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.weights = {
            "filters": rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
            "bias": np.zeros(FILTERS, dtype=np.float32),
            "output": rng.normal(0, 0.3, FILTERS).astype(np.float32),
            "offset": np.zeros(1, dtype=np.float32),
        }

    def _responses(self, data: np.ndarray) -> np.ndarray:
        """Response of every filter to every chunk."""
        count = (len(data) - WIDTH) // STRIDE + 1
        total = np.broadcast_to(self.weights["bias"], (count, FILTERS)).copy()
        for place, table in enumerate(self.weights["filters"]):
            total += table[data[place : place + STRIDE * (count - 1) + 1 : STRIDE]]
        return total

    def strongest(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter (at least 0) and where its chunk starts."""
        data = np.frombuffer(text + bytes(WIDTH), dtype=np.uint8)
        best, at = np.zeros(FILTERS, dtype=np.float32), np.full(FILTERS, -1)
        for start in range(0, len(text), BLOCK):
            found = self._responses(data[start : start + BLOCK + WIDTH])
            where = found.argmax(axis=0)
            top = found[where, np.arange(FILTERS)]
            at = np.where(top > best, start + where * STRIDE, at)
            best = np.maximum(best, top)
        return best, at

    def score(self, text: bytes) -> float:
        """Probability of good quality."""
        return float(sigmoid(self.strongest(text)[0] @ self.weights["output"] + self.weights["offset"][0]))

    def fit(self, texts: list[bytes], labels: np.ndarray, seed: int = 7) -> ByteNetwork:
        """Learn from labelled texts by Adam on the log loss."""
        rng, step = np.random.default_rng(seed), Adam(self.weights, 0.01)
        places = np.arange(WIDTH)[:, None]
        for _ in range(EPOCHS if len(texts) else 0):
            for batch in np.array_split(rng.permutation(len(texts)), -(-len(texts) // BATCH)):
                gradients = {k: np.zeros_like(v) for k, v in self.weights.items()}
                for i in batch:
                    best, at = self.strongest(texts[i])
                    error = (sigmoid(best @ self.weights["output"] + self.weights["offset"][0]) - labels[i]) / len(batch)
                    gradients["output"] += error * best
                    gradients["offset"] += error
                    active = np.flatnonzero(at >= 0)
                    back = error * self.weights["output"][active]
                    gradients["bias"][active] += back
                    data = np.frombuffer(texts[i] + bytes(WIDTH), dtype=np.uint8)
                    gradients["filters"][places, data[at[active] + places], active] += back
                step.update(gradients)
        return self


def fit_quality(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """The network fitted to a bounded sample of labelled documents outside the held-out fold."""
    return ByteNetwork().fit(*sample(docs, labels, "quality", fold(FOLDS) != HELD_OUT))


def scored(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; missing texts score as empty ones."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([network.score(text.as_py()) for text in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    texts = docs.select("doc_id", utf8("text").alias("text"))
    return texts.mapInArrow(mapped, schema_like(texts, ["doc_id"], "score double"))


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether it passes."""
    docs = read_corpus(spark, root, "documents")
    network = fit_quality(docs, read_corpus(spark, root, "labels"))
    return scored(docs, network).select(
        "doc_id",
        (fold(FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
