"""Toxicity of texts: a bidirectional gated recurrent network with attention, in numpy.

A text is read in windows of ``STEPS`` words that start every ``STRIDE`` words,
so they overlap and cover all of it.  A word enters as the sum of learned vectors
for the whole word and for its first and last characters, found by hash.  A
forward and a backward gated unit read the window, attention weighs their
states, and the text's score is that of its most toxic window.

Labels belong to texts, not to windows.  Training therefore alternates: score all
windows, then learn from the highest of each text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.rolling import RollingHash
from campusflow.llm.storage import read_corpus, schema_like, slices, utf8
from campusflow.llm.training import Adam, fold, sample, sigmoid

STEPS = 32
STRIDE = 24
UNITS = 8
SIZE = 12
WORD_SLOTS = 1 << 16
PART_SLOTS = 1 << 12
ROUNDS = 8
LEAST_STEPS = 500
BATCH = 64

# Texts are scored together up to this many bytes; longer ones in parts that overlap by more than a window.
BLOCK = 1 << 18
OVERLAP = 1 << 12

# Documents of this fold are never learned from.
FOLDS, HELD_OUT = 3, 1
THRESHOLD = 0.7

_IN_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def _inputs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of every word (two for the word, two for its ends), and which text it is from."""
    data = np.frombuffer(b" ".join(texts).lower() + b" ", dtype=np.uint8)
    inside = np.concatenate([[False], _IN_WORD[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    rolled = RollingHash(data)
    word = rolled.between(starts, stops)
    rows = [word >> np.uint64(40), word >> np.uint64(20)]
    parts = [rolled.between(starts, np.minimum(starts + 3, stops)), rolled.between(np.maximum(stops - 3, starts), stops)]
    rows = [r % np.uint64(WORD_SLOTS) for r in rows] + [(p >> np.uint64(40)) % np.uint64(PART_SLOTS) + np.uint64(WORD_SLOTS) for p in parts]
    bounds = np.cumsum([len(t) + 1 for t in texts])
    return np.stack(rows, axis=1).astype(np.int32), np.searchsorted(bounds, starts, side="right")


def _inputs_in_parts(texts: list[bytes], most: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """The same for many texts, ``most`` at a time, as hashing takes many times their size."""
    parts = [_inputs(texts[i : i + most]) for i in range(0, max(len(texts), 1), most)]
    owners = [owner + i * most for i, (_, owner) in enumerate(parts)]
    return np.concatenate([rows for rows, _ in parts]), np.concatenate(owners)


def _windows(owner: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of every window (STEPS, windows), which of them are real, and the text each window is from."""
    size = np.bincount(owner, minlength=count)
    first = np.cumsum(size) - size
    number = np.where(size > 0, np.maximum(-(-(size - STEPS) // STRIDE), 0) + 1, 0)
    text = np.repeat(np.arange(count), number)
    step = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    start = first[text] + step * STRIDE
    word = start + np.arange(STEPS)[:, None]
    last = (first + size)[text] - 1
    return np.minimum(word, last), word <= last, text


class GatedNetwork:
    """The network; all weights are plain arrays."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3, shape).astype(np.float32)

        self.weights = {
            "vectors": np.zeros((WORD_SLOTS + PART_SLOTS, SIZE), dtype=np.float32),
            "input": normal(2, SIZE, 3 * UNITS),
            "bias": np.zeros((2, 3 * UNITS), dtype=np.float32),
            "state": normal(2, UNITS, 3 * UNITS),
            "attention": normal(2 * UNITS),
            "output": normal(2 * UNITS),
            "offset": np.full(1, -1, dtype=np.float32),
        }

    def _read(self, gates: np.ndarray, real: np.ndarray, way: int, keep: list | None) -> np.ndarray:
        """States of one gated unit after every step; ``keep`` collects what learning needs."""
        state = np.zeros((gates.shape[1], UNITS), dtype=np.float32)
        states = np.empty((STEPS, gates.shape[1], UNITS), dtype=np.float32)
        weights = self.weights["state"][way]
        for t in range(STEPS)[:: -1 if way else 1]:
            own = state @ weights
            update, reset = np.split(sigmoid(gates[t, :, : 2 * UNITS] + own[:, : 2 * UNITS]), 2, axis=1)
            fresh = np.tanh(gates[t, :, 2 * UNITS :] + reset * own[:, 2 * UNITS :])
            if keep is not None:
                keep.append((t, state, update, reset, fresh, own[:, 2 * UNITS :]))
            state = (fresh + update * (state - fresh)) * real[t][:, None]
            states[t] = state
        return states

    def _forward(self, entered: np.ndarray, real: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, ...]:
        """Log odds of windows from the inputs of their words, with the states and attention behind them."""
        gates = [entered @ self.weights["input"][way] + self.weights["bias"][way] for way in (0, 1)]
        states = np.concatenate([self._read(gates[way], real, way, keep and keep[way]) for way in (0, 1)], axis=2)
        force = np.where(real, states @ self.weights["attention"], -1e9)
        share = np.exp(force - force.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tb,tbu->bu", share, states)
        return pooled @ self.weights["output"] + self.weights["offset"][0], states, share, pooled

    def _log_odds(self, rows: np.ndarray, word: np.ndarray, real: np.ndarray) -> np.ndarray:
        """Log odds of many windows, some at a time; neighbouring windows have neighbouring words."""
        out = [np.zeros(0, dtype=np.float32)]
        for i in range(0, word.shape[1], 2048):
            own = word[:, i : i + 2048]
            first = own.min()
            near = rows[first : own.max() + 1]
            entered = self.weights["vectors"][near[:, 0]]
            for column in range(1, rows.shape[1]):
                entered += self.weights["vectors"][near[:, column]]
            out.append(self._forward(entered[own - first], real[:, i : i + 2048])[0])
        return np.concatenate(out)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Score of every text: the probability of its most toxic window; without words, that of no evidence."""
        rows, owner = _inputs(texts)
        word, real, text = _windows(owner, len(texts))
        best = np.full(len(texts), -np.inf, dtype=np.float32)
        np.maximum.at(best, text, self._log_odds(rows, word, real))
        return sigmoid(np.where(np.isinf(best), self.weights["offset"][0], best))

    def _gradients(self, rows: np.ndarray, real: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over windows; ``rows`` is (STEPS, windows, 4)."""
        w, keep = self.weights, ([], [])
        entered = w["vectors"][rows].sum(axis=2)
        odds, states, share, pooled = self._forward(entered, real, keep)
        error = (sigmoid(odds) - labels) / len(labels)
        found = {"output": pooled.T @ error, "offset": error.sum(keepdims=True)}
        to_pooled = error[:, None] * w["output"]
        to_share = np.einsum("bu,tbu->tb", to_pooled, states)
        to_force = share * (to_share - (share * to_share).sum(axis=0))
        found["attention"] = np.einsum("tb,tbu->u", to_force, states)
        to_states = share[:, :, None] * to_pooled + to_force[:, :, None] * w["attention"]
        to_entered = np.zeros_like(entered)
        for name in ("input", "bias", "state"):
            found[name] = np.zeros_like(w[name])
        for way in (0, 1):
            carried = np.zeros((len(labels), UNITS), dtype=np.float32)
            for t, before, update, reset, fresh, own in reversed(keep[way]):
                to_state = (carried + to_states[t, :, way * UNITS : (way + 1) * UNITS]) * real[t][:, None]
                to_fresh = to_state * (1 - update) * (1 - fresh * fresh)
                to_update = to_state * (before - fresh) * update * (1 - update)
                to_reset = to_fresh * own * reset * (1 - reset)
                to_gates = np.concatenate([to_update, to_reset, to_fresh], axis=1)
                to_own = np.concatenate([to_update, to_reset, to_fresh * reset], axis=1)
                found["input"][way] += entered[t].T @ to_gates
                found["bias"][way] += to_gates.sum(axis=0)
                found["state"][way] += before.T @ to_own
                to_entered[t] += to_gates @ w["input"][way].T
                carried = to_state * update + to_own @ w["state"][way].T
        found["vectors"] = np.zeros_like(w["vectors"])
        for column in range(rows.shape[2]):
            np.add.at(found["vectors"], rows[:, :, column], to_entered)
        return found

    def fit(self, texts: list[bytes], labels: np.ndarray, seed: int = 3) -> GatedNetwork:
        """Learn from labelled texts, from one window of each in every round."""
        rng, step = np.random.default_rng(seed), Adam(self.weights, 0.01)
        rows, owner = _inputs_in_parts(texts)
        word, real, text = _windows(owner, len(texts))
        if not len(text):
            return self
        size = min(max(len(texts) // 32, 8), BATCH)
        batches = -(-len(np.unique(text)) // size)
        for turn in range(max(ROUNDS, LEAST_STEPS // max(batches, 1))):
            # At first any window may stand for its text; later the one that scores highest.
            odds = rng.random(len(text)) if turn < 2 else self._log_odds(rows, word, real)
            order = np.lexsort((odds, text))
            top = order[np.flatnonzero(np.diff(text[order], append=len(texts)))]
            for batch in np.array_split(rng.permutation(top), batches):
                step.update(self._gradients(rows[word[:, batch]], real[:, batch], labels[text[batch]]))
        return self


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> GatedNetwork:
    """The network fitted to a bounded sample of labelled documents outside the held-out fold."""
    return GatedNetwork().fit(*sample(docs, labels, "toxic", fold(FOLDS) != HELD_OUT))


def _parts(text: bytes) -> Iterator[bytes]:
    """A text in overlapping parts of at most about ``BLOCK`` bytes, cut at spaces where there are any."""
    start = 0
    while len(text) - start > BLOCK:
        yield text[start : start + BLOCK]
        near = start + BLOCK - OVERLAP
        start = max(text.find(b" ", near, near + OVERLAP // 2), near)
    yield text[start:]


def _scores(network: GatedNetwork, texts: pa.Array) -> np.ndarray:
    """Scores of a column of texts, taking up to about ``BLOCK`` bytes at a time."""
    best = np.zeros(len(texts))
    parts, rows, held = [], [], 0
    for i, text in enumerate(texts):
        for part in _parts(text.as_py() or b""):
            if parts and held + len(part) > BLOCK:
                np.maximum.at(best, rows, network.scores(parts))
                parts, rows, held = [], [], 0
            parts.append(part)
            rows.append(i)
            held += len(part)
    if parts:
        np.maximum.at(best, rows, network.scores(parts))
    return best


def scored(docs: DataFrame, network: GatedNetwork) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; missing texts score as empty ones."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = pa.array(_scores(network, batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    texts = docs.select("doc_id", utf8("text").alias("text"))
    return texts.mapInArrow(mapped, schema_like(texts, ["doc_id"], "score double"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more."""
    network = fit_toxicity(docs, labels)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(_scores(network, batch.column("text").cast(pa.binary())) < threshold))

    return docs.mapInArrow(mapped, docs.schema)


def run_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, and whether it counts as toxic."""
    docs = read_corpus(spark, root, "documents")
    network = fit_toxicity(docs, read_corpus(spark, root, "labels"))
    return scored(docs, network).select(
        "doc_id",
        (fold(FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
