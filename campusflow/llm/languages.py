"""Language of texts: a bidirectional gated recurrent network over bytes, in numpy.

A forward and a backward gated unit read stretches of ``STEPS`` bytes, which
together cover the whole text.  Both states of every byte give that byte a
probability per language, learned by backpropagation through time with the
text's language as the label of all its bytes.  A text's probabilities are the
means over its bytes, so passages in other languages or of mere symbols count for
no more than their length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.storage import read_corpus, schema_like, slices, utf8
from campusflow.llm.training import SAMPLE_BYTES, Adam, fold, sigmoid

STEPS = 64
UNITS = 8
BATCHES = 500
BATCH = 128
# Texts are scored together up to this many bytes, longer ones in parts; a multiple of STEPS.
BLOCK = 1 << 18

# The labelled sample: about so many texts in all, spread evenly over the most frequent languages.
SAMPLE_TEXTS = 2000
LANGUAGES = 200

# Documents of this fold are never learned from.
FOLDS, HELD_OUT = 4, 2
UNKNOWN = "und"


def _stretches(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all stretches (STEPS, stretches), how many of each are real, and the text each is from."""
    size = np.array([len(t) for t in texts])
    count = -(-size // STEPS)
    data = b"".join(t.ljust(n * STEPS, b"\0") for t, n in zip(texts, count.tolist()))
    owner = np.repeat(np.arange(len(texts)), count)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    real = np.minimum(size[owner] - number * STEPS, STEPS)
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(-1, STEPS).T), real, owner


class LanguageNetwork:
    """The network; all weights are plain arrays."""

    def __init__(self, languages: Sequence[str], seed: int = 5):
        rng = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3, shape).astype(np.float32)

        self.languages = list(languages)
        self.weights = {
            "input": normal(2, 3 * UNITS, 256),
            "state": normal(2, 3 * UNITS, UNITS),
            "output": normal(2, len(self.languages), UNITS),
            "offset": np.zeros((len(self.languages), 1), dtype=np.float32),
        }

    def _read(self, data: np.ndarray, way: int, keep: list | None = None) -> np.ndarray:
        """States of one gated unit at every byte; ``keep`` collects what learning needs."""
        table, weights = self.weights["input"][way], self.weights["state"][way]
        state = np.zeros((UNITS, data.shape[1]), dtype=np.float32)
        states = np.empty((STEPS, *state.shape), dtype=np.float32)
        for t in range(STEPS)[:: -1 if way else 1]:
            gates, own = table.take(data[t], axis=1), weights @ state
            update, reset = sigmoid(gates[: 2 * UNITS] + own[: 2 * UNITS]).reshape(2, UNITS, -1)
            fresh = np.tanh(gates[2 * UNITS :] + reset * own[2 * UNITS :])
            if keep is not None:
                keep.append((t, state, update, reset, fresh, own[2 * UNITS :]))
            state = fresh + update * (state - fresh)
            states[t] = state
        return states

    def _shares(self, states: Sequence[np.ndarray]) -> np.ndarray:
        """Probability of every language at every byte (STEPS, languages, stretches)."""
        force = sum(self.weights["output"][way] @ states[way] for way in (0, 1)) + self.weights["offset"]
        share = np.exp(force - force.max(axis=1, keepdims=True))
        return share / share.sum(axis=1, keepdims=True)

    def totals(self, texts: Sequence[bytes]) -> np.ndarray:
        """Sums of the bytes' probabilities per text and language."""
        data, real, owner = _stretches(texts)
        shares = self._shares([self._read(data, way) for way in (0, 1)])
        sums = np.einsum("tcb,tb->cb", shares, (np.arange(STEPS)[:, None] < real).astype(np.float32))
        return np.stack([np.bincount(owner, row, minlength=len(texts)) for row in sums], axis=1)

    def gradients(self, data: np.ndarray, real: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean log loss over the real bytes of some stretches, and its gradients."""
        w, keep = self.weights, ([], [])
        states = [self._read(data, way, keep[way]) for way in (0, 1)]
        shares = self._shares(states)
        counted = (np.arange(STEPS)[:, None] < real) / np.float32(real.sum())
        each = np.arange(len(labels))
        loss = float(-(np.log(shares[:, labels, each] + 1e-12) * counted).sum())
        error = shares * counted[:, None]
        error[:, labels, each] -= counted
        found = {k: np.zeros_like(v) for k, v in w.items()}
        found["offset"] += error.sum(axis=(0, 2))[:, None]
        for way in (0, 1):
            found["output"][way] = np.einsum("tcb,tub->cu", error, states[way])
            to_states = w["output"][way].T @ error
            to_gates = np.empty((STEPS, 3 * UNITS, len(labels)), dtype=np.float32)
            carried = np.zeros((UNITS, len(labels)), dtype=np.float32)
            for t, before, update, reset, fresh, own in reversed(keep[way]):
                to_state = carried + to_states[t]
                to_fresh = to_state * (1 - update) * (1 - fresh * fresh)
                to_gates[t, :UNITS] = to_state * (before - fresh) * update * (1 - update)
                to_gates[t, UNITS : 2 * UNITS] = to_fresh * own * reset * (1 - reset)
                to_gates[t, 2 * UNITS :] = to_fresh
                to_own = np.concatenate([to_gates[t, : 2 * UNITS], to_fresh * reset])
                found["state"][way] += to_own @ before.T
                carried = to_state * update + w["state"][way].T @ to_own
            for gate in range(3 * UNITS):
                found["input"][way, gate] = np.bincount(data.ravel(), to_gates[:, gate].ravel(), minlength=256)
        return loss, found

    def fit(self, texts: Sequence[bytes], labels: np.ndarray, seed: int = 5) -> LanguageNetwork:
        """Learn from texts and the numbers of their languages, each language as often as the others."""
        data, real, owner = _stretches(texts)
        if not len(owner):
            return self
        rng, step = np.random.default_rng(seed), Adam(self.weights, 0.01)
        of_language = [found for k in range(len(self.languages)) if len(found := np.flatnonzero(labels[owner] == k))]
        for _ in range(BATCHES):
            own = [of_language[k] for k in rng.integers(0, len(of_language), BATCH)]
            batch = np.array([stretches[rng.integers(len(stretches))] for stretches in own])
            step.update(self.gradients(data[:, batch], real[batch], labels[owner[batch]])[1])
        return self


def has_letter(name: str) -> Column:
    """Whether a text holds a letter of any script."""
    return F.coalesce(F.col(name).rlike(r"\p{L}"), F.lit(False))


def fit_languages(docs: DataFrame, chosen: Column | None = None) -> LanguageNetwork:
    """The network fitted to a bounded sample of documents with a known language.

    By default the held-out fold isn't learned from.  Longer texts than
    ``SAMPLE_BYTES`` are only scored.
    """
    chosen = fold(FOLDS) != HELD_OUT if chosen is None else chosen
    fit = F.col("lang").isNotNull() & chosen & has_letter("text") & (F.octet_length("text") <= SAMPLE_BYTES)
    lang = F.col("lang").cast("string")
    known = docs.where(fit).select("doc_id", lang.alias("lang"), utf8("text").alias("text"))
    most = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    languages = sorted(row.lang for row in most)
    if not languages:
        return LanguageNetwork([])
    # Of a language's documents, the hash of the id picks about its share of the sample.
    count = F.create_map(*[F.lit(value) for row in most for value in (row.lang, row["count"])])[F.col("lang")]
    sample = known.where(F.pmod(F.xxhash64("doc_id"), count) < SAMPLE_TEXTS // len(languages))
    rows = sample.limit(2 * SAMPLE_TEXTS).collect()
    pairs = sorted((row.lang, bytes(row.text)) for row in rows)
    labels = np.searchsorted(languages, [lang for lang, _ in pairs])
    return LanguageNetwork(languages).fit([text for _, text in pairs], labels)


def _probabilities(network: LanguageNetwork, texts: pa.Array) -> np.ndarray:
    """Probabilities per text and language, taking up to about ``BLOCK`` bytes at a time."""
    sums = np.zeros((len(texts), len(network.languages)))
    sizes = np.ones(len(texts))
    if not network.languages:
        return sums
    parts, rows, held = [], [], 0
    for i, text in enumerate(texts):
        text = text.as_py()
        sizes[i] = max(len(text), 1)
        for start in range(0, len(text), BLOCK):
            parts.append(text[start : start + BLOCK])
            rows.append(i)
            held += len(parts[-1])
            if held >= BLOCK:
                np.add.at(sums, rows, network.totals(parts))
                parts, rows, held = [], [], 0
    if parts:
        np.add.at(sums, rows, network.totals(parts))
    return sums / sizes[:, None]


def identified(docs: DataFrame, network: LanguageNetwork) -> DataFrame:
    """``doc_id``, most likely language ``lang_pred`` and its probability ``score`` of every whole text.

    Missing texts and texts without a letter are of language ``und``, with score 0;
    so is every text if no language was learned.
    """

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*network.languages, UNKNOWN], dtype=object)
        for batch in slices(batches):
            likely = np.zeros((len(batch), len(names)))
            likely[:, :-1] = _probabilities(network, batch.column("text"))
            likely[~batch.column("known").to_numpy(zero_copy_only=False)] = 0
            best = np.where(likely.any(axis=1), likely.argmax(axis=1), len(names) - 1)
            score = likely[np.arange(len(batch)), best].clip(0, 1)
            columns = [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    texts = docs.select("doc_id", utf8("text").alias("text"), has_letter("text").alias("known"))
    return texts.mapInArrow(mapped, schema_like(texts, ["doc_id"], "lang_pred string, score double"))


def run_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by a network fitted to documents of the other folds."""
    docs = read_corpus(spark, root, "documents")
    found = identified(docs, fit_languages(docs))
    return found.select("doc_id", (fold(FOLDS) == HELD_OUT).alias("held_out"), "lang_pred", "score")
