import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from campusflow.llm import languages
from campusflow.llm.languages import STEPS, UNITS, LanguageNetwork, fit_languages, identified
from campusflow.llm.training import fold

DOCS = "doc_id long, lang string, text string, score string"
SYLLABLES = {"aa": ["ka", "lo", "mi", "ten"], "bb": ["kö", "scht", "ver", "ung"], "cc": ["漢", "字", "仮", "名"]}


def _text(rng, lang, words):
    """Made-up words of a made-up language."""
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


def _sigmoid(x):
    return 1 / (1 + np.exp(-x))


def _loop_probabilities(network, text):
    """The network written out byte by byte."""
    total = np.zeros(len(network.languages))
    for start in range(0, len(text), STEPS):
        data = text[start : start + STEPS].ljust(STEPS, b"\0")
        states = np.zeros((2, STEPS, UNITS))
        for way in (0, 1):
            state = np.zeros(UNITS)
            for t in range(STEPS) if way == 0 else reversed(range(STEPS)):
                into = network.weights["input"][way][:, data[t]].astype(float)
                own = network.weights["state"][way].astype(float) @ state
                update = _sigmoid(into[:UNITS] + own[:UNITS])
                reset = _sigmoid(into[UNITS : 2 * UNITS] + own[UNITS : 2 * UNITS])
                fresh = np.tanh(into[2 * UNITS :] + reset * own[2 * UNITS :])
                state = update * state + (1 - update) * fresh
                states[way, t] = state
        for t in range(min(STEPS, len(text) - start)):
            force = sum(network.weights["output"][way] @ states[way, t] for way in (0, 1)) + network.weights["offset"][:, 0]
            total += np.exp(force) / np.exp(force).sum()
    return total / len(text)


def test_probabilities_equal_a_plain_loop():
    network = LanguageNetwork(["aa", "bb", "cc"])
    texts = [b"a", "größe 漢字 ".encode() * 20, b"x" * STEPS, b"y" * (STEPS + 1)]
    got = network.totals(texts) / np.array([[len(t)] for t in texts])
    assert np.allclose(got, [_loop_probabilities(network, t) for t in texts], atol=1e-5)


def test_gradients_equal_small_changes():
    network = LanguageNetwork(["aa", "bb", "cc"])
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    data, real, owner = languages._stretches([b"some text " * 9, b"other", b"more of it " * 4])
    labels = np.array([0, 2, 1])[owner]
    _, found = network.gradients(data, real, labels)
    rng = np.random.default_rng(1)
    for name, weights in network.weights.items():
        for _ in range(12):
            at = tuple(rng.integers(0, n) for n in weights.shape)
            if name == "input":
                at = (*at[:2], rng.choice(data.ravel()))
            kept, losses = weights[at], []
            for change in (0.01, -0.01):
                weights[at] = kept + change
                losses.append(network.gradients(data, real, labels)[0])
            weights[at] = kept
            assert found[name][at] == pytest.approx((losses[0] - losses[1]) / 0.02, abs=2e-4)


def test_held_out_documents_are_told_apart_and_not_learned_from(spark):
    rng = random.Random(2)
    truth = [rng.choice(sorted(SYLLABLES)) for _ in range(240)]
    texts = [_text(rng, lang, rng.randrange(10, 80)) for lang in truth]
    docs = spark.createDataFrame([(i, lang, text, "x") for i, (lang, text) in enumerate(zip(truth, texts))], DOCS)
    held = {row.doc_id for row in docs.where(fold(4) == 2).collect()}
    wrong = spark.createDataFrame(
        [(i, "zz" if i in held else lang, text, "x") for i, (lang, text) in enumerate(zip(truth, texts))], DOCS
    )
    got = [{r.doc_id: r.lang_pred for r in identified(docs, fit_languages(d)).collect()} for d in (docs, wrong)]
    assert got[0] == got[1] and set(got[0].values()) == set(SYLLABLES)
    assert np.mean([got[0][i] == truth[i] for i in held]) > 0.97


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(languages, "BATCHES", 30)
    rows = [(1, None, None, "x"), (2, "aa", "", None), (3, "aa", " 12 %% \n", "x"), (4, None, "é", "x"), (None, "bb", "ung", "x"),
            (5, "aa", "ka lo mi", "x"), (5, "aa", "ka lo mi", "x"), (6, "bb", "ver ung " * 200_000, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    got = sorted((r.doc_id or 0, r.lang_pred, r.score) for r in identified(docs, fit_languages(docs, F.lit(True))).collect())
    assert [r[0] for r in got] == [0, 1, 2, 3, 4, 5, 5, 6]
    assert [r[1:] for r in got[1:4]] == [("und", 0)] * 3
    assert all(r[1] in ("aa", "bb") and 0 < r[2] <= 1 for r in [got[0], *got[4:]])
    empty = spark.createDataFrame([], DOCS)
    assert identified(empty, fit_languages(empty)).collect() == []
    assert {r.lang_pred for r in identified(docs, fit_languages(empty)).collect()} == {"und"}
