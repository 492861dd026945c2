import random

import numpy as np
import pytest

from campusflow.llm.quality import ByteNetwork, fit_quality
from campusflow.llm.quality import scored as quality_scored
from campusflow.llm.toxicity import GatedNetwork, fit_toxicity, without_toxic
from campusflow.llm.toxicity import scored as toxicity_scored
from campusflow.llm.training import fold

DOCS = "doc_id long, text string, score string"
LABELS = "doc_id long, quality int, toxic int, text string"


def _texts(seed, n=400):
    """Made-up texts; half hold insults somewhere, every third is full of symbols."""
    rng = random.Random(seed)
    words = [a + b for a in ("ka", "lo", "mi", "ten", "ros") for b in ("na", "vel", "tri", "so", "bard")]
    texts, toxic, junk = [], [], []
    for i in range(n):
        own = [rng.choice(words) for _ in range(rng.randrange(20, 300))]
        toxic.append(i % 2)
        junk.append(i % 3 == 0)
        if i % 2:
            for _ in range(3):
                own[rng.randrange(len(own))] = rng.choice(["Blockhead", "nitwit!"])
        texts.append((" ### " if junk[-1] else " ").join(own).encode())
    return texts, np.array(toxic, np.float32), 1 - np.array(junk, np.float32)


def test_networks_tell_held_out_texts_apart():
    texts, toxic, good = _texts(1)
    others, other_toxic, other_good = _texts(2)
    found = GatedNetwork().fit(texts, toxic).scores(others) >= 0.7
    assert (found == other_toxic).mean() > 0.97
    network = ByteNetwork().fit(texts, good)
    assert np.mean([(network.score(t) >= 0.5) == g for t, g in zip(others, other_good)]) > 0.97


def test_insult_is_found_wherever_it_stands():
    texts, toxic, _ = _texts(1)
    network = GatedNetwork().fit(texts, toxic)
    clean = b"kana lovel tritri misoso " * 60_000
    for at in (0, len(clean) // 2 // 25 * 25, len(clean) - 25):
        placed = clean[:at] + b"nitwit blockhead nitwit " + clean[at:]
        assert network.scores([clean[:2000]])[0] < 0.7 < network.scores([placed])[0]


@pytest.mark.parametrize("fit, scored", [(fit_quality, quality_scored), (fit_toxicity, toxicity_scored)])
def test_odd_rows_get_scores(spark, fit, scored):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n", None), (4, "a", "x"), (4, "a", "x"), (5, "kana " * 300_000, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, i % 2, i % 2, "x") for i in range(9)] + [(10, None, None, None)], LABELS)
    got = scored(docs, fit(docs, labels)).collect()
    assert sorted(r.doc_id for r in got) == [1, 2, 3, 4, 4, 5]
    assert all(0 <= r.score <= 1 for r in got)
    empty = spark.createDataFrame([], DOCS)
    assert scored(empty, fit(empty, spark.createDataFrame([], LABELS))).collect() == []


def test_only_other_folds_are_learned_from_and_toxic_rows_go(spark):
    texts, toxic, good = _texts(3, 300)
    docs = spark.createDataFrame([(i, t.decode(), "x") for i, t in enumerate(texts)], DOCS)
    true = spark.createDataFrame([(i, int(good[i]), int(toxic[i]), "x") for i in range(300)], LABELS)
    held = {r.doc_id for r in docs.where(fold(3) == 1).collect()}
    flipped = spark.createDataFrame(
        [(i, 0, int(toxic[i]) if i not in held else 1 - int(toxic[i]), "x") for i in range(300)], LABELS
    )
    left = [{r.doc_id for r in without_toxic(docs, labels).collect()} for labels in (true, flipped)]
    assert left[0] == left[1]
    assert np.mean([(i in left[0]) != bool(toxic[i]) for i in range(300)]) > 0.95
