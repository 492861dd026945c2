import math
import random
import re
from collections import Counter

import pytest

from campusflow.llm import ranking

DOCS = "doc_id long, text string, score string, item_id string"
ITEMS = "item_id long, text string, doc_id string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _expected(docs, items, top):
    """Every document scored for every item."""
    texts = [(row[0], Counter(_terms(row[1]))) for row in docs]
    sizes = [sum(own.values()) for _, own in texts]
    known, total = sum(n > 0 for n in sizes), sum(sizes)
    holding = Counter(term for _, own in texts for term in own)
    asked = {}
    for item, text, *_ in items:
        asked.setdefault(item, set()).update(_terms(text))
    out = []
    for item, terms in asked.items():
        scores = []
        for (doc_id, own), n in zip(texts, sizes):
            m = 10 + 90 * n * known // total if total else 0
            score = sum(
                math.floor(1000 * math.log((2 * known + 2) / (2 * holding[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                for t in terms if t in own
            )
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id or 0))
        for rank, (score, known_id, doc_id) in enumerate(sorted(scores)[:top], 1):
            out.append((item, rank, doc_id if known_id else None, -score))
    return sorted(out, key=str)


def _rows(seed, count):
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("the", "Éa", "x9", "日", "on") for b in range(40)] + ["The"] * 90 + ["of"] * 60
    gaps = [" ", " ", ", ", "\n", "_", "-"]
    return ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.choice([0, 3, 20, 200]))) for _ in range(count)]


@pytest.mark.parametrize("cells", [1 << 23, 64])
def test_equals_scoring_every_document(spark, monkeypatch, cells):
    monkeypatch.setattr(ranking, "CELLS", cells)
    monkeypatch.setattr(ranking, "BLOCK_DOCS", 4)
    texts = _rows(1, 700)
    docs = [(i, text, "x", "y") for i, text in enumerate(texts)]
    docs += [(1000 + i, texts[5], "x", "y") for i in range(40)] + docs[:9]
    docs += [(None, texts[5], "x", "y"), (2000, None, "x", "y"), (2001, "", None, None), (2002, texts[7] * 500, "x", "y")]
    items = [(i, text[:150], "z") for i, text in enumerate(_rows(2, 30) + texts[5:8])]
    items += [(3, "another the5", "z"), items[4], (None, "日7", "z"), (50, None, "z"), (51, "unseen", "z")]
    got = ranking.ranked_documents(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    expected = _expected(docs, items, 10)
    assert sorted(map(tuple, got.collect()), key=str) == expected and len(expected) > 200


def test_many_items_take_several_passes(spark, monkeypatch):
    monkeypatch.setattr(ranking, "PAIRS", 40)
    docs = [(i, text, "", "") for i, text in enumerate(_rows(3, 60))]
    items = [(i, text[:60], "") for i, text in enumerate(_rows(4, 12))]
    got = ranking.ranked_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), 3)
    assert sorted(map(tuple, got.collect()), key=str) == _expected(docs, items, 3)


def test_long_texts_in_parts_cut_no_term(monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK", 50)
    text = " ".join(_rows(5, 8)).encode()
    parts = list(ranking._parts(text))
    assert b"".join(parts) == text and len(parts) > 5
    assert [t for part in parts for t in _terms(part.decode())] == _terms(text.decode())


def test_bounds_hold_for_every_block():
    import numpy as np

    rng = np.random.default_rng(2)
    rows, terms = np.nonzero(rng.random((500, 30)) < 0.2)
    shard = ranking.Shard(np.arange(500), rows, terms, rng.integers(1, 1000, len(rows)))
    for column in range(30):
        docs, starts, greatest = shard.blocks(column)
        assert sorted(docs) == sorted(rows[terms == column])
        block = np.searchsorted(starts, np.arange(len(docs)), side="right") - 1
        assert (shard.values[docs] <= greatest[block]).all()


def test_no_documents_and_no_items(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a b", "")], ITEMS)
    assert ranking.ranked_documents(docs, items).collect() == []
    assert ranking.ranked_documents(spark.createDataFrame([(1, "a", "", "")], DOCS), items.where("false")).collect() == []
