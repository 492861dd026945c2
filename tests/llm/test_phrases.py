import random
import re
from collections import Counter

import numpy as np
import pytest

from campusflow.llm import phrases

DOCS = "doc_id long, lang string, text string, phrase string, n string"


def _expected(rows, top, least, longest=5):
    """Collocations by counting every phrase."""
    counts, total = {}, Counter()
    for _, lang, text, *_ in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for i in range(len(words)):
                for size in range(1, min(longest, len(words) - i) + 1):
                    own = counts.setdefault(lang, Counter())
                    own[tuple(words[i : i + size])] += 1
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {longer[i : i + size] for longer, f in frequent.items() for size in range(2, len(longer))
                  for i in range(len(longer) - size + 1) if f >= frequent[longer[i : i + size]]}
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                cuts = [(1000 * a * total[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                ranked.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def _rows(seed, size=300):
    rng = random.Random(seed)
    words = ["a", "B", "été", "of", "the", "New", "york", "x|y", "#", "日本", "Ünter", "z" * 70]
    fixed = ["new York city of The", "of the", "a a a a a a", "日本 été"]
    rows = []
    for i in range(size):
        text = "".join(
            rng.choice([rng.choice(words), rng.choice(fixed)]) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", " "])
            for _ in range(rng.randrange(40))
        )
        rows.append((i, rng.choice(["en", "en", "fr", None, "und"]), text, "x", "y"))
    return rows + rows[:20] + [(None, None, None, None, None), (1, "en", "", "", ""), (2, "de", " . ", "", "")]


@pytest.mark.parametrize("shards", [1, 3])
def test_equals_counting_every_phrase(spark, shards):
    rows = _rows(1)
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    got = phrases.collocations(docs, top=40, least=12, shards=shards)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = _expected(rows, 40, 12)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 60


def test_long_texts_are_counted_across_their_parts(spark, monkeypatch):
    rng = random.Random(4)
    text = " ".join(rng.choice(["aa", "b", "cc", "d", "e" * 30]) for _ in range(3000))
    parts = []
    monkeypatch.setattr(phrases, "BLOCK", 500)
    for part, limit in phrases._parts(text.encode(), 5):
        words = phrases.Words([part], ["en"], limit)
        parts += [p for size in (1, 5) for p in words.phrases(
            np.arange(min(words.fresh, len(words.codes) - size + 1)), size).to_pylist()]
    words = text.split(" ")
    assert Counter(parts) == Counter([*words, *(" ".join(words[i : i + 5]) for i in range(len(words) - 4))])


def test_a_full_table_of_frequent_phrases_changes_nothing(spark):
    docs = spark.createDataFrame(_rows(2), DOCS)
    small = phrases.frequent_phrases(docs, least=12, table_bits=64)
    assert sorted(small.collect()) == sorted(phrases.frequent_phrases(docs, least=12).collect())


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).collect() == []
