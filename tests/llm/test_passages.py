import random
from collections import Counter

from campusflow.llm.passages import remove_repeats

SCHEMA = "doc_id long, text string, kept string"


def _plain(texts: list[bytes], length: int) -> list[tuple[bytes, int]]:
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = bytes(gone).split(b"\0")
        out.append((bytes(c for c, g in zip(t, gone) if not g), sum(bool(r) for r in runs)))
    return out


def _check(spark, texts, monkeypatch=None):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = _plain([(t or "").encode() for t in texts], 400)
    assert len(got) == len(texts)
    for i, (kept, spans) in enumerate(want):
        assert (bytes(got[i].kept), len(got[i].spans)) == (kept, spans), i
        assert got[i].n_bytes == len((texts[i] or "").encode())


def _prose(rng, n):
    return "".join(rng.choice("abcdefghijklmnop é\n") for _ in range(n))


def test_equals_comparing_every_string(spark):
    rng = random.Random(5)
    shared = [_prose(rng, n) for n in (399, 400, 401, 520, 900, 1500)]
    texts = [None, "", "short", "ab" * 700, "z" * 2000, _prose(rng, 3000)]
    for i in range(60):
        parts = [_prose(rng, rng.randrange(300))]
        for _ in range(rng.randrange(4)):
            s = rng.choice(shared)
            a = rng.randrange(0, len(s) // 3)
            parts += [s[a : len(s) - rng.randrange(0, 40)], _prose(rng, rng.choice([0, 1, 30, 500]))]
        texts.append("".join(parts))
    texts += [texts[10], texts[11], texts[12] + "!", "?" + texts[12]]
    _check(spark, texts)


def test_text_longer_than_a_slice(spark, monkeypatch):
    monkeypatch.setattr("campusflow.llm.passages.SLICE", 1 << 10)
    rng = random.Random(6)
    long = _prose(rng, 9000)
    _check(spark, [long, long[3000:7000], _prose(rng, 2000) + long[500:1100], long[:4000] + "#" + long[4001:]])


def test_repeated_rows_and_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
    text = _prose(random.Random(7), 450)
    got = remove_repeats(spark.createDataFrame([(1, text, ""), (1, text, ""), (1, "other", ""), (None, text[:20], "")], SCHEMA))
    assert sorted(len(r.kept) for r in got.collect()) == sorted([0, 0, 5, len(text[:20].encode())])
