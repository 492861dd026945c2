import random

import xxhash

from campusflow.llm.simhash import fingerprint, links, near_duplicates, one_of_each

SCHEMA = "doc_id long, text string, fp string"


def _plain(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    if not words:
        return 0
    grams = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(values: dict[int, int], distance: int) -> dict[int, int]:
    root = {k: k for k in values}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in values:
        for b in values:
            if a < b and (values[a] ^ values[b]).bit_count() <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: find(k) for k in values}


def test_fingerprint_equals_plain_count():
    rng = random.Random(1)
    texts = ["", " \t", "One", "a b\x0bc", "É x Y z é", " ".join(rng.choice("abcdefgh") for _ in range(70_000))]
    assert [fingerprint(t.encode()) for t in texts] == [_plain(t) for t in texts]


def test_groups_equal_all_pairs(spark):
    rng = random.Random(2)
    base = " ".join(f"w{rng.randrange(400)}" for _ in range(300))
    rows = [(0, None, "x"), (1, "", "x"), (2, base, None), (3, base, "x")]
    for i in range(4, 120):
        words = base.split()
        for _ in range(rng.randrange(5)):
            words[rng.randrange(300)] = f"v{i}"
        rows.append((i, " ".join(words) if i % 3 else f"other text {i} of its own", "x"))
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    values = {i: _plain(t or "") for i, t, _ in rows}
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == values
    assert {r.doc_id: r.component_id for r in got} == _groups(values, 4)


def test_links_reach_every_near_fingerprint(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(40)]
    for v in values[:20]:
        for n in (1, 2, 3, 4, 5, 6):
            values.append(v ^ sum(1 << b for b in rng.sample(range(64), n)))
    numbered = dict(enumerate(sorted(set(values))))
    signed = {v - (1 << 64) if v >> 63 else v: k for k, v in numbered.items()}
    found = links(spark.createDataFrame([(v,) for v in signed], "fp long"), at_once=3000).collect()
    root = _groups(numbered, 4)
    joined = {k: k for k in numbered}
    for _ in numbered:
        for r in found:
            low = min(joined[signed[r.a]], joined[signed[r.b]])
            joined[signed[r.a]] = joined[signed[r.b]] = low
    assert all(root[signed[r.a]] == root[signed[r.b]] for r in found)
    assert joined == root


def test_repeated_rows_and_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).collect() == []
    twice = spark.createDataFrame([(7, "a b c d e", "x"), (7, "a b c d e", "x"), (9, "A b c d e", "y")], SCHEMA)
    assert [r.component_id for r in near_duplicates(twice).collect()] == [7, 7, 7]
    left = one_of_each(twice)
    assert left.columns == ["doc_id", "text", "fp"]
    assert [r.doc_id for r in left.collect()] == [7]


def test_of_texts_that_share_an_id_only_copies_go(spark):
    rows = [
        (1, "a b c d e", "x"), (2, "a b c d e", "x"), (2, "some other text of its own", "x"), (3, "some other text of its own", "y"),
        (None, "a b c d e", "x"), (None, "one more that has no id", "x"), (None, "one more that has no id", "x"), (4, None, "x"), (4, "", "x"),
    ]
    left = one_of_each(spark.createDataFrame(rows, SCHEMA)).collect()
    kept = sorted((r.doc_id or 0, r.text or "") for r in left)
    assert kept == [(0, "one more that has no id"), (1, "a b c d e"), (2, "some other text of its own"), (4, "")]
