import os
import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from campusflow.llm import eliasfano
from campusflow.llm.tokenfiles import TOKENIZER, TokenFile, _encoder, pack, read_tokens, write_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
SCHEMA = "text string, doc_id long, start string, path string"


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 20), st.integers(0, 1 << 60)), max_size=900))
def test_elias_fano_round_trip(values):
    values.sort()
    data = b"xy" + eliasfano.encode(np.array(values, dtype=np.uint64)) + b"z"
    coded = eliasfano.EliasFano(data, 2)
    assert coded.values().tolist() == values and coded.end == len(data) - 1
    assert [coded[i] for i in range(len(values))] == values


def test_elias_fano_sparse_stretches():
    values = np.sort(np.random.default_rng(1).integers(0, 1 << 20, 5000) ** 2)
    coded = eliasfano.EliasFano(eliasfano.encode(values))
    assert [coded[i] for i in range(0, 5000, 7)] == values[::7].tolist()
    assert len(eliasfano.encode(values)) < 5000 * 5


def test_file_gives_documents_back():
    ids = [np.arange(n, dtype="<u4") for n in (3, 1, 70_000)]
    found = TokenFile(pack([None, -5, 9], ids))
    assert found.doc_ids() == [None, -5, 9]
    assert all((found[i] == ids[i]).all() for i in range(3))


def test_ids_equal_the_library():
    library = Tokenizer.from_file(VOCABULARY)
    library.encode_special_tokens = True
    rng = random.Random(4)
    parts = [", ", ". ", ".\n", "the", "Ünï", " ", " ", "  ", "\n", "'s", "12", "…", "漢", "<|endoftext|>", "\x00", "aaaa"]
    for _ in range(500):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(20)))
        assert np.frombuffer(_encoder(VOCABULARY).encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_write_and_read_back(spark, tmp_path, monkeypatch):
    rows = [(f"text {i} " * (i % 13), i * 3 - 40, "x", "y") for i in range(300)]
    rows += [(None, 1000, None, None), ("no id", None, "", ""), ("twice", 1001, "", ""), ("twice", 1001, "", "")]
    random.Random(1).shuffle(rows)
    write_tokens(spark.createDataFrame(rows, SCHEMA).repartition(5), str(tmp_path / "a"))
    got = sorted(read_tokens(spark, str(tmp_path / "a")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[1] for r in rows), key=lambda i: -99 if i is None else i)
    texts, start = {r[1]: r[0] for r in rows}, 0
    for r in got:
        ids = _encoder(VOCABULARY).encode(texts[r.doc_id] or "") + (2).to_bytes(4, "little")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += r.n_tokens


def test_empty_table(spark, tmp_path):
    write_tokens(spark.createDataFrame([], SCHEMA), str(tmp_path / "b"))
    assert read_tokens(spark, str(tmp_path / "b")).collect() == []
