import os
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from campusflow.llm.bpe import PATTERN, RANKS, decode, encode, encoder, read_ranks

SCHEMA = "doc_id long, text string, ids string, decoded string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
CODE = encoder(VOCABULARY)
LIBRARY = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(VOCABULARY), special_tokens={})


def _ids(text):
    return np.frombuffer(CODE.encode(text), dtype="<u4").tolist()


parts = st.sampled_from([", ", ". ", ".\n", ".", ",", "\0", "\x1f", " ", "  ", "\n", "\t", "\x1c", "\xa0", "'s", "'", "the", "ing", "Ünïcode", "123", "…", "!!", "漢字", "aaaa", "<|endoftext|>"])


@settings(max_examples=2500, deadline=None)
@given(st.lists(st.one_of(parts, st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=4)), max_size=20).map("".join))
def test_ids_equal_the_library(text):
    assert _ids(text) == LIBRARY.encode_ordinary(text)
    assert CODE.decode(CODE.encode(text)) == text.encode()


@pytest.mark.parametrize("symbols", ["a", "ab", "abcdefghijklmnopqrstuvwxyz", "=-", "ing", "é"])
def test_long_pieces_equal_the_library(symbols):
    rng = random.Random(8)
    for n in (31, 33, 64, 1000, 3001):
        text = "".join(rng.choice(symbols) for _ in range(n))
        assert _ids(text) == LIBRARY.encode_ordinary(text)


def test_tables_round_trip(spark):
    rows = [(1, "Hello  world", "x", "y"), (1, "Hello  world", "x", "y"), (2, None, None, None), (3, "", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    encoded = encode(docs)
    assert encoded.columns == ["doc_id", "text", "decoded", "ids"]
    got = sorted((r.doc_id, bytes(r.decoded)) for r in decode(encoded).collect())
    assert got == [(1, b"Hello  world"), (1, b"Hello  world"), (2, b""), (3, b"")]
    assert decode(encode(spark.createDataFrame([], SCHEMA))).collect() == []
