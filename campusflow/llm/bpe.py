"""Byte-level BPE encoding and decoding as a tree reduction.

A text is encoded in halves that are joined again.  The join re-encodes a
window of tokens on both sides of the boundary and widens it until the tokens
that stay outside are certain: a token sequence is the BPE encoding of its bytes
exactly if every two neighbours, encoded together, give themselves, so only the
two seams of the window need a check.  This bounds the work for very long
pieces, which a plain merge loop handles in quadratic time.

No token crosses a match of the split pattern, so at those boundaries the join
is plain concatenation.  Texts are cut there, and workers remember the ids of
the pieces they have met.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.storage import read_corpus, schema_like, slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"

# Pieces of at most so many bytes are merged directly, by the tokenizer library; longer ones are halved.
LEAF = 8
REMEMBERED = 200_000

_PIECES = regex.compile(PATTERN).findall
# The same pattern for texts in ASCII, where the standard library's module is faster.
_ASCII_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""
_ASCII_PIECES = re.compile(_ASCII_PATTERN, re.ASCII).findall

# Control characters that mark cuts in a text that has none of them, and parts without a space before them.
_CUT, _BARE = "\x1f", "\0"
_MARKS = {
    ", ": f"{_CUT}{_BARE},{_CUT}",
    ". ": f"{_CUT}{_BARE}.{_CUT}",
    ".\n": f"{_CUT}{_BARE}.\n{_CUT}{_BARE}",
    " ": _CUT,
}
_STOPS = frozenset([f"{_BARE},", f"{_BARE}.", f"{_BARE}.\n"])


class Remembered(dict):
    """Ids of single pieces by their text, for about the last ``REMEMBERED`` pieces.

    When half of these are held, they become the older half.  Pieces that occur
    again are taken over from there, so frequent ones are never looked up twice.
    """

    def __init__(self, ids: Callable[[str], bytes]):
        super().__init__()
        self._ids = ids
        self._older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self._older.get(piece)
        if ids is None:
            ids = self._ids(piece)
        if len(self) >= REMEMBERED // 2:
            self._older = dict(self)
            self.clear()
        self[piece] = ids
        return ids

    def forget(self) -> None:
        """Free all pieces."""
        self._older = {}
        self.clear()


class Words(Remembered):
    """Ids by word: of a space and the word, or without the space if the word starts with ``_BARE``.

    Only plain words are remembered; others are put together from their pieces.
    ``doubtful`` tells that a word since ended in a sign that could belong
    together with one after it.
    """

    def __init__(self, ids: Callable[[str], bytes]):
        super().__init__(lambda word: ids(_spaced(word)))
        self._pieces = Remembered(ids)
        self.doubtful = False

    def __missing__(self, word: str) -> bytes:
        if word in _STOPS:
            ids = self[word] = self.plain(_spaced(word))
            return ids
        if word.removeprefix(_BARE).isalpha():
            return super().__missing__(word)
        self.doubtful |= word != _BARE and not word[-1:].isalnum()
        return self.plain(_spaced(word))

    def plain(self, text: str) -> bytes:
        """Ids of any text, piece by piece."""
        return b"".join(map(self._pieces.__getitem__, split(text)))

    def forget(self) -> None:
        super().forget()
        self._pieces.forget()


class PieceCode:
    """Encodes texts piece by piece with ``ids``, which gives the ids of one match of the split pattern.

    Prose is cut at spaces and at the full stops and commas before them, which
    takes a few string operations; only texts with other spacing, or with signs
    next to those, go through the split pattern as a whole.
    """

    def __init__(self, ids: Callable[[str], bytes]):
        self._words = Words(ids)

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if text[:1].isalnum() and _evenly_spaced(text) and _CUT not in text and _BARE not in text:
            marked = f"{_BARE}{text[:-1]}{_CUT}{_BARE}." if text[-1:] == "." else _BARE + text
            for sign, mark in _MARKS.items():
                marked = marked.replace(sign, mark)
            self._words.doubtful = False
            ids = b"".join(map(self._words.__getitem__, marked.split(_CUT)))
            if not self._words.doubtful:
                return ids
        return self._words.plain(text)

    def forget(self) -> None:
        """Free the pieces met so far; tasks do so at their end, as idle workers keep their memory."""
        self._words.forget()


def _evenly_spaced(text: str) -> bool:
    """Whether white space is only single spaces and line feeds between other characters."""
    if "  " in text or " \n" in text or "\n " in text or "\n\n" in text:
        return False
    return text.replace("\n", "").isprintable()  # no white space but the space is printable


def _spaced(word: str) -> str:
    return word[1:] if word[:1] == _BARE else " " + word


def packed(ids: list[int]) -> bytes:
    """``ids`` as little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def split(text: str) -> list[str]:
    """The matches of the split pattern in ``text``."""
    return (_ASCII_PIECES if text.isascii() else _PIECES)(text)


class TreeEncoder:
    """Encodes and decodes with the ranks of a vocabulary; ids travel as little-endian 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self._bytes = {rank: token for token, rank in ranks.items()}
        # Merges the pair of lowest rank, from the left, until none is left.
        self._merged = tiktoken.Encoding("leaves", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})._encode_single_piece
        self._code = PieceCode(lambda piece: packed(self.piece(piece.encode())))
        self.encode, self.forget = self._code.encode, self._code.forget

    def _text(self, ids: list[int]) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids))

    def _stable(self, a: int, b: int) -> bool:
        return self._merged(self._text([a, b])) == [a, b]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Ids of the text of ``left`` followed by that of ``right``."""
        before = after = 1
        while True:
            before, after = min(before, len(left)), min(after, len(right))
            window = self._merged(self._text(left[len(left) - before :] + right[:after]))
            first = before == len(left) or self._stable(left[-before - 1], window[0])
            last = after == len(right) or self._stable(window[-1], right[after])
            if first and last:
                return left[: len(left) - before] + window + right[after:]
            before, after = before if first else 2 * before, after if last else 2 * after

    def piece(self, data: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if len(data) <= LEAF:
            return self._merged(data)
        middle = len(data) // 2
        return self.join(self.piece(data[:middle]), self.piece(data[middle:]))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ``ids`` stand for."""
        return self._text(memoryview(ids).cast("I").tolist())


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (base64 tokens with their ranks, one per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def encoder(path: str) -> TreeEncoder:
    """The encoder for a rank file."""
    return TreeEncoder(read_ranks(path))


def _vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def encode(docs: DataFrame, ranks: str | None = None, verify: bool = False) -> DataFrame:
    """``docs`` with the column ``ids`` (little-endian 32-bit integers) in place of any such column.

    ``verify`` adds ``exact``: whether the ids decode to exactly the bytes of the text.

    A missing text has no ids.  ``ranks`` is a rank file that every executor can
    read; by default the one in the folder ``TOKENIZER_DIR``.
    """
    path = _vocabulary(ranks)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(path)
        for batch in slices(batches):
            values = [text.as_py() or "" for text in batch.column("text")]
            ids = [code.encode(text) for text in values]
            columns, names = [*batch.columns, pa.array(ids, pa.binary())], [*batch.schema.names, "ids"]
            if verify:
                columns.append(pa.array([code.decode(i) == text.encode() for i, text in zip(ids, values)], pa.bool_()))
                names.append("exact")
            yield pa.RecordBatch.from_arrays(columns, names)
        code.forget()

    texts = docs.drop("ids", "exact") if verify else docs.drop("ids")
    added = "ids binary, exact boolean" if verify else "ids binary"
    return texts.mapInArrow(mapped, schema_like(texts, texts.columns, added))


def decode(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """``encoded`` with the column ``decoded``, the bytes of its ``ids``, in place of those."""
    path = _vocabulary(ranks)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = encoder(path).decode
        for batch in slices(batches):
            found = pa.array([text(ids.as_py() or b"") for ids in batch.column("ids")], pa.binary())
            rest = batch.drop_columns("ids")
            yield pa.RecordBatch.from_arrays([*rest.columns, found], [*rest.schema.names, "decoded"])

    rest = [name for name in encoded.columns if name not in ("ids", "decoded")]
    return encoded.drop("decoded").mapInArrow(mapped, schema_like(encoded, rest, "decoded binary"))


def run_encode_decode(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    encoded = encode(read_corpus(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        "ids",
    )
    decoded = decode(encoded)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
