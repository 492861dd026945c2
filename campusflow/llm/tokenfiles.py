"""Token ids of a corpus in binary files that training jobs can map into memory.

A file holds the ids of neighbouring documents one after the other as 16- or
32-bit integers.  Where each document ends, and which document it is, are two
ascending sequences in Elias-Fano code (a few bits per document), so any
document is found without a table of 64-bit offsets.

Layout, little-endian: magic ``TOKENS1\\n``; unsigned 32-bit width of an id in
bytes and number of documents without a doc_id (they come first); signed 64-bit
least doc_id; the sequence of document ends; the sequence of doc_ids less the
least one; ids.  A line feed ends the file.

Files are written and read by Spark, so they can lie wherever Spark can write.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from campusflow.llm import eliasfano
from campusflow.llm.bpe import PieceCode
from campusflow.llm.eliasfano import EliasFano
from campusflow.llm.storage import read_corpus, stored
from campusflow.session import run_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

# A file takes documents until it holds this many ids.
FILE_IDS = 4_000_000

_MAGIC = b"TOKENS1\n"
_HEAD = np.dtype([("width", "<u4"), ("unnamed", "<u4"), ("least", "<i8")])


def _byte_characters() -> str:
    """The characters that byte-level vocabularies write for the bytes 0 to 255.

    Printable bytes of Latin-1 stand for themselves; the others take the
    characters from code point 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


@cache
def _encoder(path: str) -> PieceCode:
    """Encodes by the byte-level tokenizer file ``path``, without special tokens.

    The library encodes each piece when it first occurs.
    """
    tokenizer, characters = Tokenizer.from_file(path), _byte_characters()
    tokenize, space = tokenizer.model.tokenize, characters[32]
    whole = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]

    def ids(piece: str) -> bytes:
        if piece[1:].isalnum() and piece.isascii():  # only the first character may be another than it stands for
            written = piece.replace(" ", space)
        else:
            written = piece.encode().decode("latin-1").translate(characters)
        return b"".join([whole[token.id] for token in tokenize(written)])

    return PieceCode(ids)


def pack(doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    """One file: documents in order of their id, those without one first."""
    named = np.array([i for i in doc_ids if i is not None], dtype=np.int64)
    least = int(named[0]) if len(named) else 0
    joined = np.concatenate(ids) if ids else np.zeros(0, dtype="<u4")
    width = 2 if not len(joined) or joined.max() < 1 << 16 else 4
    head = np.array([(width, len(doc_ids) - len(named), least)], dtype=_HEAD)
    ends = eliasfano.encode(np.cumsum([len(x) for x in ids], dtype=np.uint64))
    names = eliasfano.encode((named - least).astype(np.uint64))
    return b"".join([_MAGIC, head.tobytes(), ends, names, joined.astype(f"<u{width}").tobytes()])


class TokenFile:
    """The documents of one packed file; ``data`` may be a memory map."""

    def __init__(self, data: bytes | memoryview):
        if bytes(data[: len(_MAGIC)]) != _MAGIC:
            raise ValueError("not a token file")
        width, self._unnamed, self._least = np.frombuffer(data, dtype=_HEAD, count=1, offset=len(_MAGIC))[0].tolist()
        self.ends = EliasFano(data, len(_MAGIC) + _HEAD.itemsize)
        self._names = EliasFano(data, self.ends.end)
        count = self.ends[len(self.ends) - 1] if len(self.ends) else 0
        self.ids = np.frombuffer(data, dtype=f"<u{width}", count=count, offset=self._names.end)

    def __len__(self) -> int:
        return len(self.ends)

    def __getitem__(self, i: int) -> np.ndarray:
        """Ids of document number ``i`` of the file."""
        return self.ids[self.ends[i - 1] if i else 0 : self.ends[i]]

    def doc_ids(self) -> list[int | None]:
        """The ids of the documents, in order."""
        return [None] * self._unnamed + (self._names.values().astype(np.int64) + self._least).tolist()


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Write the ids of every text, each followed by ``end_id``, to files in ``path`` in order of doc_id.

    A missing text is an empty one; rows that repeat a doc_id are kept side by
    side.  ``tokenizer`` is a file that every executor can read, by default the
    byte-level one in the folder ``TOKENIZER_DIR``.
    """
    vocabulary = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    closing = end_id.to_bytes(4, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = _encoder(vocabulary)
        doc_ids, ids, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                doc_ids.append(doc_id.as_py())
                ids.append(np.frombuffer(code.encode(text.as_py() or "") + closing, dtype="<u4"))
                held += len(ids[-1])
                if held >= FILE_IDS:
                    yield pa.RecordBatch.from_arrays([pa.array([pack(doc_ids, ids)])], ["file"])
                    doc_ids, ids, held = [], [], 0
        code.forget()
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array([pack(doc_ids, ids)])], ["file"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(packed, "file binary")
    # The text writer puts a row's bytes into the file as they are.
    files.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files in ``path``: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum is that of
    the ids as little-endian 32-bit integers.
    """

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                found = TokenFile(content.as_buffer())
                ends = found.ends.values().astype(np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                ids = found.ids.astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [pa.array(found.doc_ids(), pa.int64()), pa.array(starts), pa.array(ends - starts)]
                columns += [pa.array(sums, pa.int64()), pa.array([name.as_py()] * len(found)), pa.array(range(len(found)), pa.int32())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32", "path", "place"]
                yield pa.RecordBatch.from_arrays(columns, names)

    content = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long, path string, place int"
    documents = stored(content.mapInArrow(mapped, schema), "token-index")
    # One row per file: least doc_id first; files that share it are told apart by name.
    files = documents.groupBy("path").agg(F.min(F.struct("doc_id", "path")).alias("first"), F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("path", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    return documents.join(offsets, "path").select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def run_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from freshly written files."""
    path = run_dir(spark, "token-files")
    write_tokens(read_corpus(spark, root, "documents"), path)
    return read_tokens(spark, path)
