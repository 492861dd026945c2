"""Removing passages that occur more than once in a corpus.

A byte goes if any ``length``-byte string that covers it also starts somewhere
else, in another document or in the same one.  The corpus is parsed into
phrases that depend on content alone, so that repeated text is parsed alike
wherever it stands:

* A rolling hash names a trigger for every string: the position of the least
  hash among its first ``WINDOW`` starting points.  Neighbouring strings mostly
  share their trigger; such a run of strings is a phrase.
* Equal strings have equal text behind their trigger, the phrase's *core*.  A
  core that occurs once in the corpus settles its phrase, and only cores that
  occur again go on to the dictionary of distinct phrases.
* A phrase found twice is repeated from end to end.  Where different phrases
  share a core - at the edges of a repeated passage - they are cut into parts of
  at most ``PART`` strings, once for each distinct phrase rather than for each
  occurrence.  Parts have cores of their own and are settled in the same way; the
  few that remain are cut into single strings.

Strings are compared by 128 bits of hash (their core's and their own).  Only
hashes and positions are shuffled, until the texts meet the spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.rolling import RollingHash, least_in_windows
from campusflow.llm.storage import read_corpus, schema_like, stored, utf8
from campusflow.operators.sizing import broadcast_if_small

LENGTH = 400
WINDOW = 256
TRIGGER = 12
PART = 16
SLICE = 1 << 20

# Documents that take part in a step are picked by a broadcast of their keys up to this number.
PICKED_DOCUMENTS = 2_000_000

_KEY = ["doc_id", "sum"]
_MIX = 0xD6E8FEB86659FD93  # any odd number
_PHRASE = "first int, last int, trigger int, core long, phrase long, n int"


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents by id and checksum, so that rows that repeat an id with another text stay apart."""
    text = utf8("text")
    return docs.select("doc_id", F.hash(text).alias("sum"), text.alias("text"))


def _buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values of a binary column, and where each value starts (and the last ends)."""
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    return data, offsets.astype(np.int64)


def _phrases(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First and last start, trigger, core hash and full hash of every phrase of a slice.

    ``ends`` holds, for each starting point, where its document ends.
    """
    rolled = RollingHash(data)
    mask = np.uint64((1 << 22) - 1)
    keys = rolled.every(TRIGGER)
    keys = (keys & ~mask) | np.arange(len(keys), dtype=np.uint64)
    trigger = (least_in_windows(keys, WINDOW) & mask).astype(np.int64)[: len(ends)]
    at = np.flatnonzero(np.arange(len(trigger)) + length <= ends[: len(trigger)])
    if not len(at):
        return (at,) * 5
    named = trigger[at]
    new = np.flatnonzero((np.diff(named) != 0) | (np.diff(at) != 1) | (np.diff(ends[at]) != 0)) + 1
    first, last = at[np.concatenate([[0], new])], at[np.concatenate([new, [len(at)]]) - 1]
    core = trigger[first]
    return first, last, core, rolled.between(core, core + length - WINDOW + 1), rolled.between(first, last + length)


def parse(keyed: DataFrame, length: int) -> DataFrame:
    """The phrases of every document: ``first`` and ``last`` start, ``trigger``, ``core``, ``phrase`` and count ``n``.

    A phrase that recurs within a slice of one document, as in text of a short
    period, is one row with ``n`` = 2; its other occurrences come as merged
    stretches with no hashes, known to be repeated.
    """

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _buffer(batch.column("text"))
            for start in range(int(offsets[0]), int(offsets[-1]), SLICE):
                stop = min(start + SLICE, int(offsets[-1]))
                doc = np.searchsorted(offsets, np.arange(start, stop), side="right") - 1
                piece = data[start : min(stop + length + WINDOW, int(offsets[-1]))]
                piece = np.concatenate([piece, np.zeros(WINDOW + TRIGGER, dtype=np.uint8)])
                first, last, trigger, core, phrase = _phrases(piece, offsets[doc + 1] - start, length)
                if not len(first):
                    continue
                row, n = doc[first], np.ones(len(first), dtype=np.int32)
                order = np.lexsort((first, phrase, row))
                again = np.zeros(len(first), dtype=bool)
                again[order[1:]] = (phrase[order[1:]] == phrase[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
                n[order[:-1][again[order[1:]]]] = 2
                # Merge neighbouring stretches that are repeats of earlier ones.
                open_ = again & ~np.concatenate([[False], again[:-1] & (row[1:] == row[:-1])])
                close = again & ~np.concatenate([again[1:] & (row[1:] == row[:-1]), [False]])
                first, last, trigger = (x + start - offsets[row] for x in (first, last, trigger))
                for rows, a, b, hashes in (
                    (np.flatnonzero(~again), first[~again], last[~again], True),
                    (np.flatnonzero(open_), first[open_], last[close], False),
                ):
                    key = pa.array(row[rows])
                    values = [core[rows].view(np.int64), phrase[rows].view(np.int64)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(key), batch.column("sum").take(key)]
                        + [pa.array(x.astype(np.int32)) for x in (a, b, trigger[rows])]
                        + [pa.array(v) if hashes else pa.nulls(len(rows), pa.int64()) for v in values]
                        + [pa.array(n[rows] if hashes else np.full(len(rows), 2, dtype=np.int32))],
                        [*_KEY, "first", "last", "trigger", "core", "phrase", "n"],
                    )

    return keyed.mapInArrow(mapped, schema_like(keyed, _KEY, _PHRASE))


def _parts(keyed: DataFrame, phrases: DataFrame, length: int, width: int) -> DataFrame:
    """``phrases`` cut into parts of at most ``width`` strings, in the same form.

    Cuts are counted from the trigger, so equal strings land in equal parts.
    """
    fields = F.struct("first", "last", "trigger", "core", "n")
    wanted = phrases.groupBy(*_KEY).agg(F.collect_list(fields).alias("phrases"))

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                data = np.frombuffer(batch.column("text")[i].as_py(), dtype=np.uint8)
                found = batch.column("phrases")[i].values
                first, last, trigger, core, n = (found.field(k).to_numpy() for k in range(5))
                for begin in range(0, len(data), SLICE):
                    mine = np.flatnonzero((first >= begin) & (first < begin + SLICE))
                    if not len(mine):
                        continue
                    rolled = RollingHash(data[begin : begin + SLICE + 2 * WINDOW + length])
                    least = (trigger - last)[mine] // width
                    count = (trigger - first)[mine] // width - least + 1
                    owner = np.repeat(mine, count)
                    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(least, count)
                    # Strings of a part start from ``low`` to ``high`` and share what lies between the last start and the first end.
                    high = trigger[owner] - place * width
                    low = high - width + 1
                    a, b = np.maximum(low, first[owner]), np.minimum(high, last[owner])
                    inner = rolled.between(high - begin, low + length - begin) * np.uint64(_MIX) ^ core[owner].view(np.uint64)
                    whole = rolled.between(a - begin, b + length - begin)
                    key = pa.array(np.full(len(owner), i))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(key), batch.column("sum").take(key)]
                        + [pa.array(x.astype(np.int32)) for x in (a, b, trigger[owner])]
                        + [pa.array(x.view(np.int64)) for x in (inner, whole)]
                        + [pa.array(n[owner])],
                        [*_KEY, "first", "last", "trigger", "core", "phrase", "n"],
                    )

    named = _picked(keyed, wanted.select(*_KEY), "left_semi")
    return _with_text(named, wanted, "inner").mapInArrow(mapped, schema_like(phrases, _KEY, _PHRASE))


def _named(found: DataFrame) -> tuple[DataFrame, Column]:
    """``found`` with its keys renamed, and the condition that they match; a missing doc_id matches a missing one."""
    match = F.col("doc_id").eqNullSafe(F.col("own_doc_id")) & (F.col("sum") == F.col("own_sum"))
    return found.withColumnsRenamed({k: f"own_{k}" for k in _KEY}), match


def _with_text(keyed: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``keyed`` with the remaining column of ``found``."""
    return keyed.join(*_named(found), how).drop("own_doc_id", "own_sum")


def _picked(keyed: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """The documents among ``keys`` (``left_semi``) or the others (``left_anti``), without a shuffle of texts if it can be."""
    named, match = _named(stored(keys.distinct(), "document-keys"))
    return keyed.join(broadcast_if_small(named, PICKED_DOCUMENTS), match, how)


def _settled(phrases: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Stretches of ``phrases`` known to be repeated, and the distinct phrases that must be cut to tell."""
    cores = phrases.groupBy("core").agg(
        F.sum("n").alias("total"), (F.min("phrase") != F.max("phrase")).alias("mixed")
    )
    shared = stored(cores.where("total > 1").select("core", "mixed"), "shared-cores")
    found = stored(phrases.join(shared, "core"), "shared-phrases")
    one = F.min(F.struct(*_KEY, "first", "last", "trigger")).alias("one")
    distinct = found.where("mixed").groupBy("core", "phrase").agg(F.sum("n").cast("int").alias("n"), one)
    dictionary = stored(distinct.select("one.*", "core", "phrase", "n"), "phrase-dictionary")
    again = dictionary.where("n > 1").select("core", "phrase")
    spans = [found.where("NOT mixed"), found.where("mixed").join(again, ["core", "phrase"])]
    return [s.select(*_KEY, "first", "last") for s in spans], dictionary


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``sum``, ``start`` and ``stop`` of stretches whose every byte is in a repeated string.

    The stretches of a document may overlap or touch.
    """
    keyed = _keyed(docs)
    phrases = stored(parse(keyed, length), "phrases")
    spans = [phrases.where("core IS NULL").select(*_KEY, "first", "last")]
    phrases = phrases.where("core IS NOT NULL")
    for width in (PART, 1):
        known, open_ = _settled(phrases)
        spans += known
        phrases = stored(_parts(keyed, open_, length, width), "phrase-parts")
    spans += _settled(phrases)[0]
    every = reduce(DataFrame.unionByName, spans)
    return every.select(*_KEY, F.col("first").alias("start"), (F.col("last") + length).alias("stop"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of every document: ``doc_id``, ``kept`` (bytes), ``n_bytes`` and the removed ``spans``.

    Empty, missing and short texts stay as they are.  Rows that repeat a
    document count as documents of their own, so texts of ``length`` bytes or
    more in them go entirely.
    """
    spans = repeated_spans(docs, length).groupBy(*_KEY).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    spans = stored(spans, "repeated-spans")

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, found in zip(batch.column("text"), batch.column("spans")):
                text, merged = text.as_py(), []
                if len(found):
                    pairs = np.sort(np.stack([found.values.field(0), found.values.field(1)], axis=1).astype(np.int64), 0)
                    # With starts and stops sorted apart, a gap opens where a start exceeds the stop before it.
                    gap = np.flatnonzero(pairs[1:, 0] > pairs[:-1, 1])
                    merged = list(zip(pairs[[0, *(gap + 1)], 0].tolist(), pairs[[*gap, -1], 1].tolist()))
                removed.append([{"start": a, "stop": b} for a, b in merged])
                bounds = [0, *(x for pair in merged for x in pair), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(map(len, batch.column("text").to_pylist()), pa.int64())]
                + [pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))],
                ["doc_id", "kept", "n_bytes", "spans"],
            )

    schema = schema_like(docs, ["doc_id"], "kept binary, n_bytes long, spans array<struct<start: long, stop: long>>")
    keyed = _keyed(docs)
    cut = _with_text(_picked(keyed, spans.select(*_KEY), "left_semi"), spans, "inner").mapInArrow(mapped, schema)
    whole = _picked(keyed, spans.select(*_KEY), "left_anti").select(
        "doc_id",
        F.col("text").alias("kept"),
        F.length("text").cast("long").alias("n_bytes"),
        F.array().cast(schema["spans"].dataType).alias("spans"),
    )
    return cut.unionByName(whole)


def run_remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Size, removed bytes and spans, and digest of what is left, for every document."""
    left = remove_repeats(read_corpus(spark, root, "documents"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
