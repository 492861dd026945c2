"""Phrases whose words stand together more often than their frequencies explain.

Counting every phrase of up to five words takes far more memory than the few
frequent ones need, so phrases are counted as in dynamic itemset counting.  The
texts are dealt into shards that are read in turn, again and again.  Words are
counted from the start.  A longer phrase joins in with the next shard once both
phrases it consists of - all but its last word and all but its first - have been
seen often enough, and leaves after one full cycle, when every shard has
contributed to its count.  Lengths are therefore counted side by side.

Which phrases were seen often enough is kept as a table of bits with a fixed
size, addressed by the phrases' hashes, that only ever gains bits.  A phrase is
counted in a scan if its two parts are set now but weren't one cycle ago: that is
exactly one cycle for every phrase, also for those that a chance hit lets in.
A fuller table means more phrases counted for nothing, never a wrong count.

At the end the frequent phrases are read out of the texts with their words, and
counted by these, so phrases with equal hashes can't mix.

Texts are lower-cased (A to Z), cut into pieces at ``.,;:!?`` and line ends and
then into words at spaces and tabs; phrases don't cross pieces.  Everything is per
``lang``, a missing one being ``und``; missing and empty texts have no words.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm.rolling import RollingHash
from campusflow.llm.storage import read_corpus, stored, utf8

LEAST = 100
LONGEST = 5
TOP = 2000
SHARDS = 3

# Size of the table of frequent phrases; a power of two.  Raise it for corpora with more frequent phrases than this.
TABLE_BITS = 1 << 25

# Texts are handled together up to this many bytes; longer ones in parts.
BLOCK = 1 << 20

_GAP = re.compile(rb"[ \t-\r.,;:!?]")
_WORD = re.compile(rb"[^ \t-\r.,;:!?]+")
_LETTER, _SPACE, _STOP = range(3)
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[list(b" \t")] = _SPACE
_KIND[list(b".,;:!?\n\v\f\r")] = _STOP
_MIX = np.uint64(0x9E3779B97F4A7C15)


@cache
def _language(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _parts(text: bytes, longest: int) -> Iterator[tuple[bytes, int]]:
    """A text in parts of about ``BLOCK`` bytes, each with the place from which the next part counts phrases.

    Neighbouring parts share words, so every phrase lies whole in the part that counts it.
    """
    start = 0
    while len(text) - start > BLOCK and (gap := _GAP.search(text, start + BLOCK)):
        stop, reach = gap.start(), 1 << 10
        while True:
            near = max(stop - reach, start)
            shared = [word.start() + near for word in _WORD.finditer(text[near:stop])]
            if len(shared) > longest or near == start:
                break
            reach *= 2
        if len(shared) <= longest:  # hardly a word in all this; take more
            break
        following = shared[1 - longest] if longest > 1 else stop
        yield text[start:stop], following - start
        start = following
    yield text[start:], len(text) - start


def _blocks(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[Words]:
    """The words of all texts, some texts at a time."""
    texts, langs, held = [], [], 0
    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
            text = text.as_py()
            if len(text) > BLOCK:
                for part, limit in _parts(text, longest):
                    yield Words([part], [lang], limit)
                continue
            texts.append(text)
            langs.append(lang)
            held += len(text)
            if held > BLOCK:
                yield Words(texts, langs)
                texts, langs, held = [], [], 0
    if texts:
        yield Words(texts, langs)


class Words:
    """The words of some texts: where they are, the piece each is from, and a hash of word and language."""

    def __init__(self, texts: list[bytes], langs: list[str], limit: int | None = None):
        data = np.frombuffer(b"\n".join(texts).lower() + b"\n", dtype=np.uint8)
        kind = _KIND[data]
        inside = np.concatenate([[False], kind == _LETTER])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, stops = edges[::2], edges[1::2]
        self.langs = langs
        self.text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
        self.piece = np.cumsum(kind == _STOP, dtype=np.int32)[starts]
        own = np.array([_language(lang) for lang in langs], dtype=np.uint64)
        self.codes = (RollingHash(data).between(starts, stops) ^ own[self.text]) * _MIX
        # Words from here on start phrases that the next part of the text counts.
        self.fresh = len(starts) if limit is None else int(np.searchsorted(starts, limit))
        # The words again, with a single space behind each.
        kept = inside[1:] | inside[:-1]
        self._data = np.where(kind == _LETTER, data, np.uint8(32))[kept]
        self._starts = np.concatenate([[0], np.cumsum(stops - starts + 1)])

    def longer(self, at: np.ndarray, codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases one word longer than those of ``size`` words that start ``at``.

        Only those whose two parts are among the given ones: their first part's
        number in ``at``, where they start, and their codes.
        """
        first = np.flatnonzero(np.diff(at) == 1)
        first = first[self.piece[at[first]] == self.piece[at[first] + size]]
        start = at[first]
        code = (codes[first] ^ (codes[first] >> np.uint64(32))) * _MIX + self.codes[start + size]
        return first, start, code ^ (code >> np.uint64(29))

    def phrases(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words that start ``at``, as text."""
        start, stop = self._starts[at], self._starts[at + size] - 1
        length = stop - start
        offsets = np.concatenate([[0], np.cumsum(length)])
        letters = self._data[np.repeat(start - offsets[:-1], length) + np.arange(offsets[-1])]
        return pa.Array.from_buffers(
            pa.string(), len(at), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)]
        )


class FrequentCodes:
    """A fixed number of bits, those of frequent phrases set."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def none(cls, size: int) -> FrequentCodes:
        return cls(np.zeros(size // 64, dtype=np.int64))

    def __eq__(self, other: object) -> bool:
        return isinstance(other, FrequentCodes) and np.array_equal(self.bits, other.bits)

    def holds(self, codes: np.ndarray) -> np.ndarray:
        place = codes & np.uint64(len(self.bits) * 64 - 1)
        return (self.bits.view(np.uint64)[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0

    def with_codes(self, codes: DataFrame) -> FrequentCodes:
        """These bits and those of all ``codes``; no more than the bits themselves come to the driver."""
        place = F.col("code").bitwiseAND(len(self.bits) * 64 - 1)
        bit = F.expr("shiftleft(1L, cast(code & 63 AS INT))")
        found = codes.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
        bits = self.bits.copy()
        bits[found.column("at").to_numpy()] |= found.column("bits").to_numpy()
        return FrequentCodes(bits)


def _shard_counts(texts: DataFrame, now: FrequentCodes, then: FrequentCodes, first_cycle: bool, longest: int) -> DataFrame:
    """Occurrences in one shard (``code``, ``n``) of all phrases whose cycle isn't over; ``then`` is one cycle ago."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _blocks(batches, longest):
            counted = [words.codes[: words.fresh]] if first_cycle else []
            at, codes = np.arange(len(words.codes)), words.codes
            done = np.ones(len(at), dtype=bool)
            for size in range(1, longest):
                known = np.flatnonzero(now.holds(codes))
                at, codes, done = at[known], codes[known], done[known]
                done &= then.holds(codes)
                first, at, codes = words.longer(at, codes, size)
                done = done[first] & done[first + 1]
                counted.append(codes[~done & (at < words.fresh)])
            found, n = np.unique(np.concatenate(counted), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["code", "n"])
        pa.default_memory_pool().release_unused()

    return texts.mapInArrow(mapped, "code long, n long")


def _named(texts: DataFrame, frequent: FrequentCodes, longest: int) -> DataFrame:
    """Occurrences (``lang``, ``phrase``, ``size``, ``n``) of frequent phrases; the phrase without words counts all words."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "phrase", "size", "n"]
        for words in _blocks(batches, longest):
            langs = pa.array(words.langs, pa.string())
            total = np.bincount(words.text[: words.fresh], minlength=len(langs))
            columns = [langs, pa.array([""] * len(langs)), pa.array(np.zeros(len(langs), np.int32)), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, names)
            at, codes = np.arange(len(words.codes)), words.codes
            for size in range(1, longest + 1):
                known = np.flatnonzero(frequent.holds(codes))
                at, codes = at[known], codes[known]
                _, where, n = np.unique(codes[at < words.fresh], return_index=True, return_counts=True)
                own = at[where]
                sizes = pa.array(np.full(len(own), size, dtype=np.int32))
                columns = [langs.take(pa.array(words.text[own])), words.phrases(own, size), sizes, pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, names)
                if size < longest:
                    _, at, codes = words.longer(at, codes, size)
        pa.default_memory_pool().release_unused()

    return texts.mapInArrow(mapped, "lang string, phrase string, size int, n long")


def frequent_phrases(
    docs: DataFrame, least: int = LEAST, longest: int = LONGEST, shards: int = SHARDS, table_bits: int = TABLE_BITS
) -> DataFrame:
    """Phrases of 1 to ``longest`` words that occur ``least`` times or more in their language, with ``size`` and ``n``.

    The phrase of size 0 stands for all words of a language.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    dealt = docs.select(lang.alias("lang"), utf8("text").alias("text"), (F.monotonically_increasing_id() % shards).alias("shard"))
    texts = stored(dealt, "phrase-shards", "shard")
    known = [FrequentCodes.none(table_bits)]
    totals = None
    while True:
        scan = len(known) - 1
        now, then = known[-1], known[max(scan - shards, 0)]
        if scan >= shards and now == then:
            break
        shard = texts.where(F.col("shard") == scan % shards).select("lang", "text")
        counts = _shard_counts(shard, now, then, scan < shards, longest).withColumn("since", F.lit(scan))
        if totals is not None:  # phrases whose cycle isn't over
            counts = counts.unionByName(totals.where(F.col("since") > scan - shards))
        summed = counts.groupBy("code").agg(F.sum("n").alias("n"), F.min("since").alias("since"))
        # Of phrases whose cycle ends with this scan, only the frequent ones are still needed.
        totals = stored(summed.where((F.col("n") >= least) | (F.col("since") > scan + 1 - shards)), "phrase-counts")
        known.append(now.with_codes(totals.where(F.col("n") >= least)))
    named = _named(texts.select("lang", "text"), known[-1], longest)
    found = named.groupBy("lang", "phrase").agg(F.first("size").alias("size"), F.sum("n").alias("n"))
    return stored(found.where((F.col("n") >= least) | (F.col("size") == 0)), "phrases")


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST, longest: int = LONGEST, shards: int = SHARDS) -> DataFrame:
    """The ``top`` phrases per language by how much more often they occur than chance joins their parts.

    A phrase of ``a`` occurrences is cut in two where that explains it best; the
    parts occur ``l`` and ``r`` times among ``n`` words, and its ``score`` is
    1000 * a * n / (l * r), rounded down.  A phrase that only occurs within a
    longer one is left out.
    """
    frequent = frequent_phrases(docs, least, longest, shards)
    counts = frequent.select("lang", "phrase", "n")
    words = F.split("phrase", " ", -1).alias("words")
    candidates = frequent.where("size >= 2").select("lang", "phrase", "size", F.col("n").alias("a"), words)

    # Of the phrases around a phrase, one that is a single word longer occurs most often.
    but_last, but_first = F.slice("words", F.lit(1), F.col("size") - 1), F.slice("words", F.lit(2), F.col("size") - 1)
    inner = F.explode(F.array(F.array_join(but_last, " "), F.array_join(but_first, " "))).alias("phrase")
    around = candidates.where("size > 2").select("lang", inner, "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    free = candidates.join(around, ["lang", "phrase"], "left").where("around IS NULL OR around < a")

    cut = free.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang",
        "phrase",
        "a",
        "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.col("size") - F.col("cut")), " ").alias("right"),
    )
    parts = cut.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    parts = parts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    parts = parts.join(frequent.where("size = 0").select("lang", "n"), "lang")
    score = F.expr("(1000 * cast(a AS DECIMAL(15, 0)) * cast(n AS DECIMAL(19, 0))) div (cast(l AS DECIMAL(19, 0)) * cast(r AS DECIMAL(19, 0)))")
    weakest = parts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    ranked = ranked.withColumn("rank", F.row_number().over(best_first).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The leading collocations of every language in the documents."""
    return collocations(read_corpus(spark, root, "documents"))
