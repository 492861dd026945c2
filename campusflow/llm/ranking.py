"""The documents that match query items best, by a weighted sum over common terms.

Documents are indexed in shards of bounded size.  Within a shard, every term has a
posting list, which is cut into blocks of similar documents: some documents of the
list serve as centres, and each joins the centre its vector is closest to.  A block
keeps the greatest value of every term in any of its documents.  The sum of these
over a query's terms is a bound that no document of the block exceeds, and a block
is passed over only if its bound is below what the query has found already.  The
same holds for whole lists, so long lists of common terms are rarely opened.

A part of the documents is searched first.  Its results show what a document must
score at least, and make later shards pass over more and return less.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with
A to Z lower-cased.  Missing texts have none.  An item whose id occurs with several
texts has the terms of all of them; each row of the documents ranks by itself, also
if it repeats another.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm.rolling import RollingHash
from campusflow.llm.storage import read_corpus, schema_like, slices, stored, utf8

TOP = 10
# Pairs of item and term that one pass over the documents answers; more items take more passes.
PAIRS = 1 << 21
# Texts are cut into terms together up to this many bytes, longer ones in parts.
BLOCK = 1 << 20
# Values (documents times terms) in a shard of the index, and about how many documents share a block.
CELLS = 1 << 23
BLOCK_DOCS = 32
SIZE = 16
# One document in so many is searched first.
PILOT = 64

_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_IN_TERM = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
_BETWEEN = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
_NO_ID = -(1 << 63)


def _terms(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every term."""
    data = np.frombuffer(text.lower() + b" ", dtype=np.uint8)
    inside = np.concatenate([[False], _IN_TERM[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return RollingHash(data).between(edges[::2], edges[1::2]), edges[::2]


class Queries:
    """Some items with their terms, numbered by hash."""

    def __init__(self, items: pa.Array, terms: list[list[str]]):
        self.items = items
        codes = [np.unique(_terms(" ".join(own).encode())[0]) for own in terms]
        self.codes = np.unique(np.concatenate([np.zeros(0, np.uint64), *codes]))
        self.terms = [np.searchsorted(self.codes, own) for own in codes]


def _parts(text: bytes) -> Iterator[bytes]:
    """A text in parts of about ``BLOCK`` bytes that cut no term."""
    start = 0
    while len(text) - start > BLOCK and (gap := _BETWEEN.search(text, start + BLOCK)):
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:]


def _groups(texts: Iterable[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Texts or parts of them, up to about ``BLOCK`` bytes at a time, with their numbers."""
    rows, parts, held = [], [], 0
    for i, text in enumerate(texts):
        for part in _parts(text):
            rows.append(i)
            parts.append(part)
            held += len(part)
            if held > BLOCK:
                yield rows, parts
                rows, parts, held = [], [], 0
    if parts:
        yield rows, parts


def term_vectors(docs: DataFrame, queries: Queries) -> DataFrame:
    """Per document its number of terms, ``n``, and how often (``times``) the ``terms`` of queries occur."""
    codes = queries.codes

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            size = np.zeros(len(batch), dtype=np.int64)
            keys, counts = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
            for rows, parts in _groups(text.as_py() for text in batch.column("text")):
                found, start = _terms(b" ".join(parts))
                owner = np.array(rows)[np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), start, side="right")]
                size += np.bincount(owner, minlength=len(batch))
                if len(codes):
                    term = np.minimum(np.searchsorted(codes, found), len(codes) - 1)
                    known = codes[term] == found
                    key, count = np.unique(owner[known] * len(codes) + term[known], return_counts=True)
                    keys.append(key)
                    counts.append(count)
            key, which = np.unique(np.concatenate(keys), return_inverse=True)
            times = np.bincount(which, np.concatenate(counts), minlength=len(key)).astype(np.int64)
            row, term = np.divmod(key, max(len(codes), 1))
            offsets = pa.array(np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (term.astype(np.int32), times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(size), *lists], ["doc_id", "n", "terms", "times"])

    texts = docs.select("doc_id", utf8("text").alias("text"))
    return texts.mapInArrow(mapped, schema_like(texts, ["doc_id"], "n long, terms array<int>, times array<long>"))


class Shard:
    """Index of some documents: their values, posting lists, and blocks of these as they are needed."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, values: np.ndarray):
        self.ids = ids
        self.columns, column = np.unique(terms, return_inverse=True)
        self.values = np.zeros((len(ids), len(self.columns)), dtype=np.int64)
        self.values[rows, column] = values
        self.top = self.values.max(axis=0, initial=0)
        order = np.argsort(column, kind="stable")
        self._lists = np.split(rows[order], np.cumsum(np.bincount(column, minlength=len(self.columns)))[:-1])
        self._blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        # Documents as unit vectors of few dimensions, in which similar ones stay close.
        mixed = np.random.default_rng(1).normal(size=(len(self.columns), SIZE)).astype(np.float32)
        vectors = self.values.astype(np.float32) @ mixed
        self._vectors = vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9)

    def blocks(self, column: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents with a term, where each block of them starts, and the blocks' greatest values."""
        if column not in self._blocks:
            docs = self._lists[column]
            centres = docs[:: BLOCK_DOCS]
            nearest = (self._vectors[docs] @ self._vectors[centres].T).argmax(axis=1)
            order = np.argsort(nearest, kind="stable")
            starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
            docs = docs[order]
            self._blocks[column] = docs, starts, np.maximum.reduceat(self.values[docs], starts, axis=0)
        return self._blocks[column]

    def search(self, terms: np.ndarray, least: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of documents among which are the ``top`` best that score ``least`` or more."""
        if not len(self.columns):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        column = np.minimum(np.searchsorted(self.columns, terms), len(self.columns) - 1)
        column = column[self.columns[column] == terms]
        column = column[np.argsort(-self.top[column])]
        # What documents can score that have none of the terms before.
        rest = np.cumsum(self.top[column][::-1])[::-1]
        seen = np.zeros(len(self.ids), dtype=bool)
        scores, found = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for i, own in enumerate(column):
            if rest[i] < least:
                break
            docs, starts, greatest = self.blocks(own)
            open_blocks = greatest[:, column[i:]].sum(axis=1) >= least
            wanted = docs[np.repeat(open_blocks, np.diff(starts, append=len(docs)))]
            wanted = wanted[~seen[wanted]]
            seen[wanted] = True
            score = self.values[wanted[:, None], column].sum(axis=1)
            good = score >= least
            scores, found = best(np.concatenate([scores, score[good]]), np.concatenate([found, self.ids[wanted[good]]]), top)
            if len(scores) == top:
                least = max(least, scores[-1])
        return scores, found


def best(scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` highest scores and their ids, lower ids first among equals."""
    order = np.lexsort((ids, -scores))[:top]
    return scores[order], ids[order]


def _searched(vectors: DataFrame, queries: Queries, weights: np.ndarray, least: np.ndarray, top: int, item: DataFrame) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score`` of each task's best documents that score ``least`` or more."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
        for batch in slices(batches, min(max(CELLS // max(len(queries.codes), 1), 64), 4096)):
            terms, times = batch.column("terms"), batch.column("times").flatten().to_numpy()
            rows = np.repeat(np.arange(len(batch)), np.diff(terms.offsets.to_numpy()))
            length = batch.column("length").to_numpy()[rows]
            term = terms.flatten().to_numpy()
            values = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length))
            ids = batch.column("doc_id").cast(pa.int64()).fill_null(_NO_ID).to_numpy()
            yield Shard(ids, rows, term, values)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, dtype=np.int64)
        results = [(none, none)] * len(queries.terms)
        floor = least.copy()
        for shard in shards(batches):
            for i, terms in enumerate(queries.terms):
                scores, ids = shard.search(terms, floor[i], top)
                if len(scores):
                    results[i] = best(np.concatenate([results[i][0], scores]), np.concatenate([results[i][1], ids]), top)
                    if len(results[i][0]) == top:
                        floor[i] = max(floor[i], results[i][0][-1])
        number = np.repeat(np.arange(len(results)), [len(scores) for scores, _ in results])
        scores, ids = (np.concatenate([none, *column]) for column in zip((none, none), *results))
        columns = [queries.items.take(pa.array(number)), pa.array(ids), pa.array(scores)]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    found = vectors.mapInArrow(mapped, schema_like(item, ["item_id"], "doc_id long, score long"))
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _answers(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    """Best documents for items whose terms fit into memory."""
    collected = items.toArrow()
    queries = Queries(collected.column("item_id").combine_chunks(), collected.column("terms").to_pylist())
    vectors = stored(term_vectors(docs, queries), "term-vectors")
    known, total = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(queries.codes), dtype=np.int64)
    found = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding[found.column("term").to_numpy()] = found.column("count").to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * known + 2) / (2 * n + 1))) for n in holding.tolist()], dtype=np.int64)

    # A document's length in percent of the mean, of which nine tenths count.
    length = F.expr(f"10 + (90BD * n * {known}BD) div {max(total, 1)}BD").alias("length")
    measured = vectors.where(F.size("terms") > 0).select("doc_id", length, "terms", "times")
    least = np.ones(len(queries.terms), dtype=np.int64)
    pilot = measured.where(F.pmod(F.xxhash64("doc_id"), F.lit(PILOT)) == 0)
    numbers = {item: i for i, item in enumerate(queries.items.to_pylist())}
    for row in _ranked(_searched(pilot, queries, weights, least, top, items), top).where(F.col("rank") == top).collect():
        least[numbers[row.item_id]] = row.score
    return _ranked(_searched(measured, queries, weights, least, top, items), top)


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents per item with a score above 0: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Equal scores are ranked by ``doc_id``.  A term counts for more the fewer
    documents hold it and the more often it occurs, for its document's length.
    """
    upper, lower = ("".join(map(chr, range(ord(a), ord(a) + 26))) for a in "Aa")
    term = F.explode(F.regexp_extract_all(F.translate("text", upper, lower), F.lit(_TERM), F.lit(0)))
    asked = stored(items.select("item_id", term.alias("term")).distinct(), "query-terms")
    passes = -(-asked.count() // PAIRS)
    whole = asked.groupBy("item_id").agg(F.collect_list("term").alias("terms"))
    found = docs.sparkSession.createDataFrame([], schema_like(items, ["item_id"], "rank int, doc_id long, score long"))
    for i in range(passes):
        own = whole.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i)
        found = found.unionByName(_answers(docs, own, top).select("item_id", "rank", "doc_id", "score"))
    return found


def run_benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The documents closest to each benchmark item."""
    return ranked_documents(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))
