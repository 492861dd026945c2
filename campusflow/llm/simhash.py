"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

The search hashes balls that meet in the middle: two fingerprints at most ``2r``
bits apart have a common variant that is at most ``r`` bits from either.  Every
fingerprint stands for all its variants within ``r`` bits, equal variants meet,
and their owners are checked and linked.

A fingerprint has 2,081 variants within two bits, so they are not written to
the shuffle one by one.  Variants are dealt out by their leading bits, and a
fingerprint travels once to each such range that holds any of its variants (37
of 256 ranges); the task that owns the range spells them out.  All owners of
one variant are within ``2r`` bits of each other, so linking them to one of
their number keeps every connection without listing all pairs of a large group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.components import components
from campusflow.llm.storage import by_key, document_key, read_corpus, schema_like, slices, stored, utf8

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

# Distinct fingerprints that one range of variants may receive, and the variants
# that a task spells out at a time.
RANGE_FINGERPRINTS = 4_000_000
VARIANTS_AT_ONCE = 500_000

_LANES = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)[:, None]
_BLOCK = 255 * 256


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, each counted as often as it occurs.

    A text with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], dtype=np.uint64)
    counts = np.zeros((8, 8), dtype=np.int64)
    for i in range(0, len(hashes), _BLOCK):
        part = hashes[i : i + _BLOCK]
        # Eight one-byte counters per integer, summed over at most 255 hashes before they could overflow.
        lanes = np.zeros((8, -(-len(part) // 255) * 255), dtype=np.uint64)
        lanes[:, : len(part)] = (part >> _SHIFTS) & _LANES
        sums = lanes.reshape(8, -1, 255).sum(axis=2, dtype=np.uint64)
        counts += sums.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    bits = (counts.T.reshape(64) * 2 > len(hashes)).astype(np.uint8)
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed 64-bit integer), one row per row of ``docs``."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            fps = np.array(found, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps)], ["doc_id", "fp"])

    texts = docs.select("doc_id", utf8("text").alias("text"))
    return texts.mapInArrow(mapped, schema_like(docs, ["doc_id"], "fp long"))


@cache
def _flips(bits: int, most: int) -> np.ndarray:
    """Every pattern of at most ``most`` set bits among the lowest ``bits``."""
    chosen = (c for n in range(most + 1) for c in combinations(range(bits), n))
    return np.array([sum(1 << i for i in c) for c in chosen], dtype=np.uint64)


def _meeting(owners: list[np.ndarray], bits: int, at_once: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of fingerprints that have a variant in common, within one range of variants.

    ``owners[r]`` holds those that may still change up to ``r`` of their lowest
    ``bits``: their values in the first row, their numbers in the second.  A
    range with too many variants is halved by its next bit.
    """
    if sum(x.shape[1] * len(_flips(bits, r)) for r, x in enumerate(owners)) > at_once and bits > 1:
        bits -= 1
        flip = np.array([[1 << bits], [0]], dtype=np.uint64)
        ones = [(x[0] >> np.uint64(bits)) & np.uint64(1) == 1 for x in owners]
        for side in (False, True):
            inside = [x[:, one == side] for x, one in zip(owners, ones)]
            moved = [x[:, one != side] ^ flip for x, one in zip(owners, ones)][1:]
            yield from _meeting([np.hstack(pair) for pair in zip(inside, moved)] + inside[-1:], bits, at_once)
        return
    variants = np.concatenate([(x[0][:, None] ^ _flips(bits, r)).ravel() for r, x in enumerate(owners)])
    owner = np.concatenate([np.repeat(x[1], len(_flips(bits, r))) for r, x in enumerate(owners)])
    order = np.argsort(variants)
    ordered = variants[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    first = np.maximum.accumulate(np.where(new, np.arange(len(ordered)), 0))
    yield owner[order[first[~new]]], owner[order[~new]]


def _joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (each item's least known companion) after linking ``a[i]`` with ``b[i]``."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]


def links(distinct: DataFrame, max_distance: int = MAX_DISTANCE, at_once: int = VARIANTS_AT_ONCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``max_distance`` bits apart.

    ``distinct`` has one column of distinct fingerprints.  The links of one
    range of variants form stars, so their number stays below that of the
    fingerprints the range received.  A task spells out ``at_once`` variants at a time.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: owners of one variant could otherwise be too far apart")
    half, (name,) = max_distance // 2, distinct.columns
    lead = 8
    while distinct.count() * len(_flips(lead, half)) > RANGE_FINGERPRINTS << lead:
        lead += 1
    low = 64 - lead

    def linked(table: pa.Table) -> pa.Table:
        fps = table.column("fp").to_numpy().view(np.uint64)
        place = np.uint64(table.column("range")[0].as_py())
        left = half - np.bitwise_count((fps >> np.uint64(low)) ^ place).astype(int)
        values = (fps & np.uint64((1 << low) - 1)) | (place << np.uint64(low))
        numbered = np.vstack([values, np.arange(len(fps), dtype=np.uint64)])
        labels = np.arange(len(fps))
        for a, b in _meeting([numbered[:, left == r] for r in range(half + 1)], low, at_once):
            near = np.bitwise_count(fps[a] ^ fps[b]) <= max_distance
            labels = _joined(labels, a[near].astype(int), b[near].astype(int))
        other = np.flatnonzero(labels != np.arange(len(fps)))
        signed = fps.view(np.int64)
        return pa.table({"a": signed[other], "b": signed[labels[other]]})

    ranges = F.explode(F.array(*[F.lit(int(m)) for m in _flips(lead, half)]))
    place = F.shiftrightunsigned("fp", low).bitwiseXOR(F.col("flip"))
    dealt = distinct.select(F.col(name).alias("fp"), ranges.alias("flip")).select("fp", place.alias("range"))
    return dealt.groupBy("range").applyInArrow(linked, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the least document id that can be reached over links of
    at most ``max_distance`` bits.  Empty and missing texts have fingerprint
    zero and are linked like any other; repeated rows stay repeated; an empty
    table gives an empty result.
    """
    fps = stored(fingerprints(docs, shingle_words), "fingerprints")
    classes = fps.groupBy("fp").agg(F.min("doc_id").alias("least"))
    found = components(links(classes.select("fp"), max_distance))
    rooted = classes.join(found, F.col("fp") == F.col("node"), "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root")
    )
    ids = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    # Written, so that the join with the documents can split a fingerprint that very many share.
    named = stored(rooted.join(ids, "root").select("fp", "component_id"), "near-duplicates")
    return fps.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with only the document of least id from every group of near duplicates.

    Documents are told apart by id and text: of different texts that share an
    id, only the copies go.  One without an id stays if its group has none with
    an id.  Of repeated rows one stays.
    """
    keyed = docs.select(document_key().alias("doc_id"), "text")
    groups = near_duplicates(keyed, shingle_words, max_distance).select("doc_id", "component_id")
    groups = stored(groups.groupBy("doc_id", "component_id").count(), "groups")
    left = by_key(docs, stored(groups.where("doc_id <> component_id").select("doc_id"), "copies"), "left_anti")
    repeated = stored(groups.where("doc_id = component_id AND count > 1").select("doc_id"), "repeated-rows")
    if repeated.isEmpty():
        return left
    again = by_key(left, repeated, "left_semi").select(F.struct("*").alias("row"), document_key().alias("key"))
    return by_key(left, repeated, "left_anti").unionByName(again.dropDuplicates(["key"]).select("row.*"))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return near_duplicates(read_corpus(spark, root, "documents"))
