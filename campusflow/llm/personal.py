"""Finding and masking personal data: e-mail and network addresses, phone, card and account numbers.

An Aho-Corasick automaton finds anchors in one pass: at-signs, plus signs,
digits, schemes and words that announce an identifier.  From each anchor a small
parser expands to the boundaries of the item and validates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.storage import read_corpus, schema_like, slices

# Kinds with a pattern of their own, in the order in which spans of equal start are listed.
PATTERN_KINDS = ("email", "ip", "card", "phone")
# Kinds found by a scheme or an announcing word.
CUED_KINDS = ("login", "account")
KINDS = PATTERN_KINDS + CUED_KINDS

# Words before an account or identity number, in the languages of the corpus.
CUES = (
    "account", "acct", "iban", "passport", "ssn", "konto", "kontonummer", "ausweis",
    "compte", "passeport", "cuenta", "pasaporte",
)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9]+")
_LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[^\s/?#]+")
_ACCOUNT = re.compile(r"(?:\s?(?:number|no\.?|nr\.?|id))?\s?[:#=]?\s?([A-Za-z]{0,4}[0-9](?:[\x20-]?[A-Za-z0-9]){5,33})(?![A-Za-z0-9])", re.I)


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in "@+0123456789":
        found.add_word(sign, sign)
    found.add_word("://", "://")
    for cue in CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            found.add_word(form, "cue")
    found.make_automaton()
    return found


def find(text: str) -> list[tuple[int, int, str]]:
    """Start, end (exclusive, in characters) and kind of every item, by start and kind.

    Items of one kind do not overlap and are taken from the left; an item that
    fails validation is passed over whole.
    """
    found: list[tuple[int, int, str]] = []
    ends = dict.fromkeys(KINDS, 0)

    def item(kind: str, start: int, end: int, valid: bool) -> None:
        ends[kind] = end
        if valid:
            found.append((start, end, kind))

    for last, anchor in _anchors().iter(text):
        if anchor == "@":
            start = last
            while start > ends["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (m := _DOMAIN.match(text, last)):
                item("email", start, m.end(), True)
        elif anchor == "+":
            if last >= ends["phone"] and (m := _PHONE.match(text, last)):
                item("phone", last, m.end(), 10 <= sum(map(len, _NUMBER.findall(m[0]))) <= 15)
        elif anchor == "://":
            start = last - 2
            while start > ends["login"] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if start < last - 2 and (m := _LOGIN.match(text, last - 2)):
                item("login", start, m.end(), True)
        elif anchor == "cue":
            if last >= ends["account"] and (m := _ACCOUNT.match(text, last + 1)):
                item("account", m.start(1), m.end(1), sum(map(len, _NUMBER.findall(m[1]))) >= 6)
        else:
            if last >= ends["ip"]:
                if m := _IP.match(text, last):
                    item("ip", last, m.end(), all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")))
                else:  # no address starts within this number
                    ends["ip"] = _NUMBER.match(text, last).end()
            if last >= ends["card"] and (m := _CARD.match(text, last)):
                digits = "".join(_NUMBER.findall(m[0]))
                item("card", last, m.end(), 14 <= len(digits) <= 19 and _luhn(digits))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def mask(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with every span replaced by its kind in angle brackets; overlapping ones become one."""
    parts, end = [], 0
    for start, stop, kind in spans:
        if start >= end:
            parts += [text[end:start], f"<{kind}>"]
        end = max(end, stop)
    return "".join(parts) + text[end:]


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``spans`` (start, stop, kind) and the ``masked`` text of every row of ``docs``.

    A missing text is treated as an empty one, which has no spans.  Repeated
    rows stay repeated; an empty table gives an empty result.
    """

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("kind", pa.string())]))
        for batch in slices(batches):
            spans, masked = [], []
            for value in batch.column("text"):
                text = value.as_py()
                found = find(text)
                spans.append([{"start": a, "stop": b, "kind": k} for a, b, k in found])
                masked.append(mask(text, found))
            columns = [batch.column("doc_id"), pa.array(spans, kind), pa.array(masked, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "spans", "masked"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    added = "spans array<struct<start: int, stop: int, kind: string>>, masked string"
    return texts.mapInArrow(mapped, schema_like(texts, ["doc_id"], added))


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; missing texts stay missing."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            at = batch.schema.get_field_index("text")
            texts = [None if t is None else mask(t, find(t)) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(mapped, docs.schema)


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data(read_corpus(spark, root, "documents")).select("doc_id", "spans")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind in PATTERN_KINDS]
    base = F.filter("spans", lambda s: s.kind.isin(*PATTERN_KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))
