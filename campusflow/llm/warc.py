"""Web archives (WARC 1.1) as tables of bounded chunks.

A page of any size is handled as rows of at most ``CHUNK_BYTES``: its record's
id, a chunk number, the bytes, and the running size and SHA-1 of the payload up
to there.  Large payloads are archived as segments (a response record and its
continuations), one per chunk.  Reading an archive holds no more than a chunk of
it; writing holds one page at a time, whole.

Of pages with equal payloads one is stored and the others become revisit records
that refer to it.  Files are gzip-compressed and written and read by Spark.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.storage import read_corpus, utf8
from campusflow.session import run_dir

CHUNK_BYTES = 1 << 20

# Smaller payloads are stored again: a revisit record would hardly be shorter.
MIN_REVISIT_BYTES = 1000

_BREAK = b"\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``pages`` (page_id, url, payload) with ``refers_to``: the page of greatest id with the same payload.

    It is NULL for that page itself, for single payloads and for those under ``min_bytes``.
    """
    measured = pages.select("page_id", F.length("payload").alias("size"), F.sha1("payload").alias("digest"))
    large = measured.where(F.col("size") >= min_bytes)
    kept = large.groupBy("digest", "size").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    found = large.join(kept.where("n > 1"), ["digest", "size"]).where("page_id < refers_to")
    again = found.select(F.col("page_id").alias("id"), F.col("digest").alias("same"), "refers_to").distinct()
    match = (F.col("page_id") == F.col("id")) & (F.sha1("payload") == F.col("same"))
    return pages.join(again, match, "left").select("page_id", "url", "payload", "refers_to")


def _urn(page_id: int | None, segment: int = 1) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}{f':{segment}' if segment > 1 else ''}>"


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + _BREAK + block


def _records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str, most: int) -> Iterator[bytes]:
    """The record of one page, in segments of ``most`` payload bytes if it is larger."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}".encode() + _BREAK
    fields = {"WARC-Type": "response", "WARC-Record-ID": _urn(page_id), "WARC-Date": date}
    fields |= {"WARC-Target-URI": "".join((url or "about:blank").split()), "WARC-Payload-Digest": f"sha1:{digest}"}
    fields["Content-Type"] = "application/http; msgtype=response"
    if refers_to is not None:
        yield _record(fields | {"WARC-Type": "revisit", "WARC-Refers-To": _urn(refers_to), "WARC-Profile": _PROFILE}, head)
        return
    count = max(1, -(-len(payload) // most))
    if count > 1:
        fields["WARC-Segment-Number"] = 1
    yield _record(fields, head + payload[:most])
    for n in range(1, count):
        fields = {"WARC-Type": "continuation", "WARC-Record-ID": _urn(page_id, n + 1), "WARC-Date": date}
        fields |= {"WARC-Segment-Origin-ID": _urn(page_id), "WARC-Segment-Number": n + 1}
        if n == count - 1:
            fields["WARC-Segment-Total-Length"] = len(head) + len(payload)
        yield _record(fields, payload[n * most : (n + 1) * most])


def write_archives(
    pages: DataFrame, path: str, date: str = "2024-01-31T00:00:00Z", chunk_bytes: int = CHUNK_BYTES
) -> None:
    """Archive ``pages`` (page_id, url, html) under ``path``; a missing html is an empty payload.

    ``date`` is the time of the crawl that every record carries.
    """

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(batch.column(name) for name in ("page_id", "url", "payload", "refers_to"))):
                records = list(_records(*(value.as_py() for value in row), date, chunk_bytes))
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    payloads = pages.select("page_id", "url", utf8("html").alias("payload"))
    records = revisits(payloads).mapInArrow(mapped, "record binary")
    # The text writer puts the bytes of a row into the file as they are, and ends each with the record separator.
    text = records.select(F.col("record").cast("string")).write
    text.option("lineSep", _BREAK.decode()).option("compression", "gzip").text(path)


def _page(urn: str) -> int | None:
    number = urn.strip("<>").split(":")[2]
    return int(number) if number else None


def _blocks(parts: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record in a stream of bytes."""
    rest = b""
    fields: dict[str, str] | None = None
    size = 0
    for part in parts:
        rest += part
        while True:
            if fields is None:
                rest = rest.lstrip(b"\r\n")
                head, found, after = rest.partition(_BREAK)
                if not found:
                    break
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                rest, size = after, int(fields["Content-Length"])
            if len(rest) < size:
                break
            yield fields, rest[:size]
            rest, fields = rest[size:], None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The archives under ``path`` as chunks, one row per segment of a record.

    ``page_id``, ``chunk`` (from 0), ``record_type``, ``refers_to``, ``data``, and
    ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) of the payload
    up to and including this chunk; ``last`` marks the chunk that completes it.
    A revisit has one chunk without data, and the size and digest of the payload
    it refers to.
    """

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() + _BREAK for batch in batches for part in batch.column(0))
        rows: list[dict] = []
        held = 0
        page, size, total, chunk, digest = None, 0, 0, 0, hashlib.sha1()
        for fields, block in _blocks(parts):
            kind = fields["WARC-Type"]
            if kind != "continuation":
                head, _, block = block.partition(_BREAK)
                total = int(head.rpartition(b": ")[2])
                page, size, chunk, digest = _page(fields["WARC-Record-ID"]), 0, 0, hashlib.sha1()
                record = {"page_id": page, "record_type": kind, "refers_to": None}
            digest.update(block)
            size += len(block)
            row = record | {"chunk": chunk, "data": block, "payload_bytes": size, "payload_digest": digest.hexdigest(), "last": size == total}
            if kind == "revisit":
                stated = base64.b32decode(fields["WARC-Payload-Digest"].partition(":")[2]).hex()
                row |= {"refers_to": _page(fields["WARC-Refers-To"]), "payload_bytes": total, "payload_digest": stated, "last": True}
            rows.append(row)
            held += len(block)
            chunk += 1
            if held > 4 * CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, kinds)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, kinds)

    kinds = pa.schema(
        [("page_id", pa.int64()), ("chunk", pa.int32()), ("record_type", pa.string()), ("refers_to", pa.int64())]
        + [("data", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_())]
    )
    schema = (
        "page_id long, chunk int, record_type string, refers_to long, "
        "data binary, payload_bytes long, payload_digest string, last boolean"
    )
    lines = spark.read.option("lineSep", _BREAK.decode()).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(mapped, schema)


def run_archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Size, digest and record type of every page, read back from freshly written archives."""
    path = run_dir(spark, "archives")
    write_archives(read_corpus(spark, root, "pages"), path)
    complete = read_archives(spark, path).where("last")
    return complete.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
