import gzip
import hashlib

import pytest

from campusflow.llm.warc import read_archives, write_archives

SCHEMA = "page_id long, url string, html string, payload string, refers_to string"


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 700])
def test_archives_give_every_payload_back(spark, tmp_path, chunk_bytes):
    texts = {
        1: None, 2: "", 3: "x" * 999, 4: "x" * 999, 5: "é" * 600, 6: "é" * 600, 7: "é" * 600, 8: "\r\n",
        9: "a\r\n\r\nWARC/1.1\r\n\r\nb\r\n", 10: "\r\n\r\n", 11: "z" * 1000 + "\r\n\r\n\r", 12: "漢\n" * 3000, 13: "end\r",
    }
    rows = [(i, f"http://h/{i}\n" if i % 2 else None, t, "own", "own") for i, t in texts.items()]
    path = str(tmp_path / f"w{chunk_bytes}")
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), path, chunk_bytes=chunk_bytes)
    chunks = read_archives(spark, path).collect()
    found = {r.page_id: r for r in chunks if r.last}
    assert sorted(r.page_id for r in chunks if r.last) == sorted(texts)
    assert max(len(r.data) for r in chunks) <= chunk_bytes
    for i, text in texts.items():
        payload = (text or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (found[i].record_type, found[i].refers_to) == (("revisit", 7) if i in (5, 6) else ("response", None))
        own = sorted((r for r in chunks if r.page_id == i), key=lambda r: r.chunk)
        assert i in (5, 6) or b"".join(r.data for r in own) == payload
        done = 0
        for r in own if i not in (5, 6) else []:
            done += len(r.data)
            assert r.payload_digest == hashlib.sha1(payload[:done]).hexdigest()


def test_files_follow_the_format(spark, tmp_path):
    path = tmp_path / "w"
    write_archives(spark.createDataFrame([(1, "http://h/", "<p>hi</p>", "", "")], SCHEMA).coalesce(1), str(path))
    (file,) = path.glob("part-*.gz")
    record = gzip.decompress(file.read_bytes())
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and record.endswith(b"<p>hi</p>\r\n\r\n")


def test_repeated_rows_and_empty_table(spark, tmp_path):
    rows = [(1, "u", "y" * 2000, "", ""), (1, "u", "y" * 2000, "", ""), (2, "u", "y" * 2000, "", "")]
    write_archives(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "a"))
    got = sorted((r.page_id, r.record_type, r.refers_to) for r in read_archives(spark, str(tmp_path / "a")).collect())
    assert got == [(1, "revisit", 2), (1, "revisit", 2), (2, "response", None)]
    write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "b"))
    assert read_archives(spark, str(tmp_path / "b")).collect() == []
