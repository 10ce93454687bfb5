"""Operators on files in shared storage: web archives and flat token files."""

import base64
import hashlib

import numpy as np

from eventlens.llm import storage, token_counts, warc


def test_archives_give_back_every_page(spark, tmp_path):
    trap = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    rows = [(1, "http://a/1", "same"), (2, "http://a/2", "same"), (3, None, None), (4, "http://a/4", ""), (5, "http://a/5", trap * 50), (6, "http://a/6", "é" * 40000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.archive_round_trip(pages, f"file://{tmp_path}/a").collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert found[page_id].payload_bytes == len(data)
        assert found[page_id].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {k: (r.record_type, r.refers_to) for k, r in found.items() if r.refers_to} == {2: ("revisit", 1), 4: ("revisit", 3)}
    assert warc.archive_round_trip(pages.limit(0), f"file://{tmp_path}/none").count() == 0


def test_pages_that_pass_the_filter_by_chance_stay_responses(spark, monkeypatch):
    monkeypatch.setattr(warc, "FILTER_BITS", 8)
    rows = [(k, f"http://ä/{k}", str(k // 2 if k < 20 else k)) for k in range(200)] + [(None, None, "150"), (7, "u", "3")]
    found = warc.with_revisits(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == len(rows) and {(r.page_id, r.refers_to) for r in found if r.refers_to is not None} == {(k, k - 1) for k in range(1, 20, 2)} - {(7, 6)} | {(7, 6), (None, 150)}


def test_true_records_are_found_from_any_block(spark, tmp_path):
    trap = "x" * 99 + "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    rows = [(k, f"http://a/{k}", str(k) + trap * (k % 7)) for k in range(60)]
    folder = f"file://{tmp_path}/b"
    files = warc.write_archives(warc.with_revisits(spark.createDataFrame(rows, "page_id long, url string, html string")), folder)
    assert warc.read_archives(files, folder, block_bytes=700).count() == warc.read_archives(files, folder).count() == len(rows)


def test_records_with_long_headers_are_read(spark, tmp_path):
    folder = f"file://{tmp_path}/c"
    urls = ["http://a/" + "é" * 12000, "http://b/WARC/1.0", "http://c/" + "ü" * 50000 + "/WARC/1.0", "http://d"]
    rows = [(k, url, "WARC/1.0\r\n" * k) for k, url in enumerate(urls)]
    files = warc.write_archives(warc.with_revisits(spark.createDataFrame(rows, "page_id long, url string, html string")), folder)
    for more in ({}, {"block_bytes": 5000}):
        assert sorted(r.page_id for r in warc.read_archives(files, folder, **more).collect()) == ["0", "1", "2", "3"]


def test_documents_across_blocks(spark, tmp_path):
    folder = f"file://{tmp_path}/t"
    counts = {"long": [3, 0, 0, 5000, 1, 7], "open": [2, 40], "none": []}
    for name, sizes in counts.items():
        out = storage.NewFile(folder, f".{name}")
        tokens = np.concatenate([np.zeros(0), *(np.append(np.ones(n), 9) for n in sizes)]).astype("<u2")
        out.write((tokens[:-1] if name == "open" else tokens).tobytes())
        out.close()
    files = storage.listed(spark, folder)
    found = {}
    for r in token_counts.token_counts(files, folder, separator=9, block_bytes=64).orderBy("file", "document").collect():
        found.setdefault(r.file.rsplit(".", 1)[1], []).append((r.document, r.n_tokens))
    assert found == {k: list(enumerate(v)) for k, v in counts.items() if v}
