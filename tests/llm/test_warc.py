"""Web archives: pages written and read back, also when they look like archives themselves. All pages are made up."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import uuid
from collections import defaultdict
from glob import glob

import pytest
from plantmetrics.llm import warc
from plantmetrics.session import shared_dir

SCHEMA = "capture_id long, url string, html string, digest string, bytes int"  # the last two clash with names used inside


def read_back(spark, rows, **settings):
    folder = f"{shared_dir(spark)}/warc-{uuid.uuid4().hex}"
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), folder, **settings)
    found = warc.transactions(warc.read_records(spark, folder)).selectExpr("*", "CAST(metadata.fields['capture-id'] AS long) AS capture_id")
    return folder, warc.with_originals(found).collect()


@pytest.fixture
def pages():
    rng = random.Random(2)
    pieces = ["\r\n\r\n", "\n", "\r", "WARC/1.1\r\n", "WARC-Type: response\r\n", "Content-Length: 5\r\n", "é", "x", " ", "\0", "😀"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 30))) for _ in range(120)] + [None, "", "y" * 300_000, "\n" * 5000]
    rows = [(i, f"http://x/{i}\r\nWARC-Type: fake", text, "x", 1) for i, text in enumerate(texts)]
    return rows + [(200 + i, None, texts[i], None, None) for i in (0, 1, 1, 122)]


def test_pages_come_back_whole(spark, pages):
    _, got = read_back(spark, pages)
    texts, groups = defaultdict(list), defaultdict(list)
    for i, _, html, *_ in pages:
        texts[i].append((html or "").encode())
        groups[html or ""].append(i)
    assert sorted(r.capture_id for r in got) == sorted(i for i, *_ in pages)
    for row in got:
        text = texts[row.capture_id][0]
        newest = max(groups[text.decode()])
        assert row.payload_bytes == len(text) and row.payload_digest == base64.b32encode(hashlib.sha1(text).digest()).decode()
        assert (row.type, row.refers_to) == (("response", None) if row.capture_id == newest else ("revisit", newest))
        assert row.payload == (text if row.type == "response" else None)
        assert row.request.fields is not None and row.request.record_id != row.metadata.record_id


def test_repeated_payloads_joined_by_shuffle_and_short_ones_kept(spark, pages, monkeypatch):
    monkeypatch.setattr(warc, "BROADCAST_ROWS", 1)
    _, got = read_back(spark, pages, revisit_from=1000)
    repeated = {html for _, _, html, *_ in pages if html and len(html) >= 1000}
    assert {r.capture_id for r in got if r.type == "revisit"} == {122} and len(repeated) == 2


def test_archives_unpack_to_the_format(spark):
    folder, _ = read_back(spark, [(1, "http://x/", "<p>é</p>", None, None)])
    text = b"".join(gzip.open(name).read() for name in glob(f"{folder}/*.gz"))
    assert text.count(b"WARC/1.1\r\n") == 3 and text.endswith(b"\r\n\r\n")
    assert b"Content-Length: 9\r\n\r\n<p>\xc3\xa9</p>\r\n\r\nWARC/1.1" in text


def test_null_ids_and_no_pages(spark):
    _, got = read_back(spark, [(None, None, "a", None, None), (None, None, "a", None, None), (4, None, "a", None, None)])
    assert sorted((r.type, r.capture_id, r.refers_to) for r in got if r.capture_id) == [("response", 4, None)]
    assert [(r.type, r.refers_to) for r in got if r.capture_id is None] == [("revisit", 4)] * 2
    assert read_back(spark, [])[1] == []


def test_records_of_other_archives():
    lines = (b"junk\nWARC/1.0\r\nwarc-type: metadata\r\nWARC-Record-ID: <a>\r\nContent-Type: text/plain\r\nContent-Length: 3\r\n\r\na\nb"
             b"\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 99\r\n\r\ncut short").split(b"\n")
    assert [(r["record_id"], r["type"], r["payload"]) for r in warc.records_of(iter(lines))] == [("<a>", "metadata", b"a\nb")]
