"""The web archive against plain hashing, and its WARC files read record by record."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from cinepulse.llm.web_archive import export_warc, read_archive, write_archive

HTML = {1: "<p>one</p>", 2: None, 3: "<p>é中\r\n\r\nWARC/1.1\r\n</p>", 4: "<p>one</p>", 5: "", 6: "x" * 300_000, 7: "<p>é中\r\n\r\nWARC/1.1\r\n</p>",
        0: "<p>one</p>", 9: "x" * 300_000}


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up pages with copies, NULLs, a text that looks like a record, and columns named like those of the archive."""
    rows = [(i, None if i == 4 else f"https://example.org/{i}", html, "x", 1) for i, html in HTML.items()]
    return spark.createDataFrame(rows, "page_id long, url string, html string, payload string, address int").repartition(4)


def test_records_equal_plain_hashing(spark, pages, tmp_path):
    write_archive(pages, f"{tmp_path}/archive")
    found = {r["page_id"]: r for r in read_archive(spark, f"{tmp_path}/archive").collect()}
    assert found.keys() == HTML.keys()
    for page_id, html in HTML.items():
        payload, row = (html or "").encode(), found[page_id]
        first = min(i for i, other in HTML.items() if (other or "") == (html or ""))
        assert row["payload"] == payload and row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == (("response", None) if page_id == first else ("revisit", first))
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == len({html or "" for html in HTML.values()})


def read_records(raw: bytes) -> list[tuple[dict, bytes]]:
    """Headers and block of each record, found by their stated lengths."""
    records = []
    while raw:
        head, raw = raw.split(b"\r\n\r\n", 1)
        version, *lines = head.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        assert version == "WARC/1.1" and raw[size:size + 4] == b"\r\n\r\n"
        records.append((headers, raw[:size]))
        raw = raw[size + 4:]
    return records


def test_exported_files_hold_every_record(spark, pages, tmp_path):
    write_archive(pages, f"{tmp_path}/archive", captured=F.timestamp_seconds(F.lit(1_770_000_000)))
    export_warc(spark, f"{tmp_path}/archive", f"{tmp_path}/warc")
    records = [r for name in glob.glob(f"{tmp_path}/warc/*.gz") for r in read_records(gzip.open(name).read())]
    by_id = {headers["WARC-Record-ID"]: (headers, block) for headers, block in records}
    assert len(by_id) == len(records) == len(HTML)
    for headers, block in records:
        http, payload = block.split(b"\r\n\r\n", 1)
        assert headers["WARC-Date"] == "2026-02-02T02:40:00Z"
        if headers["WARC-Type"] == "revisit":
            assert payload == b""
            response, original = by_id[headers["WARC-Refers-To"]]
            assert response["WARC-Type"] == "response" and response["WARC-Payload-Digest"] == headers["WARC-Payload-Digest"]
            payload = original.split(b"\r\n\r\n", 1)[1]
        assert headers["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert f"Content-Length: {len(payload)}".encode() in http


def test_small_payloads_are_not_referred_to(spark, pages, tmp_path):
    write_archive(pages, f"{tmp_path}/archive", least_revisit_bytes=1000)
    assert {r["page_id"] for r in read_archive(spark, f"{tmp_path}/archive").where("record_type = 'revisit'").collect()} == {9}


def test_damage_is_noticed(spark, pages, tmp_path):
    write_archive(pages, f"{tmp_path}/archive")
    for part in ("records", "payloads"):
        table = spark.read.parquet(f"{tmp_path}/archive/{part}")
        (table.withColumn("payload", F.lit(b"other")) if part == "payloads" else table).write.parquet(f"{tmp_path}/damaged/{part}")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, f"{tmp_path}/damaged").select("page_id", "payload_bytes").collect()


def test_empty_table(spark, pages, tmp_path):
    write_archive(pages.limit(0), f"{tmp_path}/archive")
    assert not read_archive(spark, f"{tmp_path}/archive").collect()
