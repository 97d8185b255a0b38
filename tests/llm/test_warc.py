"""Web archives: exact round trips, revisits, pushed conditions and skipped payloads."""

import base64
import hashlib
import io
import os

import pytest
from pyspark.errors import PythonException

from snaplink.llm import warc
from snaplink.llm.jobs import web_archive_job
from snaplink.session import work_dir

PAGES = "page_id bigint, url string, html string, payload string"
# Made up for the test.
ROWS = [
    (1, "http://a.example/x y", "<p>same</p>", "clash"), (2, "http://b.example/", "<p>same</p>", None), (3, None, None, None),
    (4, "http://c.example/\r\nWARC-Type: forged", "", None), (5, "http://d.example/", "WARC/1.1\r\n\r\nnot a record" * 9000, None),
    (6, "http://e.example/é", "naïve ☃ \x00", None), (6, "http://e.example/é", "naïve ☃ \x00", None), (None, "http://f.example/", "<p>same</p>", None),
]


def _digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


@pytest.fixture(scope="module")
def folder(spark):
    path = work_dir(spark, "warc-test")
    warc.write_archives(warc.archive_records(spark.createDataFrame(ROWS, PAGES), "page_id", "url", "html"), path)
    return path


def test_payloads_come_back_and_equal_ones_are_stored_once(spark, folder):
    got = warc.read_archives(spark, folder, ["record_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"], verify=True)
    rows = {(r["record_id"], r["record_type"]): r for r in got.collect()}
    first = rows["urn:page:1", "revisit"]
    assert (first["refers_to"], first["payload"], first["payload_bytes"]) == ("urn:page:2", None, 11)
    assert first["payload_digest"] == _digest("<p>same</p>")
    assert bytes(rows["urn:page:2", "response"]["payload"]) == b"<p>same</p>"
    assert rows["urn:page:3", "revisit"]["refers_to"] == "urn:page:4"
    assert bytes(rows["urn:page:4", "response"]["payload"]) == b""
    assert bytes(rows["urn:page:5", "response"]["payload"]).decode() == ROWS[4][2]
    assert bytes(rows["urn:page:6", "response"]["payload"]).decode() == ROWS[5][2]
    assert got.count() == len(ROWS)  # the repeated page and the one without an id are records too


def test_conditions_on_headers_reach_the_archives(spark, folder):
    rows = warc.read_archives(spark, folder, ["target_uri", "record_type"])
    found = rows.where("record_type = 'response' AND target_uri LIKE 'http://c%'")
    assert [r["target_uri"] for r in found.collect()] == ["http://c.example/%0D%0AWARC-Type:%20forged"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "= response" not in plan and "StartsWith" not in plan
    assert rows.where("record_type IN ('revisit', 'request')").count() == 2
    assert rows.where("target_uri IS NULL").count() == 1


class _Counting(io.BytesIO):
    taken = 0

    def read(self, size=-1):
        data = super().read(size)
        self.taken += len(data)
        return data

    def readinto(self, buffer):
        size = super().readinto(buffer)
        self.taken += size
        return size


@pytest.mark.parametrize("packed", [True, False])
def test_unwanted_payloads_are_jumped_over(packed):
    noise = os.urandom(3_000_000)
    records = [warc.record_bytes({"record_type": "response", "record_id": str(i), "payload": noise}) for i in range(3)]
    file = _Counting(b"".join(map(warc.gzip_member, records) if packed else records))
    read = warc.read_records(io.BufferedReader(file, 4096), packed, lambda row: row["record_id"] != "1", payload=False)
    assert [(r["record_id"], r["payload_bytes"], r.get("payload")) for r in read] == [("0", len(noise), None), ("2", len(noise), None)]
    assert file.taken < 300_000


def test_archives_of_other_writers():
    import gzip

    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Type: application/warc-fields\r\nContent-Length: 9\r\n\r\nsoftware:\r\n\r\n"
    page = warc.record_bytes({"record_type": "response", "record_id": "p", "payload": b"x" * 200_000})
    for data, packed in ((info + page, False), (gzip.compress(info) + gzip.compress(page), True)):
        for payload in (True, False):
            rows = list(warc.read_records(io.BufferedReader(io.BytesIO(data)), packed, lambda row: True, payload))
            assert [(r["record_type"], r["payload_bytes"]) for r in rows] == [("warcinfo", 9), ("response", 200_000)]
            assert [r.get("payload") for r in rows] == ([b"software:", b"x" * 200_000] if payload else [None, None])
    with pytest.raises(ValueError, match="record by record"):
        list(warc.read_records(io.BufferedReader(io.BytesIO(gzip.compress(info + page))), True, lambda row: True, False))
    with pytest.raises(ValueError, match="inside a record"):
        list(warc.read_records(io.BufferedReader(io.BytesIO(gzip.compress(page)[:-100])), True, lambda row: True, True))


def test_a_changed_payload_is_noticed(spark):
    path = work_dir(spark, "warc-forged")
    rows = spark.createDataFrame([("x", "response", _digest("other"), b"text")], "record_id string, record_type string, payload_digest string, payload binary")
    warc.write_archives(rows, path)
    assert warc.read_archives(spark, path, ["payload"]).count() == 1
    with pytest.raises(PythonException, match="another payload"):
        warc.read_archives(spark, path, ["payload_digest", "payload"], verify=True).collect()


def test_no_pages(spark):
    path = work_dir(spark, "warc-none")
    assert warc.read_archives(spark, path, ["record_id"]).count() == 0
    warc.write_archives(warc.archive_records(spark.createDataFrame([], PAGES), "page_id", "url", "html"), path)
    assert warc.read_archives(spark, path, ["record_id"]).count() == 0


def test_job_describes_every_page(spark, odd_dir):
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet").collect()
    last = {}
    for p in pages:
        last[p["html"] or ""] = max(p["page_id"], last.get(p["html"] or "", -1))
    want = []
    for p in pages:
        html = p["html"] or ""
        kept = last[html] == p["page_id"]
        want.append((p["page_id"], len(html.encode()), _digest(html), "response" if kept else "revisit", None if kept else last[html]))
    got = web_archive_job(spark, odd_dir)
    assert got.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(map(tuple, got.collect())) == sorted(want)
