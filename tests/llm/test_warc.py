from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from quoteflow.llm import queries, warc

PAGES = "page_id long, url string, html string, digest int, size string"

#: Made up for the tests: payloads that look like the ends, headers or starts of records.
ODD_PAYLOADS = [None, "", "x", "\r\n\r\n", "a\r\n\r\n", "\r\n\r\nWARC/1.1\r\nContent-Length: 4\r\n\r\nabcd" * 3, "é\x00z\n" * 60,
                "WARC/1.0\r\nWARC-Type: response\r\n\r\n", "y" * 99, "y" * 99, "w" * 100, "w" * 100, "long " * 60_000]


def expected(rows: list[tuple]) -> list[tuple]:
    first: dict[bytes, int] = {}
    out = []
    for page, _, html in sorted(rows):
        payload = (html or "").encode()
        again = len(payload) >= 100 and payload in first
        out.append((page, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response",
                    first[payload] if again else None))
        first.setdefault(payload, page)
    return out


def read_back(spark, folder: str) -> list[tuple]:
    return sorted((r["page_id"], r["response"]["payload_bytes"], r["response"]["payload_digest"], r["response"]["type"],
                   r["refers_to"]) for r in warc.page_captures(spark, folder).collect())


def test_all_pages_come_back(spark, small):
    rows = [(r["page_id"], r["url"], r["html"]) for r in spark.read.parquet(os.path.join(small, "pages.parquet")).collect()]
    assert sorted(map(tuple, queries.archive_pages(spark, small).collect())) == expected(rows)


def test_odd_payloads_and_urls(spark, tmp_path):
    rows = [(i, "http://a.example/\r\nx: y" if i % 2 else None, html) for i, html in enumerate(ODD_PAYLOADS)]
    folder = str(tmp_path / "archives")
    warc.write(spark.createDataFrame([(*r, 1, "x") for r in rows], PAGES).repartition(3), folder)
    assert read_back(spark, folder) == expected(rows)
    payloads = {r["page_id"]: r["response"]["payload"] for r in warc.page_captures(spark, folder).collect()}
    assert all(p is None or bytes(p) == (ODD_PAYLOADS[i] or "").encode() for i, p in payloads.items())


def test_files_are_plain_records(spark, tmp_path):
    """Walk the files by declared lengths alone, as any archive reader does."""
    folder = tmp_path / "archives"
    warc.write(spark.createDataFrame([(i, "u", h, 1, "x") for i, h in enumerate(ODD_PAYLOADS)], PAGES), str(folder))
    kinds = []
    for file in folder.glob("*.gz"):
        text = gzip.decompress(file.read_bytes())
        while text:
            header, _, rest = text.partition(b"\r\n\r\n")
            fields = dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:])
            length = int(fields[b"Content-Length"])
            assert header.startswith(b"WARC/1.1\r\n") and rest[length:length + 4] == b"\r\n\r\n"
            kinds.append(fields[b"WARC-Type"])
            text = rest[length + 4:]
    assert len(kinds) == 3 * len(ODD_PAYLOADS) and kinds.count(b"revisit") == 1


@pytest.mark.parametrize("rows", [[], [(None, None, None)], [(1, "u", "z" * 200)] * 3 + [(None, "u", "z" * 200)]])
def test_odd_tables(spark, tmp_path, rows):
    """Repeated rows are captures of their own, all stored; a page without an id comes after those with one."""
    folder = str(tmp_path / "archives")
    warc.write(spark.createDataFrame([(*r, 1, "x") for r in rows], PAGES), folder)
    found = warc.page_captures(spark, folder).collect()
    assert sorted(str(r["page_id"]) for r in found) == sorted(str(r[0]) for r in rows)
    assert [r["refers_to"] for r in found if r["response"]["type"] == "revisit"] == [1] * (len(rows) == 4)


def test_every_record_is_found(spark, tmp_path):
    """Enough short records that some record's end falls on every buffer's edge."""
    pages = spark.range(40_000).selectExpr("id AS page_id", "'http://a.example/' AS url", "repeat('z', int(id % 97)) AS html")
    warc.write(pages.coalesce(2), str(tmp_path / "archives"))
    assert warc.records(spark, str(tmp_path / "archives")).count() == 3 * 40_000
