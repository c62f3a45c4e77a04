"""Archives: round trips, other readers' view of the files, and recovery from damage."""

from __future__ import annotations

import gzip
import hashlib
from collections import defaultdict
from pathlib import Path

import pytest

from tallydesk.llm import archives
from tallydesk.llm.archives import archived_page_records, archived_pages, read_archive, salvage, write_archive


def expected(rows) -> dict:
    payloads = {page: (html or "").encode() for page, html in rows}
    same = defaultdict(list)
    for page, payload in payloads.items():
        same[payload].append(page)
    out = {}
    for page, payload in payloads.items():
        first = max(same[payload]) if len(payload) >= 1000 else page
        out[page] = (len(payload), hashlib.sha1(payload).hexdigest(), *(("response", None) if first == page else ("revisit", first)))
    return out


def result(df) -> dict:
    return {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in df.collect()}


def test_round_trip(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html").collect()]
        assert result(archived_page_records(spark, folder)) == expected(rows)


def test_odd_pages(spark, scratch):
    rows = [(1, "x" * 1000), (2, "x" * 1000), (3, "x" * 999), (4, "x" * 999), (5, None), (6, ""), (7, "é\0\r\n\r\n" * 500), (8, "é\0\r\n\r\n" * 500),
            (-9, "long " * 4_000_000)]
    pages = spark.createDataFrame([(p, None if p == 1 else f"http://a b/\n{p}", h, 0) for p, h in rows], "page_id long, url string, html string, id int")
    write_archive(pages, f"{scratch}/a")
    assert result(archived_pages(read_archive(spark, f"{scratch}/a"))) == expected(rows)
    whole = b"".join(gzip.decompress(p.read_bytes()) for p in Path(f"{scratch}/a").glob("part-*"))
    assert whole.count(b"WARC/1.1\r\n") == len(rows)
    write_archive(pages.limit(0), f"{scratch}/none")
    assert read_archive(spark, f"{scratch}/none").count() == 0


@pytest.fixture
def members() -> list[bytes]:
    return [archives._gzip(archives._record(
        {"id": k, "url": "u", "payload": b"text %d " % k * 50, "digest": "00" * 20, "refers_to": None}, "2020-01-01T00:00:00Z")) for k in range(6)]


def pages_of(data: bytes) -> tuple[list[str], int]:
    """Recovered record ids, and the bytes in gaps; together they cover the file."""
    at, ids, lost = 0, [], 0
    for offset, length, headers, _, problem in salvage(data):
        assert offset == at and (headers is None) == bool(problem)
        at += length
        if headers:
            ids.append(headers["warc-record-id"][10:-1])
        else:
            lost += length
    assert at == len(data)
    return ids, lost


def test_salvage(members):
    # Damage made up for the test.
    whole = b"".join(members)
    assert pages_of(whole) == (list("012345"), 0)
    broken = bytearray(members[2])
    broken[len(broken) // 2] ^= 0xFF
    assert pages_of(b"".join([*members[:2], bytes(broken), *members[3:]])) == (list("01345"), len(broken))
    assert pages_of(b"junk" + whole[:-20]) == (list("01234"), 4 + len(members[5]) - 20)
    plain = [gzip.decompress(m) for m in members]
    assert pages_of(b"".join(plain)) == (list("012345"), 0)
    changed = plain[1].replace(b"text 1 text", b"TEXT 1 text", 1)
    assert pages_of(plain[0] + changed + plain[2] + members[3]) == (list("023"), len(changed))
    assert pages_of(b"") == ([], 0) and pages_of(b"nothing") == ([], 7)


def test_file_compressed_as_a_whole(members):
    plain = [gzip.decompress(m) for m in members]
    whole = list(archives.salvage(gzip.compress(b"".join(plain), mtime=0)))
    assert [(headers, block) for _, _, headers, block, _ in whole] == [archives._parse(record)[:2] for record in plain]
    changed = plain[1].replace(b"text 1 text", b"TEXT 1 text", 1)  # damage made up for the test
    found = list(archives.salvage(archives._gzip(plain[0] + changed + plain[2]) + members[3]))
    assert [headers is not None for _, _, headers, _, _ in found] == [True, False, True, True]
    assert found[1][4] == "wrong digest" and found[0][:2] == found[1][:2] == found[2][:2]


def test_pages_without_an_id_and_repeated_rows(spark, scratch):
    rows = [(None, "n" * 1200), (None, "n" * 1200), (3, "n" * 1200), (2, "m" * 1200), (2, "m" * 1200), (None, None)]
    write_archive(spark.createDataFrame([(p, "u", h) for p, h in rows], "page_id long, url string, html string"), f"{scratch}/a")
    found = archived_pages(read_archive(spark, f"{scratch}/a")).collect()
    assert sorted((str(r.page_id), r.payload_bytes, r.record_type, r.refers_to) for r in found) == [
        ("2", 1200, "response", None), ("2", 1200, "response", None), ("3", 1200, "response", None),
        ("None", 0, "response", None), ("None", 1200, "response", None), ("None", 1200, "response", None)]
