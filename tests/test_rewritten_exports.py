"""Streams and readers over exports that are rewritten in place, extended, or read again."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tallydesk import jobs
from tallydesk.streaming import jobs as stream_jobs
from tests.compare import _key, spark_rows
from tests.conftest import TABLES, data_root

STREAMS = sorted(name for name in dir(stream_jobs) if name.startswith("stream_"))


def export(folder: str, part: slice = slice(None), name: str = "") -> str:
    """Every table as a folder with one file, holding some of the rows; lookups are always whole."""
    for table in TABLES:
        rows = pq.read_table(os.path.join(data_root(), "sf0.001", f"{table}.parquet"))
        if table not in ("users", "teams", "inboxes"):
            rows = rows.take(list(range(len(rows)))[part])
        os.makedirs(f"{folder}/{table}.parquet", exist_ok=True)
        pq.write_table(rows, f"{folder}/{table}.parquet/{name}part-0.parquet")
    return folder


def result(spark, name: str, folder: str) -> list[tuple]:
    return sorted(spark_rows(getattr(stream_jobs, name)(spark, folder)), key=_key)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_follows_an_overwritten_export(spark, scratch, name):
    whole = result(spark, name, export(f"{scratch}/whole"))
    source = export(f"{scratch}/source", slice(0, None, 3))
    part = result(spark, name, source)
    assert part != whole
    assert result(spark, name, source) == part
    export(source)
    assert result(spark, name, source) == whole == result(spark, name, source)


def test_stream_goes_on_with_added_files(spark, scratch):
    source = export(f"{scratch}/source", slice(0, None, 2))
    first = stream_jobs.stream_message_type_totals(spark, source)
    export(source, slice(1, None, 2), name="more-")
    second = stream_jobs.stream_message_type_totals(spark, source)
    assert sorted(spark_rows(second)) == sorted(spark_rows(jobs.message_type_totals(spark, source)))
    assert len({path.rsplit("/sink/", 1)[0] for df in (first, second) for path in df.inputFiles()}) == 1


def test_schema_is_checked_again_after_a_change(spark, scratch):
    source = export(f"{scratch}/source")
    before = jobs.total_messages(spark, source).first()["n"]
    assert jobs.total_messages(spark, source).first()["n"] == before
    path = f"{source}/messages.parquet/part-0.parquet"
    rows = pq.read_table(path)
    os.remove(path)
    pq.write_table(rows.drop_columns(["message_type"]), path.replace("part-0", "part-1"))
    with pytest.raises(ValueError, match="message_type"):
        jobs.total_messages(spark, source)
