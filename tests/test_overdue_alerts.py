"""Overdue alerts equal their SQL over the whole log, also when it arrives in parts, latest changes first."""

from __future__ import annotations

import os

import pytest

from tallydesk.sources.tables import read_status_changes
from tallydesk.streaming import reports as R
from tallydesk.streaming.sink import run_to_end
from tests.compare import assert_same
from tests.conftest import duck_connect, data_root


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_alerts_do_not_depend_on_arrival(spark, scratch, size):
    exported = os.path.join(data_root(), size)
    source = os.path.join(scratch, "source")
    os.mkdir(source)
    for name in ("support_conversations", "users"):
        os.symlink(f"{exported}/{name}.parquet", f"{source}/{name}.parquet")
    changes = read_status_changes(spark, exported)
    paths = R.StreamPaths(os.path.join(scratch, "alerts"))
    for part in ("day(changed_at) > 15", "coalesce(day(changed_at), 0) <= 15"):
        changes.filter(part).coalesce(2).write.mode("append").parquet(f"{source}/conversation_status_changes")
        run_to_end(R.start_overdue_alerts(spark, source, paths))
    got = R.read_overdue_alerts(spark, source, paths)
    assert_same(got, duck_connect(exported), R.OVERDUE_ALERTS_SQL)
    assert size == "odd" or got.count() > 0
