"""Whole runs are read as one, ranges read only their months, and report parameters do what they say."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from tallydesk import jobs
from tallydesk.operators import directory, kpis, satisfaction, scope, service_times, trends, volume
from tallydesk.plans import saved_results, snapshot
from tallydesk.sources.tables import read_help_desk
from tests import fixtures as fx
from tests.compare import _key, spark_rows


def _rows(df):
    return sorted(spark_rows(df), key=_key)


def test_digest_answers_like_the_messages(spark, odd_dir):
    for hd in (fx.help_desk(spark), read_help_desk(spark, odd_dir)):
        saved = snapshot.with_saved_digest(hd)
        for report in (scope.first_response_detail, service_times.bot_first_audit, directory.message_type_totals, directory.source_row_counts):
            assert _rows(report(saved)) == _rows(report(hd))


def test_readers_see_one_run_only(spark, scratch, monkeypatch):
    hd = fx.help_desk(spark)
    results = {name: df for name, df in snapshot.build_snapshot(hd).items() if name in ("team_volume", "status_totals")}
    schemas = {name: df.schema for name, df in results.items()}
    with pytest.raises(FileNotFoundError):
        snapshot.read_results_json(spark, scratch, schemas)
    snapshot.export_results_json(results, scratch)
    before = {name: _rows(df) for name, df in snapshot.read_results_json(spark, scratch, schemas).items()}
    assert before == {name: _rows(df) for name, df in results.items()}

    write = snapshot.write_version

    def stops(df, path, *args, **options):
        if path.endswith("status_totals"):
            raise OSError("disk full")  # made up for the test
        return write(df, path, *args, **options)

    monkeypatch.setattr(snapshot, "write_version", stops)
    with pytest.raises(OSError):
        snapshot.export_results_json({name: df.limit(0) for name, df in results.items()}, scratch)
    assert {name: _rows(df) for name, df in snapshot.read_results_json(spark, scratch, schemas).items()} == before


def test_a_range_reads_only_its_months(spark, scratch, sf_dir):
    hd = read_help_desk(spark, sf_dir)
    saved_results.save_daily_results(hd, scratch)
    start, end = dt.date(2025, 3, 10), dt.date(2025, 4, 20)
    live = jobs.period_summary(spark, sf_dir, start, end)
    for path in glob.glob(f"{scratch}/*/run=*/month=*/*.parquet"):
        if not ("month=202503" in path or "month=202504" in path):
            with open(path, "wb") as file:
                file.write(b"not Parquet")  # made up for the test: reading it would fail
    assert _rows(saved_results.saved_period_summary(spark, scratch, start, end)) == _rows(live)
    assert saved_results.saved_results_by_agent(spark, scratch, start, end).count() > 1


def test_saved_answers_outlive_changes_of_the_source(spark, scratch):
    source = fx.write_tables(spark, f"{scratch}/source")
    everything = {"start": None, "end": None}
    before = _rows(jobs.saved_results_by_agent(spark, source, **everything))
    spark.createDataFrame(fx.CONVERSATIONS[:1], fx.TABLE_SCHEMAS["support_conversations"]).write.mode("overwrite").parquet(
        f"{source}/support_conversations.parquet")
    assert _rows(jobs.saved_results_by_agent(spark, source, **everything)) == before
    jobs.save_daily_results(spark, source)
    assert _rows(jobs.saved_results_by_agent(spark, source, **everything)) != before


def test_period_summary_by_range_and_agent(spark):
    hd = fx.help_desk(spark)
    tables = (volume.daily_agent_volume(hd), satisfaction.daily_agent_csat(hd), service_times.daily_resolution_time(hd),
              service_times.daily_first_response(scope.first_response_detail(hd), hd.config.unknown_agent_name))
    first, second = dt.date(2024, 1, 7), dt.date(2024, 1, 8)
    assert _rows(kpis.period_summary(*tables, end=first, agents=["A"])) == [(2, 1, None, 0.6, 0.0)]  # the daily mean of 32.5 s is kept as 33 s
    assert _rows(kpis.period_summary(*tables, start=second, agents=["A"])) == [(0, 0, 4.5, None, None)]
    assert _rows(kpis.period_summary(*tables, start=second, end=second))[0][:2] == (2, 0)
    assert _rows(kpis.period_summary(*tables, agents=[])) == [(0, 0, None, None, None)]


def test_growth_over_a_chosen_month(spark):
    months = [dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)]
    monthly = spark.createDataFrame(list(zip(months, (100, 150, 75), strict=True)), "month date, n bigint")
    growth = lambda base: [row[2] for row in _rows(trends.volume_growth(monthly, base))]
    assert growth(None) == [0.0, 50.0, -25.0]
    assert growth(months[1]) == [-33.3, 0.0, -50.0]
    assert growth(dt.date(2024, 12, 1)) == [None] * 3
