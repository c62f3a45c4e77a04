"""Whole-run jobs: snapshot export, JSON round trips, landing, schema conformance and event merges."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from tallydesk import jobs
from tallydesk.plans import snapshot, storage
from tallydesk.schemas import TABLE_SCHEMAS
from tallydesk.sources.tables import conform_csat_schema, read_help_desk
from tests import fixtures as fx

AS_OF = dt.datetime(2024, 1, 9, 12, 30, tzinfo=dt.timezone.utc)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_snapshot_export_writes_every_result_once_and_reruns_replace(spark, scratch):
    hd = fx.help_desk(spark)
    out = os.path.join(scratch, "out")
    first = {r["result"]: r["rows"] for r in snapshot.support_snapshot_export(hd, out, AS_OF).collect()}
    assert set(first) == set(snapshot.SNAPSHOT_RESULTS)
    results = snapshot.build_snapshot(hd, AS_OF)
    for name, df in results.items():
        assert first[name] == df.count()
    again = {r["result"]: r["rows"] for r in snapshot.support_snapshot_export(hd, out, AS_OF).collect()}
    assert again == first
    for name in snapshot.SNAPSHOT_RESULTS:
        assert len(storage.complete_versions(spark, f"{out}/{name}")) == 2
    latest = storage.read_latest(spark, f"{out}/daily_agent_volume", "json", schema=results["daily_agent_volume"].schema)
    assert _sorted(latest) == _sorted(results["daily_agent_volume"])


def test_a_version_without_commit_marker_is_never_read(spark, scratch):
    hd = fx.help_desk(spark)
    out = os.path.join(scratch, "out")
    snapshot.support_snapshot_export(hd, out, AS_OF).collect()
    # A folder left by a stopped run: data without the commit marker.
    partial = f"{out}/status_totals/run=99999999T999999999999-deadbeef"
    os.makedirs(partial)
    with open(f"{partial}/part-00000.json", "w") as fh:
        fh.write('{"status": "open", "n": 999}\n')
    read = storage.read_latest(spark, f"{out}/status_totals", "json", schema="status STRING, n BIGINT")
    assert 999 not in [r["n"] for r in read.collect()]


def test_json_keeps_nulls_non_ascii_and_escaped_line_breaks(spark, scratch):
    data = dict(fx.ROWS)
    # Made-up comment with a line break and accents.
    data["csat_survey_responses"] = [(1, 1, 1, None, 2, "linha um\nação", fx.ts("2024-01-08 01:30:00"))]
    hd = fx.help_desk(spark, rows=data)
    out = os.path.join(scratch, "json")
    res = {"csat_responses": snapshot.build_snapshot(hd, AS_OF)["csat_responses"]}
    counts = {r["result"]: r["rows_read_back"] for r in snapshot.export_results_json(res, out).collect()}
    assert counts == {"csat_responses": 1}
    files = glob.glob(f"{out}/csat_responses/run=*/part-*.json")
    text = "".join(open(f, encoding="utf-8").read() for f in files)
    assert "ação" in text and "\\n" in text and text.count("\n") == 1
    record = json.loads(text)
    assert record == {
        "day": "2024-01-07", "time": "22:30", "agent": "N/A", "contact": "C1",
        "rating": 2, "feedback": "linha um\nação", "conversation_id": 1,
    }
    manifest = {"run_manifest": snapshot.run_manifest(fx.help_desk(spark, rows={}), AS_OF)}
    snapshot.export_results_json(manifest, out).collect()
    line = "".join(open(f).read() for f in glob.glob(f"{out}/run_manifest/run=*/part-*.json"))
    rec = json.loads(line)
    assert rec["status_totals"] == {} and rec["total_messages"] == 0 and rec["bot_first"] == 0


def test_run_manifest(spark):
    row = snapshot.run_manifest(fx.help_desk(spark), AS_OF).first()
    assert row["extracted_at"] == "2024-01-09T09:30:00-03:00"
    assert row["total_messages"] == 8 and row["bot_first"] == 1
    assert row["status_totals"] == {"7": 1, "open": 1, "resolved": 2, "snoozed": 1}
    assert row["message_types"] == {"incoming": 1, "outgoing": 7}
    assert row["sla"].asDict() == {
        "tmr_h": 24, "tmr_warn_h": 18, "tmr_crit_h": 36, "tfr_min": 30, "tfr_warn_min": 15,
        "csat_excellent": 4.8, "csat_good": 4.5, "res_rate_ok": 95, "survey_rate_ok": 15,
    }


def test_landing_copies_every_row_and_fails_on_a_missing_column(spark, scratch):
    src = fx.write_tables(spark, os.path.join(scratch, "src"))
    counts = {r["table_name"]: (r["rows_read"], r["rows_written"]) for r in
              snapshot.land_help_desk_tables(spark, src, os.path.join(scratch, "landed")).collect()}
    assert counts == {name: (len(fx.ROWS[name]),) * 2 for name in TABLE_SCHEMAS}
    broken = fx.write_tables(spark, os.path.join(scratch, "broken"), without={"messages": "message_type"})
    with pytest.raises(ValueError, match="message_type"):
        snapshot.land_help_desk_tables(spark, broken, os.path.join(scratch, "landed2"))
    with pytest.raises(ValueError, match="message_type"):
        jobs.message_type_totals(spark, broken)


def test_older_survey_exports_without_comments(spark, scratch):
    src = fx.write_tables(spark, os.path.join(scratch, "src"))
    old = spark.read.parquet(f"{src}/csat_survey_responses.parquet").drop("feedback_message").withColumn("extra", F.lit(1))
    got = conform_csat_schema(old)
    assert got.columns == TABLE_SCHEMAS["csat_survey_responses"].fieldNames()
    assert got.filter(F.col("feedback_message").isNotNull()).count() == 0 and got.count() == len(fx.CSAT)
    with pytest.raises(ValueError, match="rating"):
        conform_csat_schema(old.drop("rating"))
    # The whole snapshot accepts the older shape and shows empty comments.
    older = fx.write_tables(spark, os.path.join(scratch, "old"), without={"csat_survey_responses": "feedback_message"})
    rows = {r["result"]: r["rows"] for r in jobs.support_snapshot_export(spark, older).collect()}
    assert rows["csat_responses"] > 0 and jobs.csat_responses(spark, older).filter("feedback <> ''").count() == 0


def test_whole_run_jobs_replace_their_last_output(spark, scratch):
    src = fx.write_tables(spark, os.path.join(scratch, "src"))
    first = _sorted(jobs.dedupe_reporting_events(spark, src))
    assert _sorted(jobs.dedupe_reporting_events(spark, src)) == first
    for job, folder, name in ((jobs.export_results_json, "exports", "status_totals"), (jobs.land_help_desk_tables, "landed", "users")):
        job(spark, src).collect()
        home = storage.source_dir_for(spark, folder, src)
        before = storage.latest_version_path(spark, f"{home}/{name}")
        job(spark, src).collect()
        assert storage.latest_version_path(spark, f"{home}/{name}") > before


def test_breach_reports_read_neither_messages_nor_answers(spark, sf_dir):
    for job in (jobs.sla_breaches, jobs.breach_exposure):
        plan = job(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert "message_type" not in plan and "rating" not in plan


def test_event_merge_is_idempotent_in_any_batch_order(spark, scratch):
    events = spark.createDataFrame(fx.EVENTS + fx.EVENTS[:2], TABLE_SCHEMAS["reporting_events"])
    a, b = events.filter("id <= 3"), events.filter("id >= 2")
    store1, store2 = os.path.join(scratch, "s1"), os.path.join(scratch, "s2")
    assert snapshot.merge_reporting_events(a, store1) == 3
    assert snapshot.merge_reporting_events(b, store1) == 3
    assert snapshot.merge_reporting_events(events, store1) == 0
    snapshot.merge_reporting_events(b, store2)
    snapshot.merge_reporting_events(a, store2)
    one, two = snapshot.read_stored_events(spark, store1), snapshot.read_stored_events(spark, store2)
    assert _sorted(one) == _sorted(two) == sorted(fx.EVENTS, key=lambda r: r[0])


def test_strict_read_of_an_export(spark, sf_dir):
    hd = read_help_desk(spark, sf_dir)
    assert hd.conversations.schema == TABLE_SCHEMAS["support_conversations"] or [
        f.name for f in hd.conversations.schema
    ] == TABLE_SCHEMAS["support_conversations"].fieldNames()
