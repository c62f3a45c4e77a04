"""Streaming reports reach the batch result despite late rows, split arrivals and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallydesk.operators import directory, labels, scope, service_times, volume
from tallydesk.schemas import TABLE_SCHEMAS
from tallydesk.sources.tables import read_help_desk
from tallydesk.streaming import jobs as stream_jobs
from tallydesk.streaming import reports as R
from tallydesk.streaming.sink import run_to_end
from tests import fixtures as fx


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def _static(spark, folder, names):
    for name in names:
        spark.createDataFrame(fx.ROWS[name], TABLE_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_first_response_and_bot_audit_survive_restart_and_late_rows(spark, scratch):
    src = os.path.join(scratch, "src")
    _static(spark, src, ["users", "contacts", "teams", "inboxes", "reporting_events", "csat_survey_responses"])
    # Messages arrive before their conversations; an earlier reply for conversation 1 arrives last.
    late = [m for m in fx.MESSAGES if m[0] == 3]
    early = [m for m in fx.MESSAGES if m[0] != 3]
    _land(spark, src, "messages", early)
    fr = R.StreamPaths(os.path.join(scratch, "fr"))
    bot = R.StreamPaths(os.path.join(scratch, "bot"))
    run_to_end(R.start_first_response(spark, src, fr, fx.CONFIG))
    run_to_end(R.start_bot_first_audit(spark, src, bot, fx.CONFIG))
    assert R.read_first_response(spark, src, fr, fx.CONFIG).count() == 0
    _land(spark, src, "support_conversations", fx.CONVERSATIONS)
    _land(spark, src, "messages", late)
    # Restart from the same checkpoints.
    run_to_end(R.start_first_response(spark, src, fr, fx.CONFIG))
    run_to_end(R.start_bot_first_audit(spark, src, bot, fx.CONFIG))
    # A third run with nothing new must not change anything.
    run_to_end(R.start_first_response(spark, src, fr, fx.CONFIG))
    batch = fx.help_desk(spark)
    assert _sorted(R.read_first_response(spark, src, fr, fx.CONFIG)) == _sorted(scope.first_response_detail(batch))
    assert R.read_bot_first_audit(spark, bot).first()["n"] == service_times.bot_first_audit(batch).first()["n"] == 1


def test_counting_streams_neither_lose_nor_double_count(spark, scratch):
    src = os.path.join(scratch, "src")
    _static(spark, src, ["users", "contacts", "teams", "inboxes", "csat_survey_responses"])
    half = len(fx.CONVERSATIONS) // 2
    _land(spark, src, "support_conversations", fx.CONVERSATIONS[half:])
    _land(spark, src, "messages", fx.MESSAGES[:3])
    _land(spark, src, "reporting_events", fx.EVENTS[:2])
    paths = {k: R.StreamPaths(os.path.join(scratch, k)) for k in ("types", "hourly", "labels", "events")}

    def run():
        run_to_end(R.start_message_type_totals(spark, src, paths["types"]))
        run_to_end(R.start_hourly_arrivals(spark, src, paths["hourly"], fx.CONFIG))
        run_to_end(R.start_daily_label_counts(spark, src, paths["labels"], fx.CONFIG))
        run_to_end(R.start_event_landing(spark, src, paths["events"]))

    run()
    _land(spark, src, "support_conversations", fx.CONVERSATIONS[:half])
    _land(spark, src, "messages", fx.MESSAGES[3:])
    # The first two events arrive again, verbatim, with the rest.
    _land(spark, src, "reporting_events", fx.EVENTS)
    run()
    # Compact between runs: reads then use the base plus the batches after it.
    for report, key in (("message_type_totals", "types"), ("hourly_arrivals", "hourly"),
                        ("daily_label_counts", "labels"), ("event_landing", "events")):
        R.compact_report(spark, report, paths[key])
    _land(spark, src, "messages", [(99, 6, fx.ts("2024-01-08 12:30:00"), 3, None, None)])
    run()
    batch = fx.help_desk(spark, rows=dict(fx.ROWS, messages=fx.MESSAGES + [(99, 6, fx.ts("2024-01-08 12:30:00"), 3, None, None)]))
    assert _sorted(R.read_message_type_totals(spark, paths["types"])) == _sorted(directory.message_type_totals(batch))
    assert _sorted(R.read_hourly_arrivals(spark, paths["hourly"])) == _sorted(volume.daily_hourly_volume(batch))
    assert _sorted(R.read_daily_label_counts(spark, paths["labels"])) == _sorted(labels.daily_label_counts(batch))
    landed = R.read_event_landing(spark, paths["events"])
    assert landed.count() == len(fx.EVENTS) == landed.select("id").distinct().count()


def test_resolution_time_and_alerts_streams(spark, scratch):
    src = os.path.join(scratch, "src")
    _static(spark, src, ["users", "contacts", "teams", "inboxes", "support_conversations", "messages"])
    _land(spark, src, "reporting_events", fx.EVENTS[3:])
    _land(spark, src, "csat_survey_responses", fx.CSAT[2:])
    tmr = R.StreamPaths(os.path.join(scratch, "tmr"))
    alerts = R.StreamPaths(os.path.join(scratch, "alerts"))
    run_to_end(R.start_daily_resolution_time(spark, src, tmr, fx.CONFIG))
    run_to_end(R.start_negative_feedback_alerts(spark, src, alerts, config=fx.CONFIG))
    _land(spark, src, "reporting_events", fx.EVENTS[:3])
    _land(spark, src, "csat_survey_responses", fx.CSAT)
    run_to_end(R.start_daily_resolution_time(spark, src, tmr, fx.CONFIG))
    run_to_end(R.start_negative_feedback_alerts(spark, src, alerts, config=fx.CONFIG))
    batch = fx.help_desk(spark)
    assert _sorted(R.read_daily_resolution_time(spark, tmr)) == _sorted(service_times.daily_resolution_time(batch))
    got = _sorted(R.read_negative_feedback_alerts(spark, alerts).select("answer_id", "agent", "rating", "feedback"))
    assert got == [(3, "B", 1, ""), (4, "System", 2, "")]


def test_stream_jobs_match_batch_over_an_export(spark, sf_dir):
    from tallydesk.streaming import jobs as S

    batch = read_help_desk(spark, sf_dir)
    assert _sorted(S.stream_message_type_totals(spark, sf_dir)) == _sorted(directory.message_type_totals(batch))
    got = S.stream_first_response(spark, sf_dir).select("conversation_id", F.round("first_response_seconds", 6))
    want = scope.first_response_detail(batch).select("conversation_id", F.round("first_response_seconds", 6))
    assert _sorted(got) == _sorted(want)


def test_streams_read_folder_exports_and_resume(spark, scratch):
    src = os.path.join(scratch, "folder")
    for name, rows in fx.ROWS.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).repartition(3).write.parquet(f"{src}/{name}.parquet")
    batch = read_help_desk(spark, src)
    for _ in range(2):  # the second run finds nothing new
        assert _sorted(stream_jobs.stream_message_type_totals(spark, src)) == _sorted(directory.message_type_totals(batch))
        assert stream_jobs.stream_bot_first_audit(spark, src).first()["n"] == service_times.bot_first_audit(batch).first()["n"]
        assert stream_jobs.stream_event_landing(spark, src).count() == batch.events.select("id").distinct().count()
