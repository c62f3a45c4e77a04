"""Reports over the hand-written tables: scope leaks, ties, bots, orphans, zones and placeholders."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest

from tallydesk.operators import agents, directory, kpis, labels, satisfaction, scope, service_times, trends, volume
from tests import fixtures as fx

D7, D8 = dt.date(2024, 1, 7), dt.date(2024, 1, 8)


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


@pytest.fixture(scope="module")
def hd(spark):
    return fx.help_desk(spark)


def test_daily_agent_volume_keeps_the_label_leak(hd):
    assert rows(volume.daily_agent_volume(hd)) == [(D7, "A", 2, 1), (D8, "Nao atribuido", 2, 0)]


def test_daily_agent_volume_with_trimmed_labels(spark):
    hd = fx.help_desk(spark, replace(fx.CONFIG, trim_labels=True))
    assert rows(volume.daily_agent_volume(hd)) == [(D7, "A", 1, 1), (D8, "Nao atribuido", 2, 0)]


def test_daily_agent_csat_keeps_orphans_and_the_system_user(hd):
    assert rows(satisfaction.daily_agent_csat(hd)) == [(D8, "A", 4.5, 2), (D8, "System", 2.0, 1)]


def test_csat_distribution(hd):
    assert [tuple(r) for r in satisfaction.csat_distribution(hd).collect()] == [(2, 1), (4, 1), (5, 1)]


def test_csat_responses_in_local_time_newest_first(hd):
    got = [tuple(r) for r in satisfaction.csat_responses(hd).collect()]
    assert got == [
        (D8, "11:00", "System", "C1", 2, "", 77),
        (D8, "09:00", "A", "Cliente", 4, "", 2),
        (D7, "22:30", "A", "C1", 5, "ótimo", 1),
    ]


def test_daily_resolution_time_counts_every_event(hd):
    assert rows(service_times.daily_resolution_time(hd)) == [
        (D7, "A", "conversation_resolved", 151.0, 2),
        (D8, "N/A", "conversation_resolved", 30.0, 1),
    ]


def test_first_response_ties_bots_and_system_replies(hd):
    detail = rows(scope.first_response_detail(hd))
    assert detail == [(1, D7, 2, "A", 62.5), (2, D7, 4, "A", 2.5)]
    assert rows(service_times.daily_first_response(scope.first_response_detail(hd))) == [
        (D7, "A", "first_response", 33.0, 2)
    ]


def test_first_response_requiring_a_user_sender(spark):
    hd = fx.help_desk(spark, replace(fx.CONFIG, require_user_sender=True))
    assert rows(service_times.daily_first_response(scope.first_response_detail(hd))) == [
        (D7, "A", "first_response", 63.0, 1),
        (D7, "B", "first_response", 600.0, 1),
    ]


def test_daily_label_counts_trim_and_keep_empty_tokens(hd):
    assert rows(labels.daily_label_counts(hd)) == [(D7, "billing", 2), (D7, "x", 1), (D8, "", 1), (D8, "a", 2)]


def test_daily_hourly_volume_weekday_sunday_zero(hd):
    assert rows(volume.daily_hourly_volume(hd)) == [(D7, 10, 0, 2), (D8, 1, 1, 2), (D8, 12, 1, 1)]


def test_status_totals_decode_unknown_codes(hd):
    assert rows(volume.status_totals(hd)) == [("7", 1), ("open", 1), ("resolved", 2), ("snoozed", 1)]


def test_team_volume_shares_the_no_team_bucket(hd):
    assert [tuple(r) for r in volume.team_volume(hd).collect()] == [("Tier 1", 3), ("Sem equipe", 2)]


def test_message_type_totals_ignore_labels(hd):
    assert rows(directory.message_type_totals(hd)) == [("incoming", 1), ("outgoing", 7)]


def test_headline_scalars(hd):
    assert service_times.bot_first_audit(hd).first()["n"] == 1
    assert directory.total_messages(directory.message_type_totals(hd)).first()["n"] == 8
    assert volume.total_conversations(volume.daily_agent_volume(hd)).first()["n"] == 4
    assert satisfaction.overall_csat(satisfaction.daily_agent_csat(hd)).first()["avg_rating"] == 3.67


def test_empty_tables_give_zero_totals_and_null_rates(spark):
    hd = fx.help_desk(spark, rows={})
    assert service_times.bot_first_audit(hd).first()["n"] == 0
    assert directory.total_messages(directory.message_type_totals(hd)).first()["n"] == 0
    assert volume.total_conversations(volume.daily_agent_volume(hd)).first()["n"] == 0
    assert satisfaction.overall_csat(satisfaction.daily_agent_csat(hd)).first()["avg_rating"] == 0.0
    totals = volume.status_totals(hd)
    assert tuple(volume.resolution_rate(totals).first()) == (0, 0, None)
    assert tuple(volume.unassigned_rate(hd).first()) == (0, 0, None)
    assert rows(volume.backlog(totals)) == [(None, 0)]
    dist = satisfaction.csat_distribution(hd)
    assert tuple(satisfaction.survey_response_rate(dist, totals).first()) == (0, 0, None)
    assert tuple(satisfaction.csat_polarity(dist).first()) == (0, 0, None)


def test_group_of_only_null_ratings_has_a_null_mean(spark):
    data = dict(fx.ROWS)
    data["csat_survey_responses"] = [(1, 1, 1, 2, None, None, fx.ts("2024-01-08 01:30:00"))]
    hd = fx.help_desk(spark, rows=data)
    assert rows(satisfaction.daily_agent_csat(hd)) == [(D8, "A", None, 1)]
    assert satisfaction.overall_csat(satisfaction.daily_agent_csat(hd)).first()["avg_rating"] == 0.0


def test_reply_before_its_conversation_keeps_a_negative_delay(spark):
    data = dict(fx.ROWS)
    data["messages"] = [(1, 1, fx.ts("2024-01-07 09:59:00"), 1, 2, "User")]
    hd = fx.help_desk(spark, rows=data)
    assert rows(scope.first_response_detail(hd)) == [(1, D7, 2, "A", -60.0)]


def test_backlog_rollup_and_kpis(hd):
    totals = volume.status_totals(hd)
    assert rows(volume.backlog(totals)) == sorted([("open", 1), ("snoozed", 1), ("7", 1), (None, 3)], key=_key)
    card = kpis.kpi_scorecard(hd)
    got = {r["kpi"]: (r["value"], r["met"]) for r in card.collect()}
    assert got["total_conversations"] == (5.0, None)
    assert got["resolution_pct"] == (40.0, False)
    assert got["backlog"] == (3.0, True)
    assert got["unassigned_pct"] == (20.0, False)
    assert got["survey_pct"] == (60.0, True)
    assert got["tfr_minutes"] == (0.6, True)


def test_agent_scorecard_and_verdicts(spark, hd):
    vol = volume.daily_agent_volume(hd)
    sat = satisfaction.daily_agent_csat(hd)
    tmr = service_times.daily_resolution_time(hd)
    tfr = service_times.daily_first_response(scope.first_response_detail(hd))
    card = agents.agent_scorecard(vol, sat, tmr, tfr, volume.status_totals(hd), fx.CONFIG)
    got = [tuple(r) for r in card.collect()]
    assert got == [("A", 2, 40.0, 0.6, 0.0, 4.5), ("Nao atribuido", 2, 40.0, None, None, None)]
    verdicts = {r["agent"]: r["verdict"] for r in agents.agent_sla_rating(card, fx.CONFIG).collect()}
    assert verdicts == {"A": "attention", "Nao atribuido": "review"}


def test_demand_bands_runs_do_not_wrap(spark):
    profile = spark.createDataFrame([(0, 50), (1, 50), (5, 1), (22, 40), (23, 50)], "hour INT, n BIGINT")
    got = rows(trends.demand_bands(profile, idle_below=10, peak_factor=2.0))
    assert got == [("idle", 2, 21, 1), ("peak", 0, 1, 100), ("peak", 22, 23, 90)]


def test_daily_reply_time_counts_repeats_once_and_skips_bad_values(spark):
    data = dict(fx.ROWS)
    data["reporting_events"] = [
        (10, 1, "reply_time", 2, 60.0, fx.ts("2024-01-07 10:01:00")),
        (10, 1, "reply_time", 2, 60.0, fx.ts("2024-01-07 10:01:00")),  # repeated verbatim
        (11, 1, "reply_time", 4, 121.0, fx.ts("2024-01-07 11:00:00")),  # namesake of agent 2
        (12, 3, "reply_time", 3, 30.0, fx.ts("2024-01-07 11:05:00")),  # excluded conversation
        (13, 2, "reply_time", 1, 10.0, fx.ts("2024-01-07 11:10:00")),  # system user
        (14, None, "reply_time", None, -5.0, fx.ts("2024-01-08 01:00:00")),
        (15, 77, "reply_time", 3, None, fx.ts("2024-01-08 02:00:00")),  # orphan conversation
        (16, 4, "reply_time", 3, 41.0, fx.ts("2024-01-08 02:30:00")),
        (17, 1, "conversation_resolved", 2, 100.0, fx.ts("2024-01-07 12:00:00")),
    ]
    hd = fx.help_desk(spark, rows=data)
    assert rows(service_times.daily_reply_time(hd)) == [
        (D7, "A", 91.0, 2), (D8, "B", 41.0, 2), (D8, "N/A", None, 1),
    ]


def test_bot_handoff_rate_counts_conversations_not_events(spark):
    data = dict(fx.ROWS)
    handoff = "conversation_bot_handoff"
    data["reporting_events"] = [
        (20, 1, handoff, None, None, fx.ts("2024-01-07 10:00:30")),
        (21, 1, handoff, None, None, fx.ts("2024-01-07 10:05:00")),  # handed off twice
        (22, 3, handoff, None, None, fx.ts("2024-01-07 11:00:30")),  # excluded conversation
        (23, None, handoff, None, None, fx.ts("2024-01-08 00:00:00")),
        (24, 77, handoff, None, None, fx.ts("2024-01-08 00:10:00")),  # orphan
        (25, 6, handoff, None, None, fx.ts("2024-01-08 12:00:30")),
    ]
    hd = fx.help_desk(spark, rows=data)
    assert rows(service_times.bot_handoff_rate(hd)) == [(D7, 2, 1, 50.0), (D8, 3, 1, 33.3)]


def test_hourly_first_response_by_arrival_slot(spark):
    data = dict(fx.ROWS)
    data["messages"] = fx.MESSAGES + [(9, 6, fx.ts("2024-01-08 12:31:00"), 1, 3, "User")]  # 31 minutes late
    hd = fx.help_desk(spark, rows=data)
    assert rows(service_times.hourly_first_response(hd)) == [(0, 10, 2, 33.0, 2, 100.0), (1, 12, 1, 1860.0, 0, 0.0)]


def test_inbox_scorecard_keeps_a_conversation_without_inbox_apart(spark):
    data = dict(fx.ROWS)
    data["support_conversations"] = fx.CONVERSATIONS + [
        (7, None, 1, 2, 1, 1, fx.ts("2024-01-08 09:00:00"), fx.ts("2024-01-08 09:30:00"), "billing"),
    ]
    data["csat_survey_responses"] = fx.CSAT + [(5, 7, 1, 2, 3, None, fx.ts("2024-01-08 10:00:00"))]
    hd = fx.help_desk(spark, rows=data)
    got = rows(agents.inbox_scorecard(hd, scope.first_response_detail(hd)))
    assert got == [(1, "Mail", "Channel::Email", 5, 40.0, 0.5, 4.5), (None, None, None, 1, 100.0, None, 3.0)]


def test_bot_containment_treats_a_bot_sharing_a_user_id_as_a_bot(spark):
    data = dict(fx.ROWS)
    data["messages"] = fx.MESSAGES + [(9, 5, fx.ts("2024-01-08 01:31:00"), 1, 2, "AgentBot")]
    hd = fx.help_desk(spark, rows=data)
    assert rows(service_times.bot_containment(hd)) == [(D7, 1, 0, 0, 0.0), (D8, 1, 1, 1, 100.0)]


def test_resolution_time_buckets_follow_the_resolution_table(spark):
    data = dict(fx.ROWS)
    data["reporting_events"] = fx.EVENTS + [
        (7, 1, "conversation_resolved", 2, 3600.0, fx.ts("2024-01-09 00:00:00")),  # lands in the next bucket
        (8, 1, "conversation_resolved", 2, 300_000.0, fx.ts("2024-02-01 00:00:00")),
        (9, 2, "conversation_resolved", 3, None, fx.ts("2024-02-02 00:00:00")),
        (10, 2, "conversation_resolved", 3, -1.0, fx.ts("2024-02-03 00:00:00")),
    ]
    hd = fx.help_desk(spark, rows=data)
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    # January keeps events 1, 2, 4 and 7; event 3 is the system user's, event 5 is on an excluded conversation.
    assert rows(service_times.resolution_time_buckets(hd)) == [
        (jan, "1h_to_4h", 1, 25.0), (jan, "under_1h", 3, 75.0),
        (feb, "invalid", 2, 66.7), (feb, "over_3d", 1, 33.3),
    ]


def test_monthly_label_trend_compares_with_the_calendar_month_before(spark):
    data = dict(fx.ROWS)
    data["support_conversations"] = [
        (1, 1, 1, 2, 1, 1, fx.ts("2024-01-05 10:00:00"), fx.ts("2024-01-05 10:00:00"), "a, b"),
        (2, 1, 1, 2, 1, 1, fx.ts("2024-01-20 10:00:00"), fx.ts("2024-01-20 10:00:00"), "a,a"),
        (3, 1, 1, 2, 1, 1, fx.ts("2024-02-02 10:00:00"), fx.ts("2024-02-02 10:00:00"), "b"),
        (4, 1, 1, 2, 1, 1, fx.ts("2024-04-02 10:00:00"), fx.ts("2024-04-02 10:00:00"), "b"),  # March skipped
        (5, 1, 1, 2, 1, 1, fx.ts("2024-02-03 10:00:00"), fx.ts("2024-02-03 10:00:00"), "x, a"),  # excluded
    ]
    hd = fx.help_desk(spark, rows=data)
    jan, feb, apr = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 4, 1)
    assert rows(labels.monthly_label_trend(labels.daily_label_counts(hd))) == [
        (jan, "a", 3, 75.0, 0, 3), (jan, "b", 1, 25.0, 0, 1), (feb, "b", 1, 100.0, 1, 0), (apr, "b", 1, 100.0, 0, 1),
    ]


def test_resolution_breach_events_list_each_event_once(spark):
    data = dict(fx.ROWS)
    data["reporting_events"] = [
        (1, 1, "conversation_resolved", 2, 90_000.0, fx.ts("2024-01-08 12:00:00")),
        (1, 1, "conversation_resolved", 2, 90_000.0, fx.ts("2024-01-08 12:00:00")),  # repeated verbatim
        (2, 1, "conversation_resolved", 2, 86_400.0, fx.ts("2024-01-08 13:00:00")),  # exactly on target
        (3, 3, "conversation_resolved", 3, 99_000.0, fx.ts("2024-01-08 14:00:00")),  # excluded conversation
        (4, 5, "conversation_resolved", 1, 99_000.0, fx.ts("2024-01-08 15:00:00")),  # system user
        (5, None, "conversation_resolved", None, 108_000.0, fx.ts("2024-01-09 01:00:00")),
        (6, 2, "reply_time", 3, 99_000.0, fx.ts("2024-01-08 16:00:00")),
    ]
    hd = fx.help_desk(spark, rows=data)
    assert rows(service_times.resolution_breach_events(hd)) == [
        (1, 1, D8, "A", 25.0, 1.0), (5, None, dt.date(2024, 1, 9), "N/A", 30.0, 6.0),
    ]
