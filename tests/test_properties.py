"""Invariants between the reports on random tables, and independence from partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallydesk.operators import agents, directory, satisfaction, scope, service_times, volume
from tallydesk.sources.tables import HelpDesk
from tests import fixtures as fx

T0 = dt.datetime(2024, 1, 1)
LABELS = st.sampled_from([None, "", "x", "a, x", "x,a", "a", "a,,b", " b ", "B"])
USERS = [(i, name, None, T0) for i, name in [(1, "System"), (2, "A"), (3, "B"), (4, "A"), (5, None)]]


@st.composite
def desks(draw):
    n_conv = draw(st.integers(0, 25))
    conv = []
    for cid in range(1, n_conv + 1):
        opened = T0 + dt.timedelta(minutes=draw(st.integers(0, 60 * 24 * 20)))
        conv.append((
            cid, 1, draw(st.none() | st.integers(1, 3)), draw(st.none() | st.integers(1, 6)),
            draw(st.none() | st.integers(1, 3)), draw(st.sampled_from([0, 1, 1, 2, 3, 7])),
            opened, opened, draw(LABELS),
        ))
    msgs = []
    for mid in range(1, draw(st.integers(0, 60)) + 1):
        msgs.append((
            mid, draw(st.integers(1, max(1, n_conv + 2))),
            T0 + dt.timedelta(seconds=draw(st.integers(0, 86400 * 21))),
            draw(st.sampled_from([0, 1, 1, 2, 3])), draw(st.none() | st.integers(1, 6)),
            draw(st.sampled_from([None, "User", "AgentBot", "Contact"])),
        ))
    answers = []
    for aid in range(1, draw(st.integers(0, 15)) + 1):
        answers.append((
            aid, draw(st.integers(1, max(1, n_conv + 2))), 1, draw(st.none() | st.integers(1, 6)),
            draw(st.none() | st.integers(1, 5)), None, T0 + dt.timedelta(hours=draw(st.integers(0, 500))),
        ))
    return {"support_conversations": conv, "messages": msgs, "csat_survey_responses": answers, "users": USERS,
            "teams": [(1, "T1"), (2, "T2")], "inboxes": [(1, "I", "Channel::Api")], "contacts": [], "reporting_events": []}


def _total(df, col="n"):
    return sum(r[col] for r in df.collect())


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=desks())
def test_report_invariants(spark, data):
    hd = fx.help_desk(spark, fx.CONFIG, rows=data)
    in_scope = _total(volume.status_totals(hd))
    assert _total(volume.daily_hourly_volume(hd)) == in_scope == _total(volume.team_volume(hd))
    q1 = volume.daily_agent_volume(hd)
    assert _total(q1, "total") <= in_scope
    assert _total(q1, "resolved") <= _total(volume.status_totals(hd).filter("status = 'resolved'"))
    q2, q3, q4 = satisfaction.daily_agent_csat(hd), satisfaction.csat_distribution(hd), satisfaction.csat_responses(hd)
    assert _total(q2) == _total(q3) == q4.count()
    assert _sorted(q3) == _sorted(q4.groupBy("rating").count())
    assert _total(directory.message_type_totals(hd)) == directory.total_messages(directory.message_type_totals(hd)).first()["n"]
    assert _total(service_times.daily_first_response(scope.first_response_detail(hd))) <= in_scope
    first = scope.first_response_detail(hd)
    assert _total(service_times.hourly_first_response(hd), "answered") == first.count()
    assert _total(agents.inbox_scorecard(hd, first), "conversations") == in_scope
    contained = service_times.bot_containment(hd).collect()
    assert sum(r["resolved"] for r in contained) == _total(volume.status_totals(hd).filter("status = 'resolved'"))
    assert all(r["contained"] <= r["bot_replied"] <= r["resolved"] for r in contained)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=desks(), parts=st.integers(1, 7))
def test_partitioning_changes_no_result(spark, data, parts):
    frames = fx.frames(spark, data)
    shuffled = {name: df.repartition(parts) for name, df in frames.items()}
    a = HelpDesk.from_tables(frames, fx.CONFIG)
    b = HelpDesk.from_tables(shuffled, fx.CONFIG)
    for build in (volume.daily_agent_volume, satisfaction.daily_agent_csat, scope.first_response_detail,
                  service_times.bot_first_audit, volume.status_totals, service_times.hourly_first_response,
                  service_times.bot_containment):
        assert _sorted(build(a)) == _sorted(build(b))
