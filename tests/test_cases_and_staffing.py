"""Reports on single cases and staffing against plain Python over the exported tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tallydesk import jobs
from tallydesk.operators import staffing
from tallydesk.plans.masked_export import PERSONAL, TABLES, masked_export, masked_source
from tests import fixtures as fx
from tests.compare import _key, spark_rows
from tests.conftest import duck_connect


def _in_scope(labels: str | None) -> bool:
    return "finalizar-silencioso" not in (labels or "").split(",")


@pytest.mark.parametrize("days", [7, 30])
def test_returns_against_every_pair_of_a_customer(spark, sf_dir, days):
    con = duck_connect(sf_dir)
    person = {r.contact_id: r.person_id for r in jobs.contact_identity_merge(spark, sf_dir).collect()}
    conversations, ends = {}, defaultdict(set)
    for id_, contact, created, labels in con.execute("SELECT id, contact_id, created_at, cached_label_list FROM support_conversations").fetchall():
        if _in_scope(labels) and contact in person:
            conversations[id_] = (person[contact], created, {x.strip(" ") for x in (labels or "").split(",")} - {""})
    for event, id_, at in con.execute("SELECT id, conversation_id, created_at FROM reporting_events WHERE name = 'conversation_resolved'").fetchall():
        if id_ in conversations:
            ends[conversations[id_][0]].add((at, event, id_))
    want = []
    for id_, (who, created, labels) in conversations.items():
        near = [e for e in ends[who] if e[2] != id_ and e[0] <= created <= e[0] + dt.timedelta(days=days)]
        if near:
            at, _, previous = max(near)
            want.append((id_, who, previous, at.isoformat(), round((created - at).total_seconds() / 3600, 6), bool(labels & conversations[previous][2])))
    assert len(want) > 20
    assert sorted(spark_rows(jobs.returns_after_resolution(spark, sf_dir, days))) == sorted(want)


@pytest.mark.parametrize("active_days", [7, 400])
def test_assignment_keeps_loads_even(spark, sf_dir, active_days):
    con = duck_connect(sf_dir)
    agents = {r[0] for r in con.execute(
        f"""SELECT DISTINCT u.id FROM users u JOIN messages m ON m.sender_id = u.id AND m.sender_type = 'User' AND m.message_type = 1
            WHERE u.id <> 1 AND m.created_at >= (SELECT max(created_at) FROM messages) - INTERVAL {active_days} DAY""").fetchall()}
    open_ = [r[:2] for r in con.execute("SELECT id, assignee_id, cached_label_list FROM support_conversations WHERE status <> 1").fetchall() if _in_scope(r[2])]
    before = Counter(agent for _, agent in open_)
    plan = jobs.assignment_plan(spark, sf_dir, active_days).collect()
    assert sorted(r.conversation_id for r in plan) == sorted(id_ for id_, agent in open_ if agent is None)
    given = Counter(r.agent_id for r in plan)
    assert set(given) <= agents and len(given) > 1
    after = {agent: before[agent] + given[agent] for agent in agents}
    assert max(after[agent] for agent in given) - min(after.values()) <= 1
    assert all((r.load_before, r.load_after) == (before[r.agent_id], after[r.agent_id]) for r in plan)


def test_assignment_without_agents_or_work(spark):
    hd = fx.help_desk(spark)
    assert [(r.conversation_id, r.load_after - r.load_before) for r in staffing.assignment_plan(hd).collect()] == [(4, 1)]
    assert staffing.assignment_plan(fx.help_desk(spark, rows=fx.ROWS | {"messages": []})).count() == 0
    assert staffing.assignment_plan(fx.help_desk(spark, rows=fx.ROWS | {"support_conversations": []})).count() == 0


def test_masked_copy_serves_reports_without_personal_data(spark, odd_dir, scratch):
    def copy(secret: str | None) -> tuple[str, dict]:
        counts = {r.table_name: (r["rows"], r.replaced) for r in masked_export(spark, odd_dir, scratch, secret).collect()}
        return masked_source(spark, scratch), counts

    con = duck_connect(odd_dir)
    (first, counts), (again, _), (other, _) = copy("one"), copy("one"), copy(None)
    assert len({first, again, other}) == 3 and set(counts) == set(TABLES)

    def rows(folder: str, name: str) -> list[tuple]:
        return sorted(spark_rows(spark.read.parquet(f"{folder}/{name}.parquet")), key=_key)

    for name in TABLES:
        source = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        assert rows(first, name) == rows(again, name) and (rows(first, name) != rows(other, name)) == (name in PERSONAL)
        assert counts[name][0] == source.count() and (counts[name][1] > 0) == (name in PERSONAL)
        kept = [c for c in source.columns if c not in PERSONAL.get(name, ())]
        masked = spark.read.parquet(f"{first}/{name}.parquet")
        assert sorted(spark_rows(masked.select(kept)), key=_key) == sorted(spark_rows(source.select(kept)), key=_key)
        for column in PERSONAL.get(name, ()):
            value = "lower(trim(email))" if column == "email" else column
            distinct = con.execute(f"SELECT count(DISTINCT {value}) FROM {name}").fetchall()[0][0]
            assert masked.select(column).dropna().distinct().count() == distinct
            clear = {r[0] for r in source.select(column).distinct().collect() if r[0] and r[0].strip()}
            assert not clear & {r[0] for r in masked.select(column).distinct().collect()}
    assert sorted(spark_rows(jobs.contact_identity_merge(spark, first))) == sorted(spark_rows(jobs.contact_identity_merge(spark, odd_dir)))
