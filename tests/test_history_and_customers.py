"""Reports over status changes and customers on small rows that are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tallydesk.operators import customers, status_history
from tallydesk.plans.saved_results import save_daily_results, saved_results_by_agent
from tallydesk.schemas import STATUS_CHANGES
from tests import fixtures as fx

CHANGES = [
    (1, 1, 0, None, fx.ts("2024-01-01 00:00:00")),
    (2, 1, 0, 2, fx.ts("2024-01-01 02:00:00")),
    (3, 1, 3, 2, fx.ts("2024-01-02 02:00:00")),
    (4, 1, 1, 2, fx.ts("2024-01-05 02:00:00")),
    (5, 1, 0, 2, fx.ts("2024-01-06 00:00:00")),  # reopened
    (6, 3, 0, 3, fx.ts("2024-01-01 00:00:00")),  # excluded conversation
    (7, 2, 0, 4, fx.ts("2024-01-04 09:00:00")),  # a namesake of agent 2
    (8, 77, 0, 2, fx.ts("2024-01-07 00:00:00")),  # unknown conversation, but the log ends here
]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_workload_holds_between_changes_and_joins_namesakes(spark):
    changes = spark.createDataFrame(CHANGES, STATUS_CHANGES)
    got = _rows(status_history.agent_workload_history(fx.help_desk(spark), changes))
    days = [(1, 1, 1), (2, 1, 0), (3, 1, 0), (4, 2, 1), (5, 1, 1), (6, 2, 2), (7, 2, 2)]
    assert got == [(dt.date(2024, 1, day), "A", n, open_) for day, n, open_ in days]


def test_resolution_time_ends_with_the_first_resolution(spark):
    changes = spark.createDataFrame(CHANGES, STATUS_CHANGES)
    assert _rows(status_history.resolution_time_breakdown(fx.help_desk(spark), changes)) == [("A", 1, 2.0, 24.0, 72.0, 98.0)]


def test_snoozes_over_the_limit(spark):
    changes = spark.createDataFrame(CHANGES, STATUS_CHANGES)
    hd = fx.help_desk(spark)
    assert _rows(status_history.overdue_snoozes(hd, changes)) == [(3, 1, "A", CHANGES[2][4], CHANGES[3][4], 72.0)]
    assert _rows(status_history.overdue_snoozes(hd, changes, max_hours=72)) == []


def test_an_empty_log_gives_empty_reports(spark):
    changes = spark.createDataFrame([], STATUS_CHANGES)
    for report in (status_history.agent_workload_history, status_history.resolution_time_breakdown, status_history.overdue_snoozes):
        assert _rows(report(fx.help_desk(spark), changes)) == []


def test_customer_overview_joins_the_records_of_a_person(spark):
    born = fx.ts("2023-01-01 00:00:00")
    rows = fx.ROWS | {"contacts": [(1, "C", "c@t", None, born), (8, "C", " C@T", None, born), (9, "D", None, None, born)]}
    hd = fx.help_desk(spark, rows=rows)
    first, last = fx.ts("2024-01-07 10:00:00"), fx.ts("2024-01-08 12:00:00")
    assert _rows(customers.customer_overview(hd)) == [(1, 2, 4, 2, first, last, 1, 2, 4.5)]


def test_saved_results_answer_by_range_and_agent(spark, scratch):
    save_daily_results(fx.help_desk(spark), scratch)
    everything = {r["agent"]: r for r in saved_results_by_agent(spark, scratch).collect()}
    assert everything["A"][1:3] == (2, 1)
    assert everything["A"]["csat"] == 4.5
    first_day = saved_results_by_agent(spark, scratch, end=dt.date(2024, 1, 7), agents=["A"]).collect()
    assert [(r["agent"], r["total"], r["csat"]) for r in first_day] == [("A", 2, None)]
    assert saved_results_by_agent(spark, scratch, start=dt.date(2025, 1, 1)).count() == 0
