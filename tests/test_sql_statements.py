"""Each report against its SQL statement, run by DuckDB over the same exported tables."""

from __future__ import annotations

import pytest

from tallydesk import jobs
from tallydesk.operators import (
    agents, case_history, customers, directory, kpis, labels, satisfaction, service_times, staffing, status_history, trends, volume,
)
from tallydesk.sources import tables
from tests.compare import assert_same
from tests.conftest import duck_connect

ORDERED = {
    "csat_responses", "negative_feedback", "agent_directory", "team_volume", "csat_distribution",
    "agent_scorecard", "sla_breaches",
}


def _pairs():
    out = []
    for mod in (volume, satisfaction, labels, service_times, directory, agents, trends, kpis, tables, status_history, customers, case_history, staffing):
        for const in sorted(dir(mod)):
            name = const[: -len("_SQL")].lower()
            if const.endswith("_SQL") and hasattr(jobs, name):
                out.append((name, getattr(mod, const)))
    return out


PAIRS = _pairs()


@pytest.fixture(scope="module")
def duck_sf(sf_dir):
    return duck_connect(sf_dir)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_connect(odd_dir)


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_its_sql(spark, sf_dir, duck_sf, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_dir), duck_sf, sql, ordered=name in ORDERED)


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_its_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    assert_same(getattr(jobs, name)(spark, odd_dir), duck_odd, sql, ordered=name in ORDERED)
