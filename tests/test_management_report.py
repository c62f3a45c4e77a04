"""The management report repeats its sections' figures; labels made up for the test map to one spelling per subject."""

from __future__ import annotations

import datetime as dt

from tallydesk import jobs
from tallydesk.operators import labels


def test_report_holds_each_sections_figures_and_a_rerun_replaces_it(spark, odd_dir):
    jobs.management_report(spark, odd_dir)
    rows = jobs.management_report(spark, odd_dir).collect()
    assert len(rows) == len({(r.section, r.item, r.measure) for r in rows})
    found = {(r.section, r.item, r.measure): r.text if r.value is None else r.value for r in rows}
    assert len({r.section for r in rows}) == 20
    for r in jobs.kpi_scorecard(spark, odd_dir).collect():
        assert found["kpi_scorecard", r.kpi, "value"] == r.value
        assert found["kpi_scorecard", r.kpi, "met"] == (None if r.met is None else float(r.met))
    for r in jobs.agent_sla_rating(spark, odd_dir).collect():
        assert found["agent_sla_rating", r.agent, "verdict"] == r.verdict
    for r in jobs.demand_bands(spark, odd_dir).collect():
        assert found["demand_bands", f"{r.band}|{r.from_hour}", "n"] == r.n
    for r in jobs.monthly_volume(spark, odd_dir).collect():
        assert found["monthly_volume", r.month.isoformat(), "n"] == r.n
    assert found["unassigned_rate", None, "total"] == jobs.unassigned_rate(spark, odd_dir).first().total


def test_spellings_of_a_subject_share_one_label(spark):
    day = dt.date(2024, 1, 1)
    uses = {"Licença": 2, "licença": 1, " LICENÇA\t": 2, "licenca": 5, "a b": 1, "a  b": 1, " ": 4, "": 3}
    daily = spark.createDataFrame([(day, label, n) for label, n in uses.items()], "day date, label string, n bigint")
    got = {r.label: (r.canonical, r.uses, r.subject_uses) for r in labels.label_canonical_map(daily).collect()}
    assert got == {
        "Licença": ("Licença", 2, 5), "licença": ("Licença", 1, 5), " LICENÇA\t": ("Licença", 2, 5),
        "licenca": ("licenca", 5, 5), "a b": ("a b", 1, 1), "a  b": ("a  b", 1, 1),
    }
