"""Physical plans: no Python evaluation, partial top-1 before the message shuffle, pushed filters."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tallydesk import jobs
from tallydesk.sources.tables import read_help_desk
from tallydesk.operators import scope, service_times
from tallydesk.plans import snapshot
from tallydesk.plans.management_report import report_sections

BATCH_JOBS = [
    name
    for name in dir(jobs)
    if not name.startswith("_")
    and callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
    and name
    not in {
        "support_snapshot_export", "export_results_json", "land_help_desk_tables", "dedupe_reporting_events",
        "csat_risk_model", "contact_identity_merge", "save_daily_results", "label_canonical_map",
        "returns_after_resolution", "feedback_words", "masked_export",
    }
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, sf_dir, name):
    text = plan_text(getattr(jobs, name)(spark, sf_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in text, name
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name


def test_label_spellings_reach_python_once_each(spark, sf_dir):
    """Unicode composition has no built-in function; it runs on the distinct labels, after their uses were added up."""
    nodes = _nodes(plan_text(jobs.label_canonical_map(spark, sf_dir)))
    python = [n for n, s in nodes.items() if "ArrowEvalPython" in s.splitlines()[0]]
    assert len(python) == 1 and "HashAggregate" in nodes[python[0] - 1].splitlines()[0]


def test_a_run_scans_the_messages_once(spark, sf_dir):
    hd = read_help_desk(spark, sf_dir)
    for name, df in snapshot.build_snapshot(hd).items():
        assert ("messages.parquet" in plan_text(df)) == (name in ("daily_service_times", "message_type_totals", "run_manifest")), name
    saved = snapshot.with_saved_digest(hd)
    reports = snapshot.build_snapshot(saved) | {name: df for name, (df, _) in report_sections(hd).items()}
    for name, df in reports.items():
        assert "messages.parquet" not in plan_text(df), name


def test_first_message_picks_run_a_partial_top1(spark, sf_dir):
    hd = read_help_desk(spark, sf_dir)
    for df in (scope.first_response_detail(hd), service_times.bot_first_audit(hd)):
        text = plan_text(df)
        assert text.count("WindowGroupLimit") >= 2, text


def test_outgoing_filter_reaches_the_scan(spark, sf_dir):
    text = plan_text(scope.first_response_detail(read_help_desk(spark, sf_dir)))
    assert "EqualTo(message_type,1)" in text
    assert "ReadSchema: struct<id:bigint,conversation_id:bigint,created_at:timestamp_ntz,message_type:int,sender_id:bigint>" in text


def test_turn_waits_shuffle_the_messages_once_by_conversation_and_day(spark, sf_dir):
    waits = jobs.customer_turn_waits(spark, sf_dir)
    waits.collect()
    assert re.search(r"ReusedExchange \[Reuses operator id: \d+\]\nOutput \[\d+\]: \[conversation_id#\d+L, _day#", plan_text(waits))


def _nodes(text: str) -> dict[int, str]:
    """Numbered operator sections of a formatted plan; children are numbered before their parents."""
    out = {}
    for section in re.split(r"\n(?=\(\d+\) )", text):
        m = re.match(r"\((\d+)\) ", section)
        if m:
            out[int(m.group(1))] = section
    return out


@pytest.mark.parametrize("name", ["bot_containment", "bot_handoff_rate", "conversation_message_stats"])
def test_per_conversation_counts_combine_before_the_shuffle(spark, sf_dir, name):
    nodes = _nodes(plan_text(getattr(jobs, name)(spark, sf_dir)))
    shuffles = [n for n, s in nodes.items() if s.startswith("(%d) Exchange" % n) and "hashpartitioning(conversation_id" in s]
    assert shuffles, name
    for n in shuffles:
        # The aggregate right below a shuffle is its map-side half.
        feeding = nodes[n - 1]
        assert "HashAggregate" in feeding.splitlines()[0], (name, feeding)
