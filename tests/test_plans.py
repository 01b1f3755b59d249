"""Physical plan checks: pushdown, pruning, no all-pairs joins, Python only where parsing needs it."""

import contextlib
import io

import pytest

from arenalytics.plans import sessions
from oracle import data_dir

PYTHON_JOBS = {
    "page_links", "detail_page_fields", "accordion_sections", "card_venues", "side_panel_contacts",
    "phone_tokens", "page_text", "text_phones", "page_phones", "catalog_from_pages",
}
ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_NODES = ("MapInPandas", "FlatMapGroupsInPandas", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_flagship_scan_is_pruned_and_filtered(spark):
    df = sessions.established_attendance_frame(spark, data_dir("sf0.01"))
    text = formatted_plan(df)
    assert "ReadSchema: struct<End:timestamp_ntz,Duration:bigint,Location:string>" in text
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")][0]
    assert "GreaterThanOrEqual(End,2018-01-01T00:00)" in pushed and "GreaterThan(Duration,0)" in pushed
    assert plan_text(df).count("Exchange") == 2
