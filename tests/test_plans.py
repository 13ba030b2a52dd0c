"""Plan checks: batch plans stay on built-in operators, and filters and
column pruning reach the scan."""

import os

import pytest


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_root):
    from ledgerflow.plans import activity
    plan = _plan(activity.customer_txn_totals(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<seq:bigint,value:struct<customer_id:string>>" in plan
    assert "PushedFilters: [IsNotNull(value.customer_id)]" in plan


def _unpartitioned_window_orders(plan: str) -> list[str]:
    """Order keys of windows without partition keys (their window spec
    starts directly with a sort order)."""
    import re

    return [m.group(1) for m in re.finditer(r"windowspecdefinition\(([^,()]*?) (?:ASC|DESC)", plan)]


def test_global_scans_have_a_summary_window(spark, data_root):
    from ledgerflow.plans import activity
    plan = _plan(activity.tag_late_events(spark, os.path.join(data_root, "sf0.001")))
    assert _unpartitioned_window_orders(plan) and all(o.startswith("_chunk")
                                                      for o in _unpartitioned_window_orders(plan))
