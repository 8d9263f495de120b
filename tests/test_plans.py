"""Plan checks: no Python outside delivery, pruned scans, partial aggregation, no cartesian joins."""

import pytest

from ledgerflow.operators import export as X
from ledgerflow.plans import checks, warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf001):
    plan = warehouse.daily_user_activity(spark, sf001)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "source_file_path" not in text and "source_bucket" not in text


def test_aggregates_are_partial_before_the_shuffle(spark, sf001):
    text = _plan(warehouse.merchant_performance(spark, sf001))
    assert "partial_count" in text or "partial_sum" in text


def test_delivered_events_are_never_broadcast(spark):
    events = spark.createDataFrame([("a",), ("b",), ("c",)], "insert_id string")
    ledger = spark.createDataFrame([("a", "success"), ("b", "failed")], "insert_id string, sync_status string")
    waiting = X.undelivered(events, ledger)
    assert sorted(r[0] for r in waiting.collect()) == ["b", "c"]
    assert "Broadcast" not in _plan(waiting)
