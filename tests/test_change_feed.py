"""Applying a small change feed leaves the flights table where it is."""

from __future__ import annotations

from aloft.operators import changes


def test_a_small_feed_does_not_shuffle_the_table(spark, sf_small):
    flights, updates = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("flight_records", "flight_updates"))
    latest = changes.latest_change_per_flight(changes.normalize_changes(updates)).checkpoint()
    plan = changes.apply_changes(changes.initial_state(flights), latest)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan
