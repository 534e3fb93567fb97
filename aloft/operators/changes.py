"""Applying the flight change feed to a flights table.

A change carries ``update_id``, ``flight_id``, ``received_at``, a kind
(``upsert`` with the full new record, or ``delete``) and the 29 on-time
fields. Per flight the change with the greatest ``received_at``, then the
greatest ``update_id``, wins. The table keeps, per flight, the version of the
change last applied (and a tombstone for a deleted flight), so applying a
change that is not newer than the applied one changes nothing: re-runs,
repeated deliveries and out-of-order arrival all give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aloft.functions.codes import change_kind
from aloft.schema import ONTIME_COLUMNS

VERSION_COLUMNS = ["_received_at", "_update_id", "_deleted"]


def normalize_changes(updates: DataFrame) -> DataFrame:
    """Changes with ``kind`` trimmed and lower-cased, keeping ids, time and the 29 fields."""
    return updates.select("update_id", "flight_id", "received_at", change_kind("change_kind").alias("kind"),
                          *ONTIME_COLUMNS)


def latest_change_per_flight(changes: DataFrame) -> DataFrame:
    """The winning change of each flight in ``changes`` (greatest received_at, then update_id).

    ``max`` over a struct is an algebraic aggregate, so even a flight changed
    very often is reduced inside each task before the shuffle. Identical
    repeated deliveries give the same maximum and need no separate dedup.
    """
    packed = F.struct("received_at", "update_id", "kind", *ONTIME_COLUMNS)
    return changes.groupBy("flight_id").agg(F.max(packed).alias("c")).select("flight_id", "c.*")


def initial_state(flights: DataFrame) -> DataFrame:
    """A flights table with empty version columns: nothing applied yet."""
    return flights.select("flight_id", *ONTIME_COLUMNS,
                          F.lit(None).cast("timestamp").alias("_received_at"),
                          F.lit(None).cast("bigint").alias("_update_id"),
                          F.lit(False).alias("_deleted"))


def apply_changes(state: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply per-flight winning changes to a versioned flights table.

    A change replaces the row only when it is newer than the version already
    applied; a delete leaves a tombstone so that an older upsert arriving
    later cannot bring the flight back.

    The table is only ever the left side of a join with the changes, so a small
    feed is broadcast to it and the table is not shuffled. Flights it lacks are
    added from the changes; finding them reads the table's ids alone.
    """
    s = state.alias("s")
    c = latest.alias("c")
    applied = F.struct(F.col("s._received_at"), F.col("s._update_id"))
    incoming = F.struct(F.col("c.received_at"), F.col("c.update_id"))
    newer = F.col("c.update_id").isNotNull() & (F.col("s._update_id").isNull() | (incoming > applied))
    is_delete = F.col("kind") == "delete"
    kept = s.join(c, F.col("s.flight_id") == F.col("c.flight_id"), "left").select(
        F.col("s.flight_id"),
        *(F.when(newer, F.when(~is_delete, F.col(f"c.{n}"))).otherwise(F.col(f"s.{n}")).alias(n) for n in ONTIME_COLUMNS),
        F.when(newer, F.col("c.received_at")).otherwise(F.col("s._received_at")).alias("_received_at"),
        F.when(newer, F.col("c.update_id")).otherwise(F.col("s._update_id")).alias("_update_id"),
        F.when(newer, is_delete).otherwise(F.coalesce(F.col("s._deleted"), F.lit(False))).alias("_deleted"),
    )
    known = state.select("flight_id").join(latest.select("flight_id"), "flight_id", "left_semi")
    added = latest.join(known, "flight_id", "left_anti").where("update_id is not null").select(
        "flight_id",
        *(F.when(~is_delete, F.col(n)).alias(n) for n in ONTIME_COLUMNS),
        F.col("received_at").alias("_received_at"),
        F.col("update_id").alias("_update_id"),
        is_delete.alias("_deleted"),
    )
    return kept.unionByName(added)


def current_flights(state: DataFrame) -> DataFrame:
    """The live rows of a versioned flights table, in the flight_records layout."""
    return state.where(~F.col("_deleted")).select("flight_id", *ONTIME_COLUMNS)


def merge_flight_updates(flights: DataFrame, updates: DataFrame) -> DataFrame:
    """Flight records after the change feed: latest upsert per flight, deleted flights removed."""
    latest = latest_change_per_flight(normalize_changes(updates))
    return current_flights(apply_changes(initial_state(flights), latest))
