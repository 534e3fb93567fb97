"""Change-feed merge and streaming jobs: order, duplicates and restarts do not change the result."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from aloft.operators import changes
from aloft.schema import ONTIME_COLUMNS, departures_schema, flight_records_schema, flight_updates_schema
from aloft.streaming import updates as U

T0 = dt.datetime(2022, 3, 1, 8, 0, 0)


def _record(fid, arr_delay=1.0, cancelled=0, carrier="AA", day=1, crs=800):
    vals = {c: None for c in ONTIME_COLUMNS}
    vals.update(year=2022, month=3, day_of_month=day, day_of_week=2, crs_dep_time=crs, unique_carrier=carrier,
                flight_num=int(fid % 1000), origin="AAA", dest="BBB", arr_delay=arr_delay, cancelled=cancelled)
    return (fid, *[vals[c] for c in ONTIME_COLUMNS])


def _change(uid, fid, minutes, kind, arr_delay=None, day=1):
    rec = _record(fid, arr_delay=arr_delay, day=day)[1:] if kind.strip().lower() == "upsert" else [None] * 29
    return (uid, fid, T0 + dt.timedelta(minutes=minutes), kind, *rec)


def _flights(spark):
    return spark.createDataFrame([_record(1, 5.0), _record(2, 6.0), _record(3, 7.0)], flight_records_schema())


# Made-up change feed: flight 1 revised twice (the later one arrives first),
# flight 2 deleted, then an older upsert of it arrives; flight 4 inserted;
# update 11 delivered twice; kinds with odd case and spaces.
CHANGES = [
    _change(12, 1, 30, "upsert", 50.0),
    _change(11, 1, 10, "UPSERT ", 40.0),
    _change(13, 2, 20, "delete"),
    _change(10, 2, 5, "upsert", 99.0),
    _change(14, 4, 15, "Upsert", 3.0),
    _change(11, 1, 10, "UPSERT ", 40.0),
]
EXPECTED = {1: 50.0, 3: 7.0, 4: 3.0}


def test_batch_merge_applies_latest_change_and_deletes(spark):
    updates = spark.createDataFrame(CHANGES, flight_updates_schema())
    out = changes.merge_flight_updates(_flights(spark), updates)
    assert {r["flight_id"]: r["arr_delay"] for r in out.collect()} == EXPECTED
    assert out.columns == ["flight_id"] + ONTIME_COLUMNS


def test_batch_merge_is_idempotent(spark):
    updates = spark.createDataFrame(CHANGES, flight_updates_schema())
    latest = changes.latest_change_per_flight(changes.normalize_changes(updates))
    once = changes.apply_changes(changes.initial_state(_flights(spark)), latest)
    twice = changes.apply_changes(once, latest)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def _land(spark, rows, schema, folder, picks):
    """Land the picked rows as one Parquet file in ``folder``."""
    spark.createDataFrame([rows[j] for j in picks], schema).coalesce(1).write.mode("append").parquet(folder)


def test_stream_merge_equals_batch_merge_in_any_order_with_restarts(spark, scratch):
    for seed in (1, 2):
        idx = list(range(len(CHANGES)))
        random.Random(seed).shuffle(idx)
        base = os.path.join(scratch, f"run{seed}")
        land = os.path.join(base, "land")
        groups = [idx[:2], idx[2:4], idx[4:]]
        for i, g in enumerate(groups):
            _land(spark, CHANGES, flight_updates_schema(), land, g)
            U.merge_updates_stream(spark, land, f"{base}/table", f"{base}/ckpt", initial_flights=_flights(spark),
                                   max_files=1)
        U.merge_updates_stream(spark, land, f"{base}/table", f"{base}/ckpt", initial_flights=_flights(spark))
        got = {r["flight_id"]: (r["arr_delay"], r["last_update_id"]) for r in U.merged_flights(spark, f"{base}/table").collect()}
        assert got == {1: (50.0, 12), 3: (7.0, None), 4: (3.0, 14)}


def test_dedup_stream_emits_each_change_once_across_restarts(spark, scratch):
    land = os.path.join(scratch, "land")
    for i, part in enumerate([CHANGES[:3], CHANGES[3:]]):
        spark.createDataFrame(part, flight_updates_schema()).write.mode("append").parquet(land)
        U.dedup_updates(spark, land, f"{scratch}/out", f"{scratch}/ckpt")
    rows = spark.read.parquet(f"{scratch}/out").collect()
    assert sorted(r["update_id"] for r in rows) == [10, 11, 12, 13, 14]
    assert {r["kind"] for r in rows} == {"upsert", "delete"}


def test_latest_state_stream_keeps_the_newest_change(spark, scratch):
    land = os.path.join(scratch, "land")
    for i, part in enumerate([CHANGES[:1], CHANGES[1:4], CHANGES[4:]]):
        spark.createDataFrame(part, flight_updates_schema()).write.mode("append").parquet(land)
        U.latest_flight_state(spark, land, f"{scratch}/table", f"{scratch}/ckpt", compact_every=2)
    rows = {r["flight_id"]: r for r in U.flight_state_table(spark, f"{scratch}/table").read().collect()}
    assert (rows[1]["update_id"], rows[1]["arr_delay"], rows[1]["changes"]) == (12, 50.0, 2)
    assert (rows[2]["kind"], rows[2]["update_id"], rows[2]["arr_delay"], rows[2]["changes"]) == ("delete", 13, None, 2)
    assert rows[4]["kind"] == "upsert" and rows[4]["changes"] == 1


def _request(rid, minutes_after, tail, origin="aaa ", dep=800, flight=1, day=1):
    vals = dict(year=2023, month=1, day_of_month=day, day_of_week=7, dep_time=dep, crs_dep_time=dep, crs_arr_time=1000,
                unique_carrier="AA", flight_num=flight, tail_num=tail, crs_elapsed_time=120, dep_delay=0,
                origin=origin, dest="BBB", distance=500, taxi_out=10)
    requested = dt.datetime(2023, 1, day, dep // 100, dep % 100) + dt.timedelta(minutes=minutes_after)
    return (rid, requested, *[vals[c] for c in departures_schema().fieldNames()[2:]])


def test_stream_merge_compacting_every_batch_equals_batch_merge(spark, scratch):
    land = os.path.join(scratch, "land")
    for g in ([0, 1], [2, 3], [4, 5]):
        _land(spark, CHANGES, flight_updates_schema(), land, g)
        U.merge_updates_stream(spark, land, f"{scratch}/table", f"{scratch}/ckpt", initial_flights=_flights(spark),
                               max_files=1, compact_every=1)
    table = U.flights_table(spark, f"{scratch}/table")
    assert table.pending_batches() == 0
    got = {r["flight_id"]: r["arr_delay"] for r in U.merged_flight_records(spark, f"{scratch}/table").collect()}
    assert got == EXPECTED
