"""Range-partitioned successors and sessions agree with brute force on small built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from aloft.operators.ordered import with_segment_start, with_session_start, with_successor


def brute_successor(rows, group_idx, order_idx, carry_idx):
    """For each row, the carry values of the smallest larger order key in its group (nulls equal)."""
    out = {}
    for r in rows:
        later = [s for s in rows
                 if all(s[g] == r[g] for g in group_idx)
                 and tuple(_key(s[o]) for o in order_idx) > tuple(_key(r[o]) for o in order_idx)]
        nxt = min(later, key=lambda s: tuple(_key(s[o]) for o in order_idx)) if later else None
        out[r[-1]] = tuple(None if nxt is None else nxt[c] for c in carry_idx)
    return out


def _key(v):
    # ascending, nulls first, as Spark sorts
    return (0, 0) if v is None else (1, v)


def _rows(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # one hot group holds about half of all rows; a few rows have a null group key
        g = "HOT" if rnd.random() < 0.5 else rnd.choice(["A", "B", "C", None])
        day = rnd.choice([1, 2]) if g != "HOT" else 1
        t = rnd.choice([None, *range(0, 2400, 37)])
        val = rnd.choice([None, rnd.randint(-50, 300)])
        rows.append((g, day, t, val, i))
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 8, 200])
def test_successor_matches_brute_force(spark, partitions):
    rows = _rows(7, 400)
    df = spark.createDataFrame(rows, "g string, day int, t int, val int, id bigint")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    try:
        got = with_successor(df, ["g", "day"], ["t", "id"], ["id", "val", "t"], partitions=partitions).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = brute_successor(rows, [0, 1], [2, 4], [4, 3, 2])
    assert len(got) == len(rows)
    assert {r["id"]: (r["next_id"], r["next_val"], r["next_t"]) for r in got} == want
    assert sorted(got[0].asDict()) == sorted(["g", "day", "t", "val", "id", "next_id", "next_val", "next_t"])


def test_successor_of_single_row_and_empty_input(spark):
    one = spark.createDataFrame([("x", 1, 5)], "g string, t int, id bigint")
    got = with_successor(one, ["g"], ["t"], ["id"], partitions=4).collect()
    assert [(r["id"], r["next_id"]) for r in got] == [(5, None)]
    empty = spark.createDataFrame([], "g string, t int, id bigint")
    assert with_successor(empty, ["g"], ["t"], ["id"], partitions=4).count() == 0


def brute_sessions(rows, gap_us):
    """Session start per row id: walk each group's rows in time order, cutting at gaps over ``gap_us``."""
    out = {}
    by_group = {}
    for g, t, rid in rows:
        by_group.setdefault(g, []).append((t, rid))
    for items in by_group.values():
        items.sort()
        start = prev = None
        for t, rid in items:
            if prev is None or t - prev > gap_us:
                start = t
            out[rid] = start
            prev = t
    return out


@pytest.mark.parametrize("partitions", [1, 4, 8, 300])
def test_session_start_matches_brute_force(spark, partitions):
    rnd = random.Random(11)
    gap = 90 * 60
    base = dt.datetime(2024, 1, 1)
    rows = []
    t = {}
    for i in range(500):
        # one hot aircraft holds most rows; a few gaps land exactly on the limit
        g = "N1HOT" if rnd.random() < 0.6 else rnd.choice(["N2A", "N33", None])
        step = rnd.choice([0, 60, 600, gap, gap + 1, 3 * gap, gap - 1])
        t[g] = t.get(g, 0) + step * 1_000_000 + rnd.choice([0, 0, 1])
        rows.append((g, t[g], i))
    df = spark.createDataFrame(
        [(g, base + dt.timedelta(microseconds=us), rid) for g, us, rid in rows],
        "tail string, at timestamp, id bigint")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    try:
        got = with_session_start(df, ["tail"], "at", gap, partitions=partitions).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = brute_sessions(rows, gap * 1_000_000)
    assert len(got) == len(rows)
    assert {r["id"]: r["session_start"] for r in got} == {
        rid: base + dt.timedelta(microseconds=us) for rid, us in want.items()}


@pytest.mark.parametrize("partitions", [1, 5, 8, 250])
def test_segment_start_matches_running_count(spark, partitions):
    rnd = random.Random(5)
    rows = []
    for i in range(400):
        # a hot group with long runs of rows that do not start a segment, and null keys
        g = "HOT" if rnd.random() < 0.7 else rnd.choice(["A", None])
        rows.append((g, rnd.randint(0, 50), i, rnd.random() < (0.05 if g == "HOT" else 0.5)))
    df = spark.createDataFrame(rows, "g string, t int, id bigint, starts boolean")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    try:
        got = with_segment_start(df, ["g"], ["t", "id"], "starts", "id", partitions=partitions).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {}
    for g in {r[0] for r in rows}:
        label = None
        for r in sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2])):
            if label is None or r[3]:
                label = r[2]
            want[r[2]] = label
    assert {r["id"]: r["segment"] for r in got} == want
