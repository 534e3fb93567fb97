"""Rolling on-time share per route, on a handful of built flights."""

from __future__ import annotations

import pytest

from aloft.operators.reports import route_reliability_rolling

SCHEMA = "year int, month int, day_of_month int, origin string, dest string, arr_delay double, cancelled int, diverted int"


def test_rolling_share_per_route(spark):
    # made-up flights on ORD->DEN (also written " ord ", "den") over six weeks, one cancelled,
    # one with no arrival delay, one diverted, one with no month; and one BOS->JFK flight
    rows = [
        (2024, 1, 1, "ORD", "DEN", 5.0, 0, 0),
        (2024, 1, 1, " ord ", "den", 30.0, 0, 0),
        (2024, 1, 1, "ORD", "DEN", None, 1, 0),
        (2024, 1, 10, "ORD", "DEN", None, 0, 0),
        (2024, 1, 10, "ORD", "DEN", 0.0, 0, 1),
        (2024, 1, 28, "ORD", "DEN", 14.0, 0, 0),
        (2024, 1, 29, "ORD", "DEN", 15.0, 0, 0),
        (2024, 2, 12, "ORD", "DEN", -3.0, 0, 0),
        (2024, None, 12, "ORD", "DEN", 0.0, 0, 0),
        (2024, 1, 29, "BOS", "JFK", 0.0, 0, 0),
    ]
    got = {(r["origin"], r["dest"], str(r["flight_date"])): r
           for r in route_reliability_rolling(spark.createDataFrame(rows, SCHEMA)).collect()}
    # day, arrivals, on_time, arrivals_window, on_time_window, share
    want = {
        ("ORD", "DEN", "2024-01-01"): (2, 1, 2, 1, 0.5),
        ("ORD", "DEN", "2024-01-10"): (0, 0, 2, 1, 0.5),
        ("ORD", "DEN", "2024-01-28"): (1, 1, 3, 2, 2 / 3),
        # 2024-01-01 is 28 days back, just outside the window
        ("ORD", "DEN", "2024-01-29"): (1, 0, 2, 1, 0.5),
        ("ORD", "DEN", "2024-02-12"): (1, 1, 3, 2, 2 / 3),
        ("BOS", "JFK", "2024-01-29"): (1, 1, 1, 1, 1.0),
    }
    assert set(got) == set(want)
    for key, (arr, on, arr_w, on_w, share) in want.items():
        r = got[key]
        assert (r["arrivals"], r["on_time"], r["arrivals_window"], r["on_time_window"]) == (arr, on, arr_w, on_w)
        assert r["on_time_share_window"] == pytest.approx(share)


def test_window_without_arrivals_has_no_share(spark):
    rows = [(2024, 3, 1, "SEA", "PDX", None, 1, 0)]
    (r,) = route_reliability_rolling(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (r["arrivals_window"], r["on_time_share_window"]) == (0, None)
