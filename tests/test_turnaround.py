"""Delay recovered between consecutive legs, on a handful of built flights."""

from __future__ import annotations

import pytest

from aloft.operators.reports import turnaround_delay_recovery

SCHEMA = ("flight_id bigint, year int, month int, day_of_month int, tail_num string, crs_dep_time int, "
          "dep_time int, arr_time int, origin string, dest string, arr_delay double, dep_delay int, "
          "cancelled int, diverted int")


def test_recovery_per_station(spark):
    # made-up rotations: N100AA (also written " n100aa ") flies five legs, one cancelled and one
    # pair turning at a different airport; N300CC turns once at DEN; N200BB and UNKNOW never pair
    rows = [
        (1, 2024, 1, 5, "N100AA", 600, 610, 800, "ORD", "DEN", 20.0, 10, 0, 0),
        (2, 2024, 1, 5, "N100AA", 900, 905, 1100, "DEN", "LAX", 0.0, 5, 0, 0),
        (3, 2024, 1, 5, "N100AA", 1200, 1230, 1400, "LAX", "SFO", None, 30, 0, 0),
        (4, 2024, 1, 5, "N100AA", 1500, 1500, 1600, "SEA", "PDX", 1.0, 0, 0, 0),
        (5, 2024, 1, 5, "N100AA", 1700, None, None, "PDX", "SEA", None, None, 1, 0),
        (6, 2024, 1, 5, " n100aa ", 1800, 1820, 1900, "PDX", "SEA", 3.0, 20, 0, 0),
        (7, 2024, 1, 5, "UNKNOW", 1000, 1000, 1200, "DEN", "LAX", 0.0, 0, 0, 0),
        (8, 2024, 1, 5, "N300CC", 700, 700, 900, "ORD", "DEN", -5.0, 0, 0, 0),
        (9, 2024, 1, 5, "N300CC", 1000, 1010, 1200, "DEN", "ORD", 0.0, 10, 0, 0),
        (10, 2024, 1, 5, "N200BB", 800, 800, 1000, "ORD", "DEN", 4.0, 0, 0, 0),
    ]
    got = {r["station"]: r for r in turnaround_delay_recovery(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {"DEN", "LAX", "PDX"}
    want = {"DEN": (2, 1, 0.0, 67.5), "LAX": (1, 0, -30.0, 90.0), "PDX": (1, 0, -19.0, 140.0)}
    for station, (pairs, recovered, avg_rec, avg_ground) in want.items():
        r = got[station]
        assert (r["pairs"], r["recovered_pairs"]) == (pairs, recovered)
        assert r["avg_recovered_minutes"] == pytest.approx(avg_rec)
        assert r["avg_ground_minutes"] == pytest.approx(avg_ground)
