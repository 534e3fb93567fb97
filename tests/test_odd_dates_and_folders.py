"""Days that do not exist, pushed filters, and tables kept as folders of part files."""

from __future__ import annotations

import datetime

from aloft.functions.clocks import flight_date
from aloft.operators.cleaning import drop_cancelled
from aloft.plans import steps
from aloft.sources.tables import read_table


def test_a_day_that_does_not_exist_has_no_date(spark):
    rows = [(2021, 2, 31), (2021, 2, 28), (2024, 2, 29), (2021, 13, 1), (2021, 0, 1), (2021, 4, 0), (None, 1, 1), (2021, 12, 31)]
    df = spark.createDataFrame(rows, "year int, month int, day_of_month int")
    day = datetime.date
    assert [r[0] for r in df.select(flight_date()).collect()] == [None, day(2021, 2, 28), day(2024, 2, 29), None, None, None, None, day(2021, 12, 31)]


def test_the_cancelled_filter_reaches_the_scan(spark, sf_small):
    plan = drop_cancelled(read_table(spark, sf_small, "flight_records"))._jdf.queryExecution().toString()
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "EqualTo(cancelled,0)" in pushed


def test_each_line_is_classified_once(spark, sf_small):
    plan = steps.parse_records(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Generate") == 2
