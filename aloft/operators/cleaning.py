"""Cleaning and projection of typed flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aloft.functions.clocks import clock_to_minutes as _clock_minutes
from aloft.schema import (
    CALENDAR_COLUMNS, CATEGORICAL_COLUMNS, CLOCK_COLUMNS, ONTIME_TYPES, POST_TAKEOFF_COLUMNS,
)


def fill_missing(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace nulls by zero: 0 for integers, 0.0 for doubles, ``'0'`` for text.

    Non-null values are unchanged; column names, types and order are kept.
    ``columns`` limits the fill to some columns (default: every on-time column present).
    """
    cols = columns if columns is not None else [c for c in df.columns if c in ONTIME_TYPES]
    dtypes = dict(df.dtypes)
    repl = {}
    for c in cols:
        t = dtypes[c]
        zero = F.lit("0") if t == "string" else F.lit(0).cast(t)
        repl[c] = F.coalesce(F.col(c), zero)
    return df.withColumns(repl)


def clock_to_minutes(df: DataFrame, columns: list[str] = CLOCK_COLUMNS) -> DataFrame:
    """Convert ``hhmm`` clock columns to minutes after midnight, unchecked (see functions.clocks)."""
    return df.withColumns({c: _clock_minutes(c) for c in columns if c in df.columns})


def drop_cancelled(df: DataFrame) -> DataFrame:
    """Keep flights whose ``cancelled`` is 0 or null (null counts as flown); diverted flights stay."""
    return df.where(F.col("cancelled").isNull() | (F.col("cancelled") == 0))


def drop_post_takeoff(df: DataFrame, columns: list[str] = POST_TAKEOFF_COLUMNS) -> DataFrame:
    """Drop the columns that are unknown when a flight takes off."""
    return df.drop(*columns)


def drop_categoricals(df: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Drop the text columns the linear model does not encode."""
    return df.drop(*columns)


def drop_calendar(df: DataFrame, columns: list[str] = CALENDAR_COLUMNS) -> DataFrame:
    """Drop the calendar columns and the (now constant) cancellation flag."""
    return df.drop(*columns)


def takeoff_projection(flights: DataFrame) -> DataFrame:
    """Flown flights reduced to what is known at take-off plus the label, nulls kept.

    Returns ``flight_id`` and dep_time, crs_dep_time, crs_arr_time, flight_num,
    crs_elapsed_time, arr_delay, dep_delay, distance, taxi_out.
    """
    return drop_calendar(drop_categoricals(drop_post_takeoff(drop_cancelled(flights))))
