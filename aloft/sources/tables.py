"""Readers for the Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``.

    Only the columns and rows a query uses are read: projections and filters
    written on the result reach the Parquet scan.
    """
    return spark.read.parquet(table_path(data_dir, name))


def flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed on-time records, one row per delivered record."""
    return read_table(spark, data_dir, "flight_records")


def ontime_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw on-time text: ``source_file``, ``line_no``, ``line``."""
    return read_table(spark, data_dir, "ontime_lines")


def flight_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change feed of flight records."""
    return read_table(spark, data_dir, "flight_updates")


def departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take-off scoring requests."""
    return read_table(spark, data_dir, "departures")


def carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier codes and names (a small, fixed table)."""
    return read_table(spark, data_dir, "carriers")


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport codes, names and locations (a small, fixed table)."""
    return read_table(spark, data_dir, "airports")
