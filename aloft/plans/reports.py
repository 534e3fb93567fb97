"""Report jobs: read the tables of a data folder and run one report each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aloft.operators import approx, records, reports
from aloft.operators.drift import feature_drift
from aloft.sources import tables


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.flight_records(spark, data_dir)


def on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.on_time_performance(_flights(spark, data_dir))


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cancellation_rates(_flights(spark, data_dir))


def delay_cause_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_cause_totals(_flights(spark, data_dir))


def route_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_delay_stats(_flights(spark, data_dir))


def top_delayed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_delayed_routes(_flights(spark, data_dir))


def airport_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.airport_daily_traffic(_flights(spark, data_dir))


def delay_by_origin_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_by_origin_state(_flights(spark, data_dir), tables.airports(spark, data_dir))


def carrier_report_named(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_report_named(_flights(spark, data_dir), tables.carriers(spark, data_dir))


def aircraft_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.aircraft_daily_utilization(_flights(spark, data_dir))


def aircraft_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.aircraft_turnaround(_flights(spark, data_dir))


def delay_propagation_by_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-leg departure delay and ground time per bin of the previous leg's arrival delay."""
    return reports.delay_propagation_by_tail(_flights(spark, data_dir))


def route_reliability_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time arrival share per route over the 28 days ending on each day."""
    return reports.route_reliability_rolling(_flights(spark, data_dir))


def turnaround_delay_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay recovered or added on the ground between consecutive legs, per station."""
    return reports.turnaround_delay_recovery(_flights(spark, data_dir))


def delay_cascade_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive late departures per aircraft and day."""
    return reports.delay_cascade_length(_flights(spark, data_dir))


def late_aircraft_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure delay after late inbound aircraft per carrier and month, against the reported cause."""
    return reports.late_aircraft_attribution(_flights(spark, data_dir))


def schedule_padding_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.schedule_padding_by_route(_flights(spark, data_dir))


def taxi_out_by_origin_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.taxi_out_by_origin_hour(_flights(spark, data_dir))


def delay_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_by_weekday_hour(_flights(spark, data_dir))


def label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.label_histogram(_flights(spark, data_dir))


def clock_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.clock_anomalies(_flights(spark, data_dir))


def approx_delay_quantiles_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_delay_quantiles_by_carrier(_flights(spark, data_dir))


def approx_taxi_out_percentiles_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_taxi_out_percentiles_by_origin(_flights(spark, data_dir))


def approx_distinct_tails_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_tails_by_carrier(_flights(spark, data_dir))


def approx_distinct_destinations_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_destinations_by_origin(_flights(spark, data_dir))


def approx_top_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_origins(_flights(spark, data_dir))


def flight_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.flight_quality_report(_flights(spark, data_dir))


def dedup_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.dedup_flight_records(_flights(spark, data_dir))


def conflicting_flight_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.conflicting_flight_versions(_flights(spark, data_dir))


def scoring_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the take-off requests have moved from the flights that the model is trained on."""
    return feature_drift(tables.flight_records(spark, data_dir), tables.departures(spark, data_dir))
