"""Queries for pace, lap charts and data quality, based on the lap data."""

from pyspark.sql import DataFrame, SparkSession

from lapcast.functions.times import with_seconds_columns
from lapcast.operators import comparisons, lap_charts, pace, quality
from lapcast.queries.snapshot import Snapshot
from lapcast.schemas import LAP_DURATIONS, LAP_KEY


def _laps(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).read("laps")


def laps_in_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lap, pit and sector times of every lap in seconds."""
    return with_seconds_columns(_laps(spark, folder), LAP_DURATIONS).select(
        *LAP_KEY, *(f"{name}_s" for name in LAP_DURATIONS)
    )


def speed_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute best and mean lap time, lap count, and top and mean speeds per session and driver."""
    return pace.speed_aggregates(_laps(spark, folder))


def practice_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``speed_aggregates`` of the three practice sessions as one row per entrant."""
    return pace.aggregate_weekend_pace(_laps(spark, folder), pace.PRACTICE_COLUMNS)


def race_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Return each race's ``speed_aggregates`` with the average lap time derived from the classification."""
    return pace.compute_race_pace(
        _laps(spark, folder), Snapshot(spark, folder).race_results()
    )


def lap_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each session's 10th, 50th and 90th percentile lap times, which are robust to pit laps and outliers."""
    return pace.compute_lap_time_quantiles(_laps(spark, folder))


def ideal_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each driver's best sector times and compare the total with the best actual lap and the rest of the session."""
    return lap_charts.compute_ideal_laps(_laps(spark, folder))


def stint_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's stints between pit stops, with stop time, clean-lap pace and degradation per lap."""
    return lap_charts.stint_pace(_laps(spark, folder))


def race_running_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lap-by-lap running order of every race."""
    return lap_charts.race_running_order(_laps(spark, folder))


def practice_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate the driver ranking in each practice and qualifying session with the race result."""
    return comparisons.practice_race_correlation(
        _laps(spark, folder), Snapshot(spark, folder).race_results()
    )


def lap_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate, missing, untimed, inconsistent and late laps per session, to decide what to re-fetch."""
    return quality.audit_lap_quality(_laps(spark, folder))


def season_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct counts of events, drivers and laps per season and session type."""
    return quality.estimate_season_distinct_counts(_laps(spark, folder))
