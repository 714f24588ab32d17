"""Pace and speed metrics from laps.

The laps table is by far the largest, so each function here scans it once and runs a single aggregation.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapcast.functions.numbers import nan_to_null
from lapcast.functions.times import nanos_to_seconds
from lapcast.schemas import (
    ENTRANT_KEY,
    FIRST_PRACTICE,
    PRACTICES,
    RACE,
    SESSION_KEY,
    SPEEDS,
)

# SQL template per metric; ``{only}`` is a placeholder for a FILTER clause. Lap times are summed as integer nanoseconds,
# which is exact and so independent of row order. ``num_laps`` is the maximum lap number, so gaps don't reduce it.
_AGGREGATES = {
    "laptime_s_min": "min(laptime) {only} / 1e9",
    "num_laps": "max(lapnumber) {only}",
    **{f"{speed}_max": f"max({speed}) {{only}}" for speed in SPEEDS},
    "laptime_s_mean": "avg(laptime) {only} / 1e9",
    **{f"{speed}_mean": f"avg({speed}) {{only}}" for speed in SPEEDS},
}
_SESSION_BY_PREFIX = {**PRACTICES, "race": RACE}

METRICS = list(_AGGREGATES)
PRACTICE_COLUMNS = [f"{prefix}_{metric}" for prefix in PRACTICES for metric in METRICS]
RACE_PACE_COLUMNS = ["race_laptime_s_min", "race_num_laps", "race_laptime_s_mean"]

# Accuracy for ``percentile_approx``: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500


def _clean_driver_laps(laps: DataFrame) -> DataFrame:
    return nan_to_null(laps.filter(F.col("driver").isNotNull()), SPEEDS)


def speed_aggregates(laps: DataFrame) -> DataFrame:
    """Compute the eleven ``METRICS`` per session and driver, without deduplicating laps. Supports streaming."""
    agg_exprs = [
        F.expr(f"{template.format(only='')} AS {name}")
        for name, template in _AGGREGATES.items()
    ]
    return _clean_driver_laps(laps).groupBy(*SESSION_KEY, "driver").agg(*agg_exprs)


def aggregate_weekend_pace(
    laps: DataFrame, columns: Iterable[str] = (*PRACTICE_COLUMNS, *RACE_PACE_COLUMNS)
) -> DataFrame:
    """Pivot per-session metrics into one row for each entrant who drove in first practice.

    ``columns`` are metric names prefixed with ``p1_``, ``p2_``, ``p3_`` or ``race_``. Missed sessions yield nulls.
    """
    sessions, agg_exprs = {"p1": FIRST_PRACTICE}, []
    for name in columns:
        prefix, _, metric = name.partition("_")
        sessions[prefix] = _SESSION_BY_PREFIX[prefix]
        agg_sql = _AGGREGATES[metric].format(only=f"FILTER (WHERE in_{prefix})")
        agg_exprs.append(F.expr(f"{agg_sql} AS {name}"))
    return (
        _clean_driver_laps(laps.filter(F.col("session").isin(*sessions.values())))
        .selectExpr(
            "*",
            *(
                f"session = '{session}' AS in_{prefix}"
                for prefix, session in sessions.items()
            ),
        )
        .groupBy(*ENTRANT_KEY)
        .agg(F.bool_or("in_p1").alias("practised"), *agg_exprs)
        .filter("practised")
        .drop("practised")
    )


def implied_lap_time() -> Column:
    """Divide the classified race time by the lap count, for comparison with the mean of the timed laps."""
    return F.try_divide("race_time_s", "race_num_laps")


def aggregate_race_metrics(laps: DataFrame) -> DataFrame:
    """Compute the ``METRICS`` for each driver's race, with column names prefixed by ``race_``."""
    metrics = speed_aggregates(laps.filter(F.col("session") == RACE))
    return metrics.selectExpr(
        *ENTRANT_KEY, *(f"{metric} AS race_{metric}" for metric in METRICS)
    )


def compute_race_pace(laps: DataFrame, race_results_df: DataFrame) -> DataFrame:
    """Join ``aggregate_race_metrics`` with the race time from ``race_results`` and add the implied average lap time."""
    return (
        aggregate_race_metrics(laps)
        .join(race_results_df.select(*ENTRANT_KEY, "race_time_s"), ENTRANT_KEY, "left")
        .withColumn("calc_race_avg_laptime", implied_lap_time())
    )


def compute_lap_time_quantiles(
    laps: DataFrame, percentiles: Iterable[int] = (10, 50, 90)
) -> DataFrame:
    """Compute approximate quantiles of each session's positive lap times. Sketches are merged before the shuffle."""
    percentiles = list(percentiles)
    approx_quantiles = F.percentile_approx(
        "laptime", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    quantile_columns = [
        nanos_to_seconds(approx_quantiles[index]).alias(f"p{pct}_s")
        for index, pct in enumerate(percentiles)
    ]
    return (
        laps.filter("laptime > 0")
        .groupBy(*SESSION_KEY)
        .agg(F.count("*").alias("timed_laps"), *quantile_columns)
    )
