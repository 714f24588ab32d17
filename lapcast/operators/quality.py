"""Data quality checks for missing or suspect values in the laps and feature tables."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapcast.functions.names import quoted
from lapcast.functions.times import SECONDS_PER_HOUR, seconds_between
from lapcast.operators.pace import QUANTILE_ACCURACY
from lapcast.operators.skew import MAX_PARTIAL_SUMMARIES, join_lookup
from lapcast.runtime import create_summary_table
from lapcast.schemas import (
    BIGINT,
    BOOLEAN,
    ENTRANT_KEY,
    EVENT_KEY,
    FIRST_PRACTICE,
    LAP_KEY,
    QUALIFYING,
    RACE,
    SECTOR_TIMES,
    SESSION_KEY,
    SPEEDS,
    STRING,
    build_schema,
)

MAX_MISSING_PERCENT = 90
LATE_AFTER_HOURS = 24
SECTOR_TOLERANCE_NANOS = 1_000_000
LAPS_PER_BITMAP = 60
# Theta sketches of 2^14 hashes are exact up to that many values and have a standard error of 0.8% beyond.
SKETCH_BITS = 14
SKETCH_LANES = 256

_FLOAT_TYPES = ("float", "double")
_COLUMN_COMPLETENESS_SCHEMA = build_schema(
    column_name=STRING, total_rows=BIGINT, filled_rows=BIGINT, kept=BOOLEAN
)


def is_late_arrival() -> Column:
    """Return whether a lap was ingested more than ``LATE_AFTER_HOURS`` after its start; null if the start is unknown."""
    return (
        seconds_between("lapstartdate", "landed_at")
        > LATE_AFTER_HOURS * SECONDS_PER_HOUR
    )


def audit_lap_quality(laps: DataFrame) -> DataFrame:
    """Count total rows, duplicate rows and distinct laps with each defect, per session.

    Each driver's consecutive laps are packed into a bigint bitmap. Duplicates set the same bit, and a gap is a set
    bit whose predecessor is unset. This lets laps be aggregated before the shuffle, with no ``distinct`` or sort.
    """
    sector_sum = sum(F.col(sector).cast("double") for sector in SECTOR_TIMES)
    defect_conditions = {
        "no_driver": F.col("driver").isNull(),
        "untimed": F.expr("laptime IS NULL OR laptime <= 0"),
        "bad_speed": F.expr(
            " OR ".join(f"isnan({speed}) OR {speed} <= 0" for speed in SPEEDS)
        ),
        "sector_mismatch": F.abs(sector_sum - F.col("laptime"))
        > SECTOR_TOLERANCE_NANOS,
        "late": is_late_arrival(),
        "after_gap": F.expr("driver IS NOT NULL AND lapnumber > 1"),
    }
    # Laps use bits 1 and up. A bitmap's last lap also sets bit 0 of the next, so gap detection works across bitmaps.
    lap_bit = f"int(pmod(lapnumber, {LAPS_PER_BITMAP})) + 1"
    bit_positions = f"IF({lap_bit} = {LAPS_PER_BITMAP}, array({LAPS_PER_BITMAP}, 0), array({lap_bit}))"
    bitmaps = (
        laps.select(
            *LAP_KEY,
            *(condition.alias(name) for name, condition in defect_conditions.items()),
        )
        .selectExpr("*", f"explode({bit_positions}) AS bit")
        .groupBy(*SESSION_KEY, "driver", F.expr("lapnumber - bit"))
        .agg(
            F.expr("count_if(bit > 0) AS lap_rows"),
            F.expr("bit_or(1L << bit) AS driven"),
            *(
                F.expr(f"bit_or(IF(bit > 0 AND {name}, 1L << bit, 0L)) AS {name}")
                for name in defect_conditions
            ),
        )
        .withColumn("after_gap", F.expr("after_gap & ~(driven << 1)"))
    )
    return bitmaps.groupBy(*SESSION_KEY).agg(
        F.sum("lap_rows").alias("lap_rows"),
        F.expr("sum(lap_rows - bit_count(driven >> 1)) AS repeated_rows"),
        *(F.sum(F.bit_count(name)).alias(name) for name in defect_conditions),
    )


def estimate_season_distinct_counts(laps: DataFrame) -> DataFrame:
    """Estimate distinct events, drivers and laps per season and session type, without shuffling lap rows.

    There are only about twenty groups, so the per-task sketches are first merged by a salt column (``lane``).
    """
    has_driver = F.col("driver").isNotNull()
    hashed_keys = {
        "events": F.xxhash64("eventname"),
        "drivers": F.when(has_driver, F.xxhash64("driver")),
        "distinct_laps": F.when(
            has_driver, F.xxhash64("eventname", "driver", "lapnumber")
        ),
    }
    sketches = [
        F.theta_sketch_agg(key, SKETCH_BITS).alias(name)
        for name, key in hashed_keys.items()
    ]
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(name)
        for name in hashed_keys
    ]
    return (
        laps.select(*LAP_KEY, (F.spark_partition_id() % SKETCH_LANES).alias("lane"))
        .groupBy("seasonyear", "session", "lane")
        .agg(F.count("*").alias("lap_rows"), *sketches)
        .groupBy("seasonyear", "session")
        .agg(F.sum("lap_rows").alias("lap_rows"), *estimates)
    )


def find_feature_coverage_gaps(
    laps: DataFrame, results: DataFrame, started_events_df: DataFrame
) -> DataFrame:
    """Return the entrants whose feature row will be missing or incomplete, with a flag for each required input."""
    required_inputs = {
        "has_practice_1": ("laps", FIRST_PRACTICE),
        "has_qualifying": ("results", QUALIFYING),
        "has_race_laps": ("laps", RACE),
        "has_race_result": ("results", RACE),
    }
    lap_drivers = laps.filter(F.col("driver").isNotNull()).selectExpr(
        *SESSION_KEY, "driver", "'laps' AS source"
    )
    result_drivers = results.selectExpr(
        *SESSION_KEY, "abbreviation AS driver", "'results' AS source"
    )
    flags = [
        F.expr(f"bool_or(source = '{source}' AND session = '{session}') AS {name}")
        for name, (source, session) in required_inputs.items()
    ]
    entrants = lap_drivers.unionByName(result_drivers).groupBy(*ENTRANT_KEY).agg(*flags)
    return (
        join_lookup(entrants, started_events_df, EVENT_KEY)
        .selectExpr(
            *ENTRANT_KEY, "roundnumber IS NOT NULL AS event_started", *required_inputs
        )
        .filter(f"NOT (event_started AND {' AND '.join(required_inputs)})")
    )


class PruningResult(NamedTuple):
    """The ``table`` with sparse columns dropped, and a ``report`` of each column's completeness and whether it was kept."""

    table: DataFrame
    report: DataFrame


def drop_sparse_columns(
    df: DataFrame,
    max_missing_percent: float = MAX_MISSING_PERCENT,
    always_keep: Collection[str] = (),
) -> PruningResult:
    """Drop the columns in which more than ``max_missing_percent`` of the values are null or NaN."""
    value_exprs = [
        f"nanvl({quoted(name)}, NULL)" if dtype in _FLOAT_TYPES else quoted(name)
        for name, dtype in df.dtypes
    ]
    total, *non_null_counts = df.selectExpr(
        "count(*)", *(f"count({expr})" for expr in value_exprs)
    ).first()
    report = [
        (
            name,
            total,
            non_null,
            (total - non_null) * 100 <= total * max_missing_percent
            or name in always_keep,
        )
        for name, non_null in zip(df.columns, non_null_counts, strict=True)
    ]
    sparse_columns = [name for name, _, _, is_kept in report if not is_kept]
    return PruningResult(
        df.drop(*sparse_columns),
        create_summary_table(df.sparkSession, report, _COLUMN_COMPLETENESS_SCHEMA),
    )


def profile_features(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null and non-null counts, exact min, mean and max, and approximate quartiles per season and column."""

    def build_profile_sql(name: str) -> str:
        value = f"double({name})"
        return f"""struct(
            '{name}' AS feature, count(*) - count({value}) AS missing_rows, count({value}) AS filled_rows,
            min({value}) AS min_value, avg({value}) AS mean_value, max({value}) AS max_value,
            percentile_approx({value}, array(0.25, 0.5, 0.75), {QUANTILE_ACCURACY}) AS quartiles)"""

    return (
        features.coalesce(MAX_PARTIAL_SUMMARIES)
        .groupBy("seasonyear")
        .agg(F.expr(f"array({', '.join(map(build_profile_sql, columns))}) AS profiles"))
        .select("seasonyear", F.inline("profiles"))
        .selectExpr(
            "* EXCEPT (quartiles)",
            "quartiles[0] AS p25",
            "quartiles[1] AS p50",
            "quartiles[2] AS p75",
        )
    )
