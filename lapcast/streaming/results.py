"""Streaming jobs over session results: standings, labelled qualifying/race pairs, and race pace forecasts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapcast.functions.numbers import nan_to_null
from lapcast.functions.times import SECONDS_PER_HOUR, seconds_between
from lapcast.models.examples import BASELINE_INPUT, RACE_PACE, build_examples
from lapcast.models.linear import LeastSquares, LinearModel
from lapcast.operators.pace import aggregate_race_metrics
from lapcast.operators.results import (
    has_finished,
    qualifying_time,
    extract_qualifying_times,
)
from lapcast.operators.skew import Groups, join_lookup
from lapcast.operators.standings import counted_results, with_driver_form
from lapcast.runtime import checkpoint
from lapcast.schemas import (
    CLASSIFIED_SESSIONS,
    ENTRANT_KEY,
    EVENT_KEY,
    QUALIFYING,
    RACE,
)
from lapcast.sources.table import Table
from lapcast.streaming.job import StreamJob
from lapcast.streaming.tables import DRIVER_STANDINGS, LiveTables

MAX_PAIR_GAP_HOURS = 7 * 24


def _normalize_results(results: DataFrame) -> DataFrame:
    return nan_to_null(results, ["points"]).withColumnRenamed("abbreviation", "driver")


def track_driver_standings(
    results: DataFrame, started_events: DataFrame, live: LiveTables
) -> StreamJob:
    """Incrementally update ``driver_standings`` for the ``started_events``.

    Each micro-batch re-ranks the races it touches, then recomputes the season aggregates of their drivers. Finishing
    positions are stored twice, bucketed by race and by driver, so that either lookup reads only the buckets it needs.
    """
    started_events = checkpoint(started_events)
    race_results = _normalize_results(results.filter(F.col("session") == RACE)).select(
        *ENTRANT_KEY,
        "result_order",
        "teamid",
        has_finished().alias("finished"),
        "points",
    )

    def read_matching_rows(df: DataFrame, table: Table) -> DataFrame:
        return join_lookup(
            table.read_around(df),
            df.select(*table.bucket_by).distinct(),
            table.bucket_by,
            "left_semi",
        )

    def write_batch(batch: DataFrame) -> None:
        entrants = checkpoint(
            read_matching_rows(batch, live.race_places)
            .drop("finalposition")
            .unionByName(batch)
            .distinct()
        )
        positions = checkpoint(
            Groups.of(entrants, EVENT_KEY)
            .row_number("finalposition", ["result_order", "driver"])
            .rows()
        )
        live.race_places.upsert(positions)
        live.driver_places.upsert(positions)
        affected_results = checkpoint(
            counted_results(
                read_matching_rows(positions, live.driver_places), started_events
            )
        )
        live.driver_standings.upsert(
            with_driver_form(affected_results, affected_results).select(
                *DRIVER_STANDINGS.names
            )
        )

    return StreamJob(race_results, write_batch)


def pair_qualifying_with_race(
    results: DataFrame, live: LiveTables, max_gap_hours: float = MAX_PAIR_GAP_HOURS
) -> StreamJob:
    """Upsert into ``paired_results`` the entrants whose two results landed at most ``max_gap_hours`` apart.

    Qualifying and race results come from the same stream and have one row per entrant, so an aggregation both joins
    and deduplicates them, with a single shuffle and a single state row per entrant.
    """

    def max_for_session(session: str, value: Column, alias: str) -> Column:
        return F.max(F.when(F.col("session") == session, value)).alias(alias)

    by_entrant = _normalize_results(
        results.filter(F.col("session").isin(CLASSIFIED_SESSIONS))
    ).groupBy(*ENTRANT_KEY)
    pivoted = by_entrant.agg(
        max_for_session(QUALIFYING, qualifying_time(), "qtime_s"),
        max_for_session(QUALIFYING, F.col("landed_at"), "qualified_at"),
        max_for_session(RACE, F.col("teamid"), "teamid"),
        max_for_session(RACE, has_finished(), "finished"),
        max_for_session(RACE, F.col("points"), "points"),
        max_for_session(RACE, F.col("landed_at"), "raced_at"),
    )
    pairs = (
        pivoted.filter(
            F.abs(seconds_between("qualified_at", "raced_at"))
            <= max_gap_hours * SECONDS_PER_HOUR
        )
        .withColumn("paired_at", F.greatest("qualified_at", "raced_at"))
        .drop("qualified_at", "raced_at")
    )
    return StreamJob(pairs, live.paired_results.upsert)


def train_pace_model(
    laps: DataFrame, results: DataFrame, before_season: int, live: LiveTables
) -> None:
    """Regress race pace on qualifying time over the seasons before ``before_season`` and overwrite ``pace_model``."""
    is_prior_season = F.col("seasonyear") < before_season
    entrants = (
        extract_qualifying_times(results.filter(is_prior_season))
        .distinct()
        .join(aggregate_race_metrics(laps.filter(is_prior_season)), ENTRANT_KEY)
    )
    training_df = build_examples(entrants, [RACE_PACE]).filter(
        F.col("target").isNotNull()
    )
    live.pace_model.replace(
        LeastSquares().fit(training_df, [BASELINE_INPUT]).to_table(laps.sparkSession)
    )


def forecast_from_qualifying(
    results: DataFrame, from_season: int, live: LiveTables
) -> StreamJob:
    """Score incoming qualifying results with the stored ``pace_model`` and upsert them into ``pace_forecasts``."""
    model = LinearModel.from_table(live.pace_model.read(required=True))
    qualifying_times = extract_qualifying_times(
        results.filter(F.col("seasonyear") >= from_season)
    )
    forecasts = qualifying_times.withColumn(f"predicted_{RACE_PACE}", model.value())
    return StreamJob(
        forecasts, lambda batch: live.pace_forecasts.upsert(batch.distinct())
    )
