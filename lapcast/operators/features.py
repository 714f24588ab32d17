"""Build the feature table: one row per entrant with practice pace, qualifying results, form and race outcomes."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapcast.functions.names import short_event_name
from lapcast.operators import standings
from lapcast.operators.pace import (
    PRACTICE_COLUMNS,
    RACE_PACE_COLUMNS,
    implied_lap_time,
    aggregate_weekend_pace,
)
from lapcast.operators.results import (
    classify_results,
    build_qualifying_results,
    race_results,
)
from lapcast.operators.schedule import get_race_dates, started_events
from lapcast.operators.skew import join_lookup
from lapcast.runtime import checkpoint
from lapcast.schemas import (
    BOOLEAN,
    DOUBLE,
    ENTRANT,
    ENTRANT_KEY,
    EVENT_KEY,
    TIMESTAMP,
    INT,
    TIMESTAMP_NTZ,
    RACE,
    STRING,
    build_schema,
)

_FORM_COLUMNS = [*standings.DRIVER_FORM, *standings.TEAM_FORM]
_QUALIFYING_SCHEMA = build_schema(
    q1_s=DOUBLE, q2_s=DOUBLE, q3_s=DOUBLE, qtime_s=DOUBLE, startingposition=INT
)
_RACE_RESULTS_SCHEMA = build_schema(
    roundnumber=INT,
    teamid=STRING,
    **dict.fromkeys(_FORM_COLUMNS, DOUBLE),
    session=STRING,
    race_time_s=DOUBLE,
    status=STRING,
    finished=BOOLEAN,
    finalposition=INT,
    points=DOUBLE,
)
_SCHEDULE_SCHEMA = build_schema(eventdate=TIMESTAMP_NTZ, sessiondateutc=TIMESTAMP)
FEATURES_SCHEMA = build_schema(
    build_schema(ENTRANT, **dict.fromkeys(PRACTICE_COLUMNS, DOUBLE)),
    _QUALIFYING_SCHEMA,
    _RACE_RESULTS_SCHEMA,
    build_schema(
        **dict.fromkeys(RACE_PACE_COLUMNS, DOUBLE),
        calc_race_avg_laptime=DOUBLE,
        eventname_abbr=STRING,
    ),
    _SCHEDULE_SCHEMA,
)
ALL_COLUMNS = tuple(FEATURES_SCHEMA.names)

# The 43 numeric features available before the race, in schema order.
NUMERIC_INPUTS = [*PRACTICE_COLUMNS, *_QUALIFYING_SCHEMA.names, *_FORM_COLUMNS]

# Nulls are filled with 0 for qualifying segments not reached and most Practice 3 metrics (sprint weekends have no P3).
ZERO_FILL_COLUMNS = [
    "q1_s",
    "q2_s",
    "q3_s",
    "p3_num_laps",
    "p3_speedi1_max",
    "p3_speedi2_max",
    "p3_speedfl_max",
    "p3_speedi1_mean",
    "p3_speedi2_mean",
    "p3_speedfl_mean",
    "p3_speedst_mean",
]


def build_features(
    laps: DataFrame,
    results: DataFrame,
    schedule: DataFrame,
    as_of: datetime,
    columns: Sequence[str] = ALL_COLUMNS,
) -> DataFrame:
    """Build one feature row for each entrant who drove in first practice.

    Pass a subset of ``columns`` to skip the sessions and joins that those columns don't depend on.
    """
    required = _resolve_required_columns(columns)
    pace = aggregate_weekend_pace(
        laps,
        [name for name in (*PRACTICE_COLUMNS, *RACE_PACE_COLUMNS) if name in required],
    )
    return assemble_features(pace, results, schedule, as_of, columns)


def assemble_features(
    pace: DataFrame,
    results: DataFrame,
    schedule: DataFrame,
    as_of: datetime,
    columns: Sequence[str] = ALL_COLUMNS,
) -> DataFrame:
    """Join results, form and schedule data onto ``aggregate_weekend_pace`` output to produce feature rows.

    ``results`` must fully cover every season in ``pace``.
    """
    required = _resolve_required_columns(columns)
    features = pace
    classified = classify_results(results)
    if required.intersection(_QUALIFYING_SCHEMA.names):
        features = features.join(
            build_qualifying_results(classified), ENTRANT_KEY, "left"
        )
    if required.intersection(_RACE_RESULTS_SCHEMA.names):
        outcomes = _select_race_outcomes(
            race_results(classified), started_events(schedule, as_of)
        )
        features = features.join(
            _with_form(outcomes) if required.intersection(_FORM_COLUMNS) else outcomes,
            ENTRANT_KEY,
            "left",
        )
    if required.intersection(_SCHEDULE_SCHEMA.names):
        features = join_lookup(features, get_race_dates(schedule), EVENT_KEY)

    derived_columns = {
        "calc_race_avg_laptime": implied_lap_time(),
        "eventname_abbr": short_event_name("eventname"),
    }
    return (
        features.withColumns(
            {name: expr for name, expr in derived_columns.items() if name in required}
        )
        .selectExpr(*columns)
        .fillna(0, [name for name in ZERO_FILL_COLUMNS if name in required])
    )


def _resolve_required_columns(columns: Sequence[str]) -> set[str]:
    return (
        {*columns, "race_time_s", "race_num_laps"}
        if "calc_race_avg_laptime" in columns
        else set(columns)
    )


def _select_race_outcomes(
    race_results_df: DataFrame, started_events_df: DataFrame
) -> DataFrame:
    """Select the race results to join onto feature rows, and add their ``roundnumber``.

    A feature row takes its team from the standings, and its race result must match that team. Events excluded from
    the standings supply no team, so only their results with a null ``teamid`` are kept.
    """
    matched = join_lookup(race_results_df, started_events_df, EVENT_KEY).filter(
        "roundnumber IS NOT NULL OR teamid IS NULL"
    )
    return matched.withColumn("session", F.lit(RACE))


def _with_form(outcomes: DataFrame) -> DataFrame:
    outcomes = checkpoint(outcomes)
    standings_results = outcomes.filter(F.col("roundnumber").isNotNull())
    return standings.with_team_form(
        standings.with_driver_form(outcomes, standings_results), standings_results
    )
