"""Transform the calendar (one row per event) into the schedule (one row per session)."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapcast.functions.times import timestamp_literal, utc_ntz_to_timestamp
from lapcast.operators.skew import Groups
from lapcast.schemas import CALENDAR_SLOTS, EVENT_DETAILS, EVENT_KEY, RACE, SESSION_KEY

# Calendar values that mark an unused session slot, the pre-season test and non-race events.
UNUSED_SLOT = "None"
PRE_SEASON_TEST = "Pre-Season Test"
TESTING_FORMAT = "testing"


def is_testing() -> Column:
    """Return whether the event is a testing event. An unknown format is treated as a race weekend."""
    return F.col("eventformat").eqNullSafe(TESTING_FORMAT)


def unpivot_calendar(calendar: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Unpivot the calendar into one row per event and used session slot for the given ``seasons``.

    Slots with a null name or time are kept so that they can be detected and fixed.
    """
    event_filter = F.col("seasonyear").isin(list(seasons)) & ~F.col(
        "eventname"
    ).eqNullSafe(PRE_SEASON_TEST)
    stack_args = ", ".join(
        f"{n}, session{n}, session{n}date, session{n}dateutc" for n in CALENDAR_SLOTS
    )
    stack_expr = f"stack({len(CALENDAR_SLOTS)}, {stack_args}) AS (slot, session, sessiondate, sessiondateutc)"
    return (
        calendar.filter(event_filter)
        .selectExpr(*EVENT_KEY, *EVENT_DETAILS.names, stack_expr)
        .filter(~F.col("session").eqNullSafe(UNUSED_SLOT))
        .withColumn("sessiondateutc", utc_ntz_to_timestamp(F.col("sessiondateutc")))
        .distinct()
    )


def with_schedule_order(schedule: DataFrame) -> DataFrame:
    """Add ``schedule_order``, a global row number by start time, so the order can be restored after a write."""
    sort_keys = [F.asc_nulls_last("sessiondateutc"), *EVENT_KEY, "slot"]
    return Groups.few(schedule).row_number("schedule_order", sort_keys).rows()


def get_scheduled_sessions(schedule: DataFrame) -> DataFrame:
    """Return one row per named session, with its event format and earliest start time."""
    return (
        schedule.filter(F.col("session").isNotNull())
        .groupBy(*SESSION_KEY, "eventformat")
        .agg(F.min("sessiondateutc").alias("sessiondateutc"))
    )


def weekend_bounds(schedule: DataFrame, as_of: datetime) -> DataFrame:
    """Return each numbered event's first and last session start times, and whether it started before ``as_of``."""
    return (
        schedule.filter(F.col("roundnumber").isNotNull())
        .groupBy(*EVENT_KEY, "roundnumber")
        .agg(
            F.min("sessiondateutc").alias("practice_1_dateutc"),
            F.max("sessiondateutc").alias("race_dateutc"),
        )
        .withColumn(
            "started",
            (F.col("practice_1_dateutc") < timestamp_literal(as_of)).eqNullSafe(True),
        )
    )


def started_events(schedule: DataFrame, as_of: datetime) -> DataFrame:
    """Return the events that are completed or in progress at ``as_of``, with their ``roundnumber``."""
    return (
        weekend_bounds(schedule, as_of)
        .filter("started")
        .select(*EVENT_KEY, "roundnumber")
    )


def get_race_dates(schedule: DataFrame) -> DataFrame:
    """Return the ``eventdate`` and race start time of each event with a scheduled race."""
    return (
        schedule.filter(F.col("session") == RACE)
        .groupBy(*EVENT_KEY)
        .agg(
            F.min("eventdate").alias("eventdate"),
            F.min("sessiondateutc").alias("sessiondateutc"),
        )
    )
