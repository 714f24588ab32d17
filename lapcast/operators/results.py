"""Qualifying and race classifications. Positions come from the feed's ``result_order``, never from times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapcast.functions.numbers import null_to_zero, nan_to_null
from lapcast.functions.times import nanos_to_seconds, with_seconds_columns
from lapcast.operators.skew import Groups, Running
from lapcast.schemas import (
    CLASSIFIED_SESSIONS,
    ENTRANT_KEY,
    QUALIFYING,
    RACE,
    SESSION_KEY,
)

# The only status that counts as a finish; lapped cars have a different status.
FINISHED = "Finished"
QUALIFYING_SEGMENTS = ["q1", "q2", "q3"]


def qualifying_time() -> Column:
    """Return the driver's time in seconds from their last timed segment, which is not necessarily their fastest."""
    return nanos_to_seconds(F.coalesce(*reversed(QUALIFYING_SEGMENTS)))


def has_finished() -> Column:
    return F.col("status").eqNullSafe(FINISHED)


def extract_qualifying_times(results: DataFrame) -> DataFrame:
    """Select the entrant key and ``qtime_s`` from each raw qualifying row, keeping duplicates. Supports streaming."""
    qualifying = results.filter(F.col("session") == QUALIFYING).withColumnRenamed(
        "abbreviation", "driver"
    )
    return qualifying.select(*ENTRANT_KEY, qualifying_time().alias("qtime_s"))


def classify_results(results: DataFrame) -> DataFrame:
    """Deduplicate qualifying and race results, and add each row's ``place`` and ``elapsed`` time in nanoseconds.

    ``time`` holds the race time for the winner and the gap to the car ahead for everyone else, so ``elapsed`` is its
    cumulative sum in result order.
    """
    raw_results = results.filter(
        F.col("session").isin(CLASSIFIED_SESSIONS)
    ).withColumnRenamed("abbreviation", "driver")
    df = raw_results.select(
        *SESSION_KEY,
        "driver",
        "result_order",
        "teamid",
        *QUALIFYING_SEGMENTS,
        "time",
        "status",
        "points",
    )
    time = F.col("time").cast("double")
    return (
        Groups.of_distinct(nan_to_null(df, ["points"]), SESSION_KEY)
        .preceding(
            ["result_order", "driver"],
            cars_ahead=Running.count(),
            time_ahead=Running.sum(time),
        )
        .rows()
        .withColumns(
            {
                "place": (null_to_zero("cars_ahead") + 1).cast("int"),
                "elapsed": null_to_zero("time_ahead") + time,
            }
        )
        .drop("cars_ahead", "time_ahead")
    )


def build_qualifying_results(classified: DataFrame) -> DataFrame:
    """Return each entrant's segment times, qualifying time and starting position from ``classify_results`` output."""
    return with_seconds_columns(
        classified.filter(F.col("session") == QUALIFYING), QUALIFYING_SEGMENTS
    ).select(
        *ENTRANT_KEY,
        *(f"{segment}_s" for segment in QUALIFYING_SEGMENTS),
        qualifying_time().alias("qtime_s"),
        F.col("place").alias("startingposition"),
    )


def race_results(classified: DataFrame) -> DataFrame:
    """Return each entrant's finishing position, race time, status and points from ``classify_results`` output."""
    return classified.filter(F.col("session") == RACE).select(
        *ENTRANT_KEY,
        "teamid",
        F.col("place").alias("finalposition"),
        nanos_to_seconds("elapsed").alias("race_time_s"),
        "status",
        has_finished().alias("finished"),
        "points",
    )
