"""Lap-by-lap views of a session: ideal laps, stints and the running order."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapcast.functions.numbers import null_to_zero
from lapcast.functions.times import MICROS_PER_SECOND, nanos_to_seconds
from lapcast.operators.skew import Groups, Running, repartition_by_row_count
from lapcast.schemas import ENTRANT_KEY, EVENT_KEY, RACE, SECTOR_TIMES, SESSION_KEY

MIN_LAPS_FOR_TREND = 3


def _filter_race_laps(laps: DataFrame) -> DataFrame:
    return laps.filter((F.col("session") == RACE) & F.col("driver").isNotNull())


def _running_latest_lap(column: str) -> Running:
    return Running.max(F.struct("lapnumber", column))


def _previous_lap_value(column: str) -> Column:
    """Read ``column`` from the ``previous`` struct built by ``_running_latest_lap``; null if the prior lap is missing."""
    return F.when(
        F.col("previous.lapnumber") == F.col("lapnumber") - 1,
        F.col(f"previous.{column}"),
    )


def compute_ideal_laps(laps: DataFrame) -> DataFrame:
    """Compute best lap, ideal lap (sum of best sectors), gap to session best and ideal rank per session and driver."""

    def min_positive(column: str) -> Column:
        return F.min(F.when(F.col(column) > 0, F.col(column)))

    best_times = (
        laps.filter(F.col("driver").isNotNull())
        .groupBy(*SESSION_KEY, "driver")
        .agg(
            min_positive("laptime").alias("best_lap"),
            reduce(F.try_add, map(min_positive, SECTOR_TIMES)).alias("ideal_lap"),
        )
    )
    return (
        Groups.of(best_times, SESSION_KEY, sized_by=laps)
        .rank("ideal_rank", ["ideal_lap"])
        .overall(session_best=F.min("best_lap"))
        .rows()
        .select(
            *SESSION_KEY,
            "driver",
            nanos_to_seconds("best_lap").alias("best_lap_s"),
            nanos_to_seconds("ideal_lap").alias("ideal_lap_s"),
            nanos_to_seconds(F.col("best_lap") - F.col("session_best")).alias(
                "gap_to_best_s"
            ),
            F.when(
                F.col("ideal_lap").isNotNull(), F.col("ideal_rank").cast("int")
            ).alias("ideal_rank"),
        )
    )


def stint_pace(laps: DataFrame) -> DataFrame:
    """Split each driver's race into stints at pit exits and compute pit time, clean-lap pace and time loss per lap."""
    race_laps = _filter_race_laps(laps).select(
        *ENTRANT_KEY, "lapnumber", "laptime", "pitouttime", "pitintime"
    )
    pit_exit_flag = F.col("pitouttime").isNotNull().cast("int")
    laps_with_history = (
        Groups.bounded(
            repartition_by_row_count(
                race_laps, ENTRANT_KEY, race_laps.count()
            ).distinct(),
            ENTRANT_KEY,
        )
        .preceding(
            ["lapnumber"],
            earlier_exits=Running.sum(pit_exit_flag),
            opening=Running.min(F.struct("lapnumber", pit_exit_flag.alias("exits"))),
            previous=_running_latest_lap("pitintime"),
        )
        .rows()
    )
    # A driver's first lap always belongs to stint 1, even if it starts from the pit lane.
    pit_stop_count = null_to_zero(
        F.col("earlier_exits") + pit_exit_flag - F.col("opening.exits")
    )
    is_clean = F.expr(
        "lapnumber > 1 AND laptime > 0 AND pitouttime IS NULL AND pitintime IS NULL"
    )
    stint_laps = laps_with_history.withColumns(
        {
            "stint": (pit_stop_count + 1).cast("int"),
            "stop": F.try_subtract("pitouttime", _previous_lap_value("pitintime")),
            "clean_s": F.when(is_clean, nanos_to_seconds("laptime")),
        }
    )
    lap_time_slope = F.when(
        F.count("clean_s") >= MIN_LAPS_FOR_TREND, F.regr_slope("clean_s", "lapnumber")
    )
    return stint_laps.groupBy(*ENTRANT_KEY, "stint").agg(
        F.min("lapnumber").alias("first_lap"),
        F.max("lapnumber").alias("last_lap"),
        F.count("*").alias("lap_count"),
        nanos_to_seconds(F.max("stop")).alias("pit_s"),
        F.count("clean_s").alias("clean_laps"),
        F.avg("clean_s").alias("mean_laptime_s"),
        lap_time_slope.alias("loss_per_lap_s"),
    )


def race_running_order(laps: DataFrame) -> DataFrame:
    """Compute the position, gap to the leader and places gained at the end of each timed race lap."""
    lap_end_times = (
        _filter_race_laps(laps)
        .filter("lapstartdate IS NOT NULL AND laptime > 0")
        .selectExpr(
            *ENTRANT_KEY,
            "lapnumber",
            "unix_micros(lapstartdate) + laptime DIV 1000 AS ended",
        )
    )
    # Group on the lap number as a string: Spark normalises double grouping keys, which would add a shuffle.
    ranked = (
        Groups.of_distinct(
            lap_end_times.selectExpr("*", "string(lapnumber) AS lap"),
            [*EVENT_KEY, "lap"],
        )
        .rank("position", ["ended"])
        .overall(leader_ended=F.min("ended"))
    )
    return (
        Groups.bounded(
            repartition_by_row_count(ranked.rows(), ENTRANT_KEY, ranked.size),
            ENTRANT_KEY,
        )
        .preceding(["lapnumber"], previous=_running_latest_lap("position"))
        .rows()
        .select(
            *ENTRANT_KEY,
            "lapnumber",
            F.col("position").cast("int").alias("running_position"),
            ((F.col("ended") - F.col("leader_ended")) / MICROS_PER_SECOND).alias(
                "gap_to_leader_s"
            ),
            (_previous_lap_value("position") - F.col("position"))
            .cast("int")
            .alias("places_gained"),
        )
    )
