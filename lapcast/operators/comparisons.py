"""Driver comparisons: teammate head-to-heads, practice-to-race correlation and pace ratings across all events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapcast.functions.numbers import null_to_zero
from lapcast.operators.pace import speed_aggregates
from lapcast.operators.skew import Groups, join_lookup
from lapcast.runtime import checkpoint
from lapcast.schemas import ENTRANT_KEY, EVENT_KEY, PRACTICES, QUALIFYING, SESSION_KEY

MIN_DRIVERS_FOR_CORRELATION = 3
ITERATIONS_PER_CHECKPOINT = 2


def teammate_head_to_head(race: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Count race and qualifying wins and losses against teammates, per season, team and driver.

    The n-th of a team's m cars beat m - n teammates, so ranking avoids a pairwise self-join regardless of team size.
    """
    entrants_df = (
        race.filter(F.col("teamid").isNotNull())
        .join(qualifying, ENTRANT_KEY, "left")
        .select(*ENTRANT_KEY, "teamid", "finalposition", "startingposition")
    )
    ranked_df = (
        Groups.of(checkpoint(entrants_df), [*EVENT_KEY, "teamid"])
        .row_number("in_race", ["finalposition"])
        .row_number("on_grid", [F.asc_nulls_last("startingposition"), "driver"])
        .overall(raced=F.count("*"), qualified=F.count("startingposition"))
        .rows()
    )
    grid_rank = F.when(F.col("startingposition").isNotNull(), F.col("on_grid"))
    return (
        ranked_df.filter("raced > 1")
        .groupBy("seasonyear", "teamid", "driver")
        .agg(
            F.count("*").alias("shared_races"),
            F.sum(F.col("raced") - F.col("in_race")).alias("race_ahead"),
            F.sum(F.col("in_race") - 1).alias("race_behind"),
            null_to_zero(F.sum(F.col("qualified") - grid_rank)).alias(
                "qualifying_ahead"
            ),
            null_to_zero(F.sum(grid_rank - 1)).alias("qualifying_behind"),
        )
    )


def practice_race_correlation(laps: DataFrame, race: DataFrame) -> DataFrame:
    """Compute the Spearman correlation of best lap time with finishing position per practice and qualifying session."""
    best_laps_df = speed_aggregates(
        laps.filter(F.col("session").isin(*PRACTICES.values(), QUALIFYING))
    )
    entrants_df = (
        best_laps_df.filter(F.col("laptime_s_min").isNotNull())
        .join(race, ENTRANT_KEY)
        .select(*SESSION_KEY, "laptime_s_min", "finalposition")
    )
    ranked_df = (
        Groups.of(checkpoint(entrants_df), SESSION_KEY)
        .row_number("by_finish", ["finalposition"])
        .rank("first_of_tie", ["laptime_s_min"], ties="tied")
        .rows()
        .withColumn("by_pace", F.expr("first_of_tie + (tied - 1) / 2"))
    )
    correlation = F.expr(
        "try_divide(covar_pop(by_pace, by_finish), sqrt(var_pop(by_pace) * var_pop(by_finish)))"
    )
    return ranked_df.groupBy(*SESSION_KEY).agg(
        F.count("*").alias("drivers"),
        F.when(F.count("*") >= MIN_DRIVERS_FOR_CORRELATION, correlation).alias(
            "rank_correlation"
        ),
    )


def driver_pace_ratings(qualifying: DataFrame, sweeps: int = 10) -> DataFrame:
    """Estimate each driver's qualifying pace as a factor relative to their opponents; below 1 is faster.

    Log times are decomposed into an event effect and a driver rating by alternating least squares, run for ``sweeps``
    iterations.
    """
    log_times_df = checkpoint(
        qualifying.filter("qtime_s > 0").select(
            *ENTRANT_KEY, F.ln("qtime_s").alias("log_time")
        )
    )
    event_count = F.count("*").alias("events")
    ratings_df = log_times_df.groupBy("driver").agg(
        event_count, F.lit(0.0).alias("rating")
    )
    for iteration in range(1, sweeps + 1):
        with_ratings_df = join_lookup(log_times_df, ratings_df, ["driver"])
        event_effects_df = with_ratings_df.groupBy(*EVENT_KEY).agg(
            F.expr("avg(log_time - rating) AS level")
        )
        with_effects_df = join_lookup(log_times_df, event_effects_df, EVENT_KEY)
        ratings_df = with_effects_df.groupBy("driver").agg(
            event_count, F.expr("avg(log_time - level) AS rating")
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0 and iteration < sweeps:
            ratings_df = checkpoint(ratings_df)
    return ratings_df.select("driver", "events", F.exp("rating").alias("pace_factor"))
