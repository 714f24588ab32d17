"""Pre-race form and season totals for drivers and teams.

Form is computed from totals per competitor and round, so a team's window has one row per round regardless of how
many cars it enters. Averages divide by the round number rather than by races entered, so missed races count as zero.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapcast.functions.numbers import null_to_zero, rounded_ratio
from lapcast.operators.skew import Groups, join_lookup, preceding_rows_window
from lapcast.runtime import checkpoint
from lapcast.schemas import ENTRANT_KEY, EVENT_KEY

# Existing column names in the feature table. Despite the suffix, those ending in ``_team`` describe the driver.
DRIVER_POINTS = "cum_points_at_qualifiying_team"
DRIVER_POSITION = "avg_finalposition_at_qualifying_team"
DRIVER_FINISHES = "avg_races_in_points_at_qualifying_team"
TEAM_POINTS = "avg_points_at_qualifying"
TEAM_POSITION = "avg_finalposition_at_qualifying"
DRIVER_FORM = [DRIVER_POINTS, DRIVER_POSITION, DRIVER_FINISHES]
TEAM_FORM = [TEAM_POINTS, TEAM_POSITION]

_DRIVER_ROUND_KEY = ["seasonyear", "driver", "roundnumber"]
_TEAM_ROUND_KEY = ["seasonyear", "roundnumber", "teamid"]


def counted_results(results_df: DataFrame, started_events_df: DataFrame) -> DataFrame:
    """Return the race results that count towards form (those of started events), with their ``roundnumber``."""
    return join_lookup(results_df, started_events_df, EVENT_KEY, "inner")


def compute_team_round_totals(counted_results_df: DataFrame) -> DataFrame:
    """Compute each team's points and mean finishing position per round, combining events with the same round number."""
    return (
        counted_results_df.filter(F.col("teamid").isNotNull())
        .groupBy(*_TEAM_ROUND_KEY)
        .agg(
            F.count_distinct("eventname").alias("events"),
            F.count("*").alias("cars"),
            null_to_zero(F.sum("points")).alias("points"),
            F.avg("finalposition").alias("mean_finalposition"),
        )
    )


def compute_team_form(counted_results_df: DataFrame) -> DataFrame:
    """Compute ``TEAM_FORM`` per season, round and team from the team's strictly earlier rounds."""
    prior_rounds = preceding_rows_window(["seasonyear", "teamid"], ["roundnumber"])
    return compute_team_round_totals(counted_results_df).select(
        *_TEAM_ROUND_KEY,
        rounded_ratio(
            null_to_zero(F.sum("points").over(prior_rounds)), "roundnumber"
        ).alias(TEAM_POINTS),
        rounded_ratio(
            null_to_zero(F.sum("mean_finalposition").over(prior_rounds)), "roundnumber"
        ).alias(TEAM_POSITION),
    )


def compute_driver_form(counted_results_df: DataFrame) -> DataFrame:
    """Compute ``DRIVER_FORM``, ``earlier_races`` and ``last_teamid`` per season, driver and round from prior rounds."""
    team_entry = F.when(
        F.col("teamid").isNotNull(), F.struct("roundnumber", "eventname", "teamid")
    )
    totals_df = counted_results_df.groupBy(*_DRIVER_ROUND_KEY).agg(
        F.count("finalposition").alias("races"),
        F.sum("points").alias("points"),
        F.sum("finalposition").alias("positions"),
        F.count_if("finished").alias("finishes"),
        F.max(team_entry).alias("seat"),
    )
    prior_rounds = preceding_rows_window(["seasonyear", "driver"], ["roundnumber"])
    running_totals = {
        name: null_to_zero(F.sum(name).over(prior_rounds))
        for name in ("races", "points", "positions", "finishes")
    }
    return totals_df.select(
        *_DRIVER_ROUND_KEY,
        running_totals["points"].alias(DRIVER_POINTS),
        rounded_ratio(running_totals["positions"], "roundnumber").alias(
            DRIVER_POSITION
        ),
        rounded_ratio(running_totals["finishes"], "roundnumber").alias(DRIVER_FINISHES),
        running_totals["races"].alias("earlier_races"),
        F.max("seat").over(prior_rounds)["teamid"].alias("last_teamid"),
    )


def with_driver_form(results_df: DataFrame, counted_results_df: DataFrame) -> DataFrame:
    """Add ``DRIVER_FORM`` to the results found in ``counted_results_df``. Null ``points`` give a null points total."""
    form_df = compute_driver_form(counted_results_df).select(
        *_DRIVER_ROUND_KEY, *DRIVER_FORM
    )
    points_total = F.when(F.col("points").isNotNull(), F.col(DRIVER_POINTS))
    return join_lookup(results_df, form_df, _DRIVER_ROUND_KEY).withColumn(
        DRIVER_POINTS, points_total
    )


def with_team_form(df: DataFrame, counted_results_df: DataFrame) -> DataFrame:
    """Add ``TEAM_FORM`` to the rows of ``df`` whose team and round appear in ``counted_results_df``."""
    return join_lookup(df, compute_team_form(counted_results_df), _TEAM_ROUND_KEY)


def driver_standings(counted_results_df: DataFrame) -> DataFrame:
    """Return each driver's form before each race."""
    return with_driver_form(counted_results_df, counted_results_df).select(
        *ENTRANT_KEY, "roundnumber", "teamid", *DRIVER_FORM
    )


def compute_team_standings(counted_results_df: DataFrame) -> DataFrame:
    """Compute each team's form before each race that it entered."""
    entries_df = (
        counted_results_df.filter(F.col("teamid").isNotNull())
        .select(*EVENT_KEY, "teamid", "roundnumber")
        .distinct()
    )
    return with_team_form(entries_df, counted_results_df)


def compute_upcoming_race_form(
    entrants_df: DataFrame, results_df: DataFrame, started_events_df: DataFrame
) -> DataFrame:
    """Compute form for entrants of started events who have no race result yet, using their most recent team."""
    results_df = checkpoint(
        results_df.select(*ENTRANT_KEY, "teamid", "finalposition", "finished", "points")
    )
    started_events_df = checkpoint(started_events_df)
    counted_results_df = counted_results(results_df, started_events_df)
    pending_df = checkpoint(
        counted_results(
            entrants_df.join(results_df, ENTRANT_KEY, "left_anti"), started_events_df
        )
    )

    # An entry without a result doesn't affect the totals, but ensures its round has a row in the form tables.
    form_df = compute_driver_form(
        counted_results_df.unionByName(pending_df, allowMissingColumns=True)
    )
    with_team_df = checkpoint(
        join_lookup(pending_df, form_df, _DRIVER_ROUND_KEY).withColumnRenamed(
            "last_teamid", "teamid"
        )
    )
    return with_team_form(
        with_team_df,
        counted_results_df.unionByName(with_team_df, allowMissingColumns=True),
    ).select(
        *ENTRANT_KEY,
        "roundnumber",
        "earlier_races",
        "teamid",
        *DRIVER_FORM,
        TEAM_POINTS,
    )


def compute_recent_form(
    results_df: DataFrame, bounds_df: DataFrame, num_races: int = 5
) -> DataFrame:
    """Aggregate each driver's results over the last ``num_races`` starts before each race, across seasons and teams."""
    dates_df = bounds_df.filter(F.col("race_dateutc").isNotNull()).select(
        *EVENT_KEY, "race_dateutc"
    )
    starts_df = join_lookup(
        results_df.select(*ENTRANT_KEY, "finalposition", "finished", "points"),
        dates_df,
        EVENT_KEY,
        "inner",
    )
    numbered_df = (
        Groups.of(checkpoint(starts_df), ["driver"])
        .row_number("start", ["race_dateutc", *EVENT_KEY])
        .rows()
    )

    # Explode each start onto the next ``num_races`` starts to avoid a sliding window over a driver's whole career.
    return (
        numbered_df.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(num_races))))
        .groupBy("driver", (F.col("start") + F.col("age")).alias("later_start"))
        .agg(
            *(
                F.expr(f"max({key}) FILTER (WHERE age = 0) AS {key}")
                for key in EVENT_KEY
            ),
            F.expr("count_if(age > 0) AS recent_races"),
            F.expr("avg(finalposition) FILTER (WHERE age > 0) AS mean_finalposition"),
            F.expr("avg(int(finished)) FILTER (WHERE age > 0) AS finish_rate"),
            F.expr("coalesce(sum(points) FILTER (WHERE age > 0), 0) AS recent_points"),
        )
        .filter(F.col("seasonyear").isNotNull())
        .select(
            *ENTRANT_KEY,
            "recent_races",
            "mean_finalposition",
            "finish_rate",
            "recent_points",
        )
    )


def build_championship_tables(results_df: DataFrame) -> DataFrame:
    """Compute season totals for every driver and team, ranked by points and then wins. Ties share a rank."""
    totals_df = (
        results_df.selectExpr(
            "*", "stack(2, 'driver', driver, 'team', teamid) AS (kind, competitor)"
        )
        .filter(F.col("competitor").isNotNull())
        .groupBy("seasonyear", "kind", "competitor")
        .agg(
            F.count_distinct("eventname").alias("races"),
            null_to_zero(F.sum("points")).alias("points"),
            F.count_if(F.col("finalposition") == 1).alias("wins"),
            F.count_if(F.col("finalposition") <= 3).alias("podiums"),
        )
    )
    championships = Groups.few(checkpoint(totals_df), ["seasonyear", "kind"])
    return championships.rank("season_rank", ["points", "wins"], descending=True).rows()
