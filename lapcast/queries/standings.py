"""Queries for classifications, form and championship standings, based on the results and the calendar."""

from pyspark.sql import DataFrame, SparkSession

from lapcast.operators import comparisons, results, schedule, standings
from lapcast.operators.pace import aggregate_weekend_pace
from lapcast.queries.snapshot import AS_OF, Snapshot
from lapcast.runtime import checkpoint


def qualifying_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entrant's qualifying times and starting position."""
    return results.build_qualifying_results(Snapshot(spark, folder).classified())


def race_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entrant's finishing position, race time, status and points."""
    return Snapshot(spark, folder).race_results()


def weekend_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start times of each event's first and last sessions, and whether the event has started."""
    return schedule.weekend_bounds(Snapshot(spark, folder).schedule(), AS_OF)


def team_round_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's car count, points and mean finishing position per season and round."""
    return standings.compute_team_round_totals(
        Snapshot(spark, folder).counted_results()
    )


def driver_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each driver's season-to-date points, positions and finishes before each race."""
    return standings.driver_standings(
        checkpoint(Snapshot(spark, folder).counted_results())
    )


def team_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's season-to-date points and positions before each race."""
    return standings.compute_team_standings(
        checkpoint(Snapshot(spark, folder).counted_results())
    )


def upcoming_race_form(spark: SparkSession, folder: str) -> DataFrame:
    """Compute form for the entrants of upcoming races, which the feature table leaves null."""
    snapshot = Snapshot(spark, folder)
    entrants = aggregate_weekend_pace(snapshot.read("laps"), columns=())
    return standings.compute_upcoming_race_form(
        entrants, snapshot.race_results(), snapshot.started_events()
    )


def recent_form(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each driver's rolling form over the five races before each race, across season boundaries."""
    return standings.compute_recent_form(
        Snapshot(spark, folder).race_results(), weekend_bounds(spark, folder)
    )


def championship_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Compute season totals and ranks for all drivers and teams."""
    return standings.build_championship_tables(Snapshot(spark, folder).race_results())


def teammate_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Count each driver's wins and losses against teammates in races and in qualifying."""
    classified = Snapshot(spark, folder).classified()
    return comparisons.teammate_head_to_head(
        results.race_results(classified), results.build_qualifying_results(classified)
    )


def driver_pace_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rate each driver's qualifying pace, adjusted for track and conditions."""
    return comparisons.driver_pace_ratings(qualifying_results(spark, folder))
