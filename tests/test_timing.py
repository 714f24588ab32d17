"""Tests for pace, classifications and standings, using cases small enough to verify by hand."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapcast.operators import comparisons, lap_charts, pace, quality, standings
from lapcast.operators.results import (
    classify_results,
    build_qualifying_results,
    race_results,
)
from lapcast.operators.skew import MAX_GROUP_ROWS, TASK_ROWS
from lapcast.queries import timing
from lapcast.runtime import checkpoint, session_settings
from lapcast.schemas import LAPS, SESSION_RESULTS
from lapcast.sources.files import conform_to_schema
from lapcast.sources.landing import Landing
from tests.support import (
    NAN,
    SECOND,
    assert_rows_equal,
    data_folder,
    executed_plan,
    make_df,
    run_sql,
    table,
    to_tuples,
)

EVENT = {"seasonyear": 2023, "eventname": "Vale"}


def nanos(seconds: float | None) -> int | None:
    return None if seconds is None else int(seconds * SECOND)


def test_speed_aggregates_skip_missing_values_and_count_laps_by_lap_number(spark):
    rows = [(1, 90, 300), (2, None, NAN), (5, 92, None)]
    laps = [
        {"driver": "A", "lapnumber": n, "laptime": nanos(time), "speedst": speed}
        for n, time, speed in rows
    ]
    metrics_df = pace.speed_aggregates(
        make_df(spark, LAPS, [*laps, {"lapnumber": 9}], **EVENT, session="Race")
    )
    actual_df = metrics_df.select(
        "laptime_s_min",
        "laptime_s_mean",
        "num_laps",
        "speedst_max",
        "speedst_mean",
        "speedfl_max",
    )
    assert_rows_equal(actual_df, [(90.0, 91.0, 5.0, 300.0, 300.0, None)])


def test_weekend_pace_requires_first_practice_lap_even_if_untimed(spark):
    laps = [
        {"driver": "A", "session": "Practice 1"},
        {"driver": "B", "session": "Practice 2", "laptime": SECOND},
    ]
    entrants_df = pace.aggregate_weekend_pace(
        make_df(spark, LAPS, laps, **EVENT, lapnumber=1),
        ["p1_laptime_s_min", "p2_num_laps"],
    )
    assert_rows_equal(entrants_df, [(2023, "Vale", "A", None, None)])


def test_practice_features_use_one_pruned_scan_and_one_shuffle(spark):
    plan = executed_plan(
        timing.practice_features(spark, data_folder("sf0.001"))
    ).partition("== Initial Plan ==")[0]
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "PushedFilters: [In(session" in plan
    assert "remark" not in plan


def test_race_time_is_cumulative_sum_in_finishing_order(spark):
    rows = [
        ("D", 90, 12, "Finished "),
        ("A", 7, 5400, "Finished"),
        ("C", 8, None, None),
        ("B", 8, 5, "finished"),
    ]
    results = [
        {"abbreviation": d, "result_order": n, "time": nanos(t), "status": s}
        for d, n, t, s in rows * 2
    ]
    race_df = race_results(
        classify_results(
            make_df(
                spark, SESSION_RESULTS, results, **EVENT, session="Race", points=NAN
            )
        )
    )
    assert_rows_equal(
        race_df.select("driver", "finalposition", "race_time_s", "finished", "points"),
        [
            ("A", 1, 5400, True, None),
            ("B", 2, 5405, False, None),
            ("C", 3, None, False, None),
            ("D", 4, 5417, False, None),
        ],
    )


def test_qualifying_time_uses_last_non_null_segment(spark):
    segments = [(80, 79, 81), (80, 79, None), (80, None, 78), (None, None, None)]
    results = [
        {
            "abbreviation": f"D{n}",
            "result_order": n,
            **dict(zip(["q1", "q2", "q3"], map(nanos, times), strict=True)),
        }
        for n, times in enumerate(segments)
    ]
    grid_df = build_qualifying_results(
        classify_results(
            make_df(spark, SESSION_RESULTS, results, **EVENT, session="Qualifying")
        )
    )
    assert_rows_equal(
        grid_df.select("startingposition", "qtime_s"),
        [(1, 81.0), (2, 79.0), (3, 78.0), (4, None)],
    )


def test_form_divides_prior_totals_by_round_number(spark):
    # Inputs: round, driver, team, position, points, finished. Expected: three driver and two team metrics.
    season_rows = [
        (1, "AAA", "red", 1, 25, True, 0.0, 0.0, 0.0, 0.0, 0.0),
        (1, "BBB", "red", 2, 18, True, 0.0, 0.0, 0.0, 0.0, 0.0),
        (1, "CCC", "blue", 3, 0, False, 0.0, 0.0, 0.0, 0.0, 0.0),
        (2, "CCC", "blue", 1, 25, True, 0.0, 1.5, 0.0, 0.0, 1.5),
        (2, "AAA", "red", 2, 18, True, 25.0, 0.5, 0.5, 21.5, 0.75),
        (2, "BBB", "red", 3, 15, False, 18.0, 1.0, 0.5, 21.5, 0.75),
        (8, "BBB", "red", 1, 25, True, 33.0, 0.62, 0.12, 9.5, 0.5),
        (8, "CCC", "blue", 2, 18, True, 25.0, 0.5, 0.12, 3.12, 0.5),
        (8, "AAA", None, 3, None, True, None, 0.38, 0.25, None, None),
    ]
    schema = "roundnumber int, driver string, teamid string, finalposition int, points double, finished boolean"
    results_df = table(spark, schema, (row[:6] for row in season_rows))
    results_df = results_df.selectExpr(
        "*", "2023 AS seasonyear", "string(roundnumber) AS eventname"
    )
    form_df = standings.with_team_form(
        standings.with_driver_form(results_df, results_df), results_df
    )
    assert_rows_equal(form_df.drop("seasonyear", "eventname"), season_rows)


def test_pit_lane_start_is_not_counted_as_pit_stop(spark):
    rows = [
        (1, 99, 5, None),
        (2, 90, None, None),
        (3, 91, None, None),
        (4, 92, None, None),
        (5, 95, None, 470),
    ]
    rows += [(6, 110, 492, None), (7, 0, None, 600), (9, 111, 800, None)]
    laps = [
        {
            "lapnumber": n,
            "laptime": nanos(time),
            "pitouttime": nanos(pit_out),
            "pitintime": nanos(pit_in),
        }
        for n, time, pit_out, pit_in in rows * 2
    ]
    stints_df = lap_charts.stint_pace(
        make_df(spark, LAPS, laps, **EVENT, session="Race", driver="A")
    )
    assert_rows_equal(
        stints_df.drop("seasonyear", "eventname", "driver"),
        [
            (1, 1.0, 5.0, 5, None, 3, 91.0, 1.0),
            (2, 6.0, 7.0, 2, 22.0, 0, None, None),
            (3, 9.0, 9.0, 1, None, 0, None, None),
        ],
    )


def test_gap_detection_handles_bitmap_boundaries_and_irregular_lap_numbers(spark):
    lap_numbers = [-1, 0, 1, 2.5, 3.5, 58, 59, 59, 60, 61, 120, 121, 179, 181, 10**9]
    audit_df = quality.audit_lap_quality(
        make_df(spark, LAPS, ({"lapnumber": n} for n in lap_numbers), driver="A")
    )
    expected_gaps = sum(n > 1 and n - 1 not in lap_numbers for n in set(lap_numbers))
    assert_rows_equal(
        audit_df.select("lap_rows", "repeated_rows", "untimed", "after_gap"),
        [(15, 1, 14, expected_gaps)],
    )


def test_pace_ratings_are_invariant_to_track_length(spark):
    def compute_ratings(scale: float):
        times = [
            ("X", "A", 80.0),
            ("X", "B", 82.0),
            ("Y", "B", 60 * scale),
            ("Y", "C", 63 * scale),
            ("Y", "D", 0.0),
        ]
        qualifying_df = table(
            spark, "eventname string, driver string, qtime_s double", times
        )
        qualifying_df = qualifying_df.selectExpr("*", "2023 AS seasonyear")
        return to_tuples(
            comparisons.driver_pace_ratings(qualifying_df, sweeps=3).orderBy(
                "pace_factor"
            )
        )

    short_track_ratings = compute_ratings(1)
    long_track_ratings = compute_ratings(7)
    assert [driver for driver, _, _ in short_track_ratings] == ["A", "B", "C"]
    assert [factor for _, _, factor in short_track_ratings] == pytest.approx(
        [factor for _, _, factor in long_track_ratings]
    )


@pytest.mark.parametrize("data", ["messy", "sf0.1"])
def test_lap_time_quantiles_are_observed_values_within_rank_tolerance(
    spark, messy, data
):
    folder = messy.folder if data == "messy" else data_folder(data)
    sql = """SELECT seasonyear, eventname, session, list_sort(list(laptime / 1e9))
        FROM laps WHERE laptime > 0 GROUP BY ALL"""
    lap_times_by_session = {row[:3]: row[3] for row in to_tuples(run_sql(sql, folder))}
    actual = {
        row[:3]: row[3:] for row in to_tuples(timing.lap_time_quantiles(spark, folder))
    }
    assert actual.keys() == lap_times_by_session.keys()
    for session, (count, *quantiles) in actual.items():
        assert count == len(lap_times_by_session[session])
        for probability, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            ranks = np.flatnonzero(np.array(lap_times_by_session[session]) == value) + 1
            assert np.abs(ranks - probability * count).min() <= 0.01 * count + 1


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    folder = data_folder("sf0.1")
    laps_df = Landing(spark, folder).read("laps")
    sql = """SELECT seasonyear, session, count(DISTINCT eventname), count(DISTINCT driver),
        count(DISTINCT (eventname, driver, lapnumber)) FILTER (driver IS NOT NULL) FROM laps GROUP BY ALL"""
    estimates = sorted(
        to_tuples(quality.estimate_season_distinct_counts(laps_df).drop("lap_rows"))
    )
    for estimate, exact in zip(
        estimates, sorted(to_tuples(run_sql(sql, folder))), strict=True
    ):
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.03)
    assert_rows_equal(
        quality.estimate_season_distinct_counts(
            laps_df.union(laps_df).coalesce(1)
        ).drop("lap_rows"),
        estimates,
    )

    null_driver_df = make_df(spark, LAPS, [{"lapnumber": 1}], **EVENT, session="Race")
    assert_rows_equal(
        quality.estimate_season_distinct_counts(null_driver_df),
        [(2023, "Race", 1, 1, 0, 0)],
    )


def count_total_and_max_partition_rows(
    spark, transform, num_drivers: int
) -> tuple[int, int]:
    """Return the total and maximum per-partition row counts of ``transform``'s output.

    The input consists of one-lap races with ten cars each, and the target task size is 1,000 laps.
    """
    race_exprs = [
        "2023 AS seasonyear",
        "id DIV 10 AS eventname",
        "'Race' AS session",
        "id AS driver",
        "1 AS lapnumber",
    ]
    laps_df = spark.range(num_drivers).selectExpr(
        *race_exprs, "id + 1 AS laptime", "timestamp_seconds(id) AS lapstartdate"
    )
    with session_settings(spark, {TASK_ROWS: "1000", MAX_GROUP_ROWS: "5000"}):
        partition_counts_df = (
            checkpoint(transform(checkpoint(conform_to_schema(laps_df, LAPS))))
            .groupBy(F.spark_partition_id())
            .count()
        )
        return tuple(partition_counts_df.agg(F.sum("count"), F.max("count")).first())


@pytest.mark.parametrize("drivers", [15_000, 45_000])
def test_stint_pace_partition_size_stays_bounded_as_input_grows(spark, drivers):
    total_rows, max_partition_rows = count_total_and_max_partition_rows(
        spark, lap_charts.stint_pace, drivers
    )
    assert total_rows == drivers
    assert max_partition_rows < 1500


@pytest.mark.parametrize("drivers", [15_000, 45_000])
def test_running_order_partition_size_stays_bounded_as_input_grows(spark, drivers):
    total_rows, max_partition_rows = count_total_and_max_partition_rows(
        spark, lap_charts.race_running_order, drivers
    )
    assert total_rows == drivers
    assert max_partition_rows < 1500
