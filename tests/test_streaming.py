"""Test that streaming jobs match batch results despite out-of-order rows, duplicates and a replayed micro-batch."""

from collections.abc import Callable
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from lapcast.operators.pace import speed_aggregates
from lapcast.operators.standings import driver_standings
from lapcast.queries.sql import inline_dependencies
from lapcast.runtime import STATE_STORE, checkpoint, session_settings
from lapcast.schemas import ENTRANT_KEY, LAP_KEY, LAPS, SESSION_KEY
from lapcast.sources.landing import Landing
from lapcast.sources.table import BUCKET_BYTES
from lapcast.streaming import ingest, pace, results
from lapcast.streaming.catalog import Streams
from lapcast.streaming.job import StreamJob, read_rows_matching_batch
from lapcast.streaming.tables import LiveTables
from tests.support import assert_rows_equal, executed_plan, run_sql, to_tuples


@pytest.fixture
def live(spark, lake) -> LiveTables:
    return LiveTables(spark, lake.root)


@pytest.fixture
def deliver(spark, messy, tmp_path):
    """Return a function that streams an unordered table through a job as two files.

    The second micro-batch fails once after its rows are written and is then replayed.
    """

    def run_stream(
        table_name: str, build_job: Callable[[DataFrame], StreamJob]
    ) -> None:
        rows = pq.read_table(messy.path(table_name))
        source_dir = tmp_path / f"{table_name}.parquet"
        checkpoint_dir = str(tmp_path / "progress")
        source_dir.mkdir()
        job = build_job(Landing(spark, str(tmp_path)).stream(table_name))

        def store_and_fail(batch_df: DataFrame) -> None:
            job.store(batch_df)
            raise RuntimeError("Stopped before the batch was committed")

        with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            pq.write_table(rows[: len(rows) // 2], source_dir / "first.parquet")
            job.catch_up(checkpoint_dir)
            pq.write_table(rows[len(rows) // 2 :], source_dir / "second.parquet")
            with pytest.raises(StreamingQueryException, match="Stopped before"):
                replace(job, store=store_and_fail).catch_up(checkpoint_dir)
            job.catch_up(checkpoint_dir)

    return run_stream


@pytest.fixture
def expected(messy):
    return lambda sql: to_tuples(run_sql(inline_dependencies(sql), messy.folder))


def test_each_lap_is_written_exactly_once_to_lake_or_quarantine(
    deliver, expected, messy, lake
):
    deliver("laps", lambda laps_df: ingest.ingest_laps(laps_df, messy.schedule(), lake))
    stored_df = lake.laps.read().union(lake.quarantined_laps.read()).select(*LAPS.names)
    landed_df = messy.read("laps").distinct()
    assert stored_df.count() == landed_df.count()
    assert stored_df.exceptAll(landed_df).isEmpty()
    accepted_sessions_sql = """-- uses: scheduled_sessions
        SELECT seasonyear, eventname, session
        FROM scheduled_sessions SEMI JOIN laps USING (seasonyear, eventname, session)
        WHERE eventformat IS DISTINCT FROM 'testing'"""
    accepted_df = ingest.summarize_lap_destinations(lake).filter("destination = 'lake'")
    assert_rows_equal(
        accepted_df.select("seasonyear", "eventname", "session"),
        expected(accepted_sessions_sql),
    )


def test_new_source_column_is_stored_after_stream_restart(spark, messy, lake, tmp_path):
    laps_df = messy.read("laps").distinct()
    source_dir = tmp_path / "laps.parquet"
    first_laps_df = laps_df.filter("lapnumber = 1")
    later_laps_df = laps_df.filter("lapnumber > 1")
    lake.schedule.replace(messy.schedule())
    streams = Streams(Landing(spark, str(tmp_path)), lake)
    source_dir.mkdir()
    assert streams.laps().rows.columns == LAPS.names

    for index, batch_df in enumerate(
        [
            first_laps_df,
            later_laps_df.selectExpr("*", "int(lapnumber) + 2 AS `Tyre Life`"),
        ]
    ):
        pq.write_table(batch_df.toArrow(), source_dir / f"{index}.parquet")
        streams.laps().catch_up(streams.progress_folder("laps"))
    stored_df = lake.laps.read().unionByName(lake.quarantined_laps.read())
    expected_df = laps_df.selectExpr(
        *LAP_KEY, "if(lapnumber > 1, int(lapnumber) + 2, NULL)"
    )
    assert_rows_equal(stored_df.select(*LAP_KEY, "tyre_life"), expected_df)


def test_single_session_batch_reads_one_bucket_with_prunable_timestamps(
    spark, messy, lake
):
    laps_df = messy.read("laps").filter("seasonyear = 2023")
    lake.laps.append(laps_df)
    with session_settings(spark, {BUCKET_BYTES: "4000"}):
        lake.laps.compact()
    batch_df = checkpoint(laps_df.limit(1))
    matched_df = read_rows_matching_batch(batch_df, "landed_at", lake.laps)

    [input_file] = matched_df.inputFiles()
    assert len(lake.laps.parts()) >= 4
    assert (
        pq.read_schema(input_file.removeprefix("file://")).field("landed_at").type.unit
        == "us"
    )
    assert (
        matched_df.count()
        == laps_df.join(batch_df, [*SESSION_KEY, "landed_at"], "left_semi").count()
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_batch_prefilters_history_before_shuffle(messy, lake):
    laps_df = messy.read("laps")
    join_keys = [*SESSION_KEY, "lapstartdate"]
    lake.laps.append(laps_df)
    batch_df = laps_df.filter("lapnumber = 2")
    matched_df = read_rows_matching_batch(batch_df, "lapstartdate", lake.laps).select(
        *LAP_KEY
    )
    assert_rows_equal(
        matched_df, laps_df.join(batch_df, join_keys, "left_semi").select(*LAP_KEY)
    )
    assert (
        "BroadcastHashJoin"
        in executed_plan(matched_df).partition("Exchange hashpartitioning")[2]
    )


def test_upsert_keeps_latest_export(deliver, expected, live):
    deliver(
        "lap_exports", lambda exports_df: ingest.upsert_latest_exports(exports_df, live)
    )
    columns = ", ".join(live.exported_laps.schema.names)
    latest_exports_sql = f"""-- uses: newest_exported_laps
        SELECT {columns} FROM newest_exported_laps"""
    assert_rows_equal(live.exported_laps.read(), expected(latest_exports_sql))


def test_session_completion_time_uses_earliest_files(deliver, expected, messy, live):
    deliver(
        "lake_files",
        lambda listing_df: ingest.track_session_completeness(
            listing_df, messy.schedule(), live
        ),
    )
    completed_sessions_sql = """-- uses: first_session_files, session_completeness
        SELECT seasonyear, eventname, session,
            greatest(laps_at, if(session IN ('Qualifying', 'Race'), results_at, NULL)) AS completed_at,
            epoch(completed_at) - epoch(sessiondateutc)
        FROM first_session_files
        SEMI JOIN (FROM session_completeness WHERE all_files_exist) USING (seasonyear, eventname, session)"""
    assert_rows_equal(live.completed_sessions.read(), expected(completed_sessions_sql))


def test_speed_aggregates_are_independent_of_batch_boundaries(deliver, messy, live):
    deliver("laps", lambda laps_df: pace.track_speed_aggregates(laps_df, live))
    assert_rows_equal(
        live.speed_aggregates.read(), speed_aggregates(messy.read("laps"))
    )


@pytest.mark.usefixtures("as_if_large")
def test_pace_windows_deduplicate_laps_and_count_late_laps_separately(
    deliver, expected, live
):
    deliver("laps", lambda laps_df: pace.track_pace_windows(laps_df, live))
    windows_sql = """
        SELECT seasonyear, eventname, session, time_bucket(INTERVAL 5 MINUTE, lapstartdate),
            count(*) FILTER (NOT late), count(*) FILTER (late),
            min(laptime / 1e9) FILTER (NOT late AND laptime > 0), avg(laptime / 1e9) FILTER (NOT late AND laptime > 0)
        FROM (SELECT DISTINCT *, landed_at > lapstartdate + INTERVAL 24 HOUR AS late FROM laps)
        WHERE lapstartdate IS NOT NULL GROUP BY ALL"""
    assert_rows_equal(live.pace_windows.read(), expected(windows_sql))


@pytest.mark.parametrize("heap_chosen", [False, True])
def test_state_store_defaults_to_disk_unless_job_started_with_another_provider(
    spark, messy, live, tmp_path, heap_chosen
):
    new_spark = spark.newSession()
    new_spark.conf.set("spark.sql.shuffle.partitions", "2")
    new_spark.conf.unset(STATE_STORE)
    heap_store_conf = {
        STATE_STORE: "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    }
    rows = pq.read_table(messy.path("laps"))
    source_dir = tmp_path / "laps.parquet"
    checkpoint_dir = tmp_path / "progress"
    source_dir.mkdir()
    job = pace.track_speed_aggregates(
        Landing(new_spark, str(tmp_path)).stream("laps"), live
    )

    pq.write_table(rows[: len(rows) // 2], source_dir / "first.parquet")
    with session_settings(new_spark, heap_store_conf if heap_chosen else {}):
        job.catch_up(str(checkpoint_dir))
    pq.write_table(rows[len(rows) // 2 :], source_dir / "second.parquet")
    job.catch_up(str(checkpoint_dir))

    # Only the on-heap (HDFS-backed) state store writes .delta files.
    assert any(checkpoint_dir.rglob("2.delta")) == heap_chosen
    assert new_spark.conf.get(STATE_STORE, None) is None
    assert_rows_equal(
        live.speed_aggregates.read(), speed_aggregates(messy.read("laps"))
    )


def test_late_results_update_positions_and_subsequent_standings(deliver, messy, live):
    deliver(
        "session_results",
        lambda df: results.track_driver_standings(df, messy.started_events(), live),
    )
    results_df = messy.counted_results()
    stored_df = live.driver_standings.read()
    expected_df = driver_standings(results_df).join(
        results_df.select(*ENTRANT_KEY, "finalposition"), ENTRANT_KEY
    )
    assert_rows_equal(stored_df, expected_df.select(*stored_df.columns))


def test_qualifying_and_race_results_join_within_seven_days_in_either_order(
    deliver, expected, live
):
    deliver("session_results", lambda df: results.pair_qualifying_with_race(df, live))
    pairs_sql = """
        SELECT DISTINCT seasonyear, eventname, abbreviation, coalesce(q.q3, q.q2, q.q1) / 1e9, r.teamid,
            coalesce(r.status = 'Finished', false), if(isnan(r.points), NULL, r.points),
            greatest(q.landed_at, r.landed_at)
        FROM session_results AS q JOIN session_results AS r USING (seasonyear, eventname, abbreviation)
        WHERE q.session = 'Qualifying' AND r.session = 'Race' AND abs(epoch(q.landed_at - r.landed_at)) <= 168 * 3600"""
    assert_rows_equal(live.paired_results.read(), expected(pairs_sql))


def test_qualifying_results_are_scored_by_the_stored_model(
    deliver, expected, messy, live
):
    results.train_pace_model(
        messy.read("laps"), messy.read("session_results"), 2024, live
    )
    deliver(
        "session_results", lambda df: results.forecast_from_qualifying(df, 2024, live)
    )
    training_sql = """-- uses: qualifying_results, race_pace
        SELECT regr_slope(race_laptime_s_mean, coalesce(qtime_s, 0)),
            regr_intercept(race_laptime_s_mean, coalesce(qtime_s, 0))
        FROM qualifying_results JOIN race_pace USING (seasonyear, eventname, driver) WHERE seasonyear < 2024"""
    ((slope, intercept),) = expected(training_sql)
    forecasts_sql = f"""-- uses: qualifying_results
        SELECT seasonyear, eventname, driver, qtime_s, {intercept} + {slope} * coalesce(qtime_s, 0)
        FROM qualifying_results WHERE seasonyear >= 2024"""
    assert_rows_equal(live.pace_forecasts.read(), expected(forecasts_sql))
