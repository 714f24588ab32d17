from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lapcast.operators.inventory import build_file_inventory
from lapcast.operators.skew import MAX_BROADCAST_BYTES
from lapcast.plans.ingest import Ingest
from lapcast.plans.store_ingest import ingest_into_store
from lapcast.runtime import session_settings
from lapcast.schemas import LAKE_FILES, LANDED_TABLES, LAPS, SESSION
from lapcast.sources.folder import Folder
from lapcast.sources.lake import Lake
from lapcast.sources.landing import Landing
from lapcast.sources.session_info import explode_session_leaves
from lapcast.sources.table import Table
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_df,
    physical_plan,
    to_tuples,
)

AS_OF = datetime(2024, 6, 1)


def make_calendar_event(season: int, event_name: str, month: int, **overrides) -> dict:
    slots = {
        "session1": "Practice 1",
        "session2": "Race",
        "session3": "None",
        "session4": "None",
        "session5": "None",
    }
    start_times = {
        "session1dateutc": datetime(season, month, 1),
        "session2dateutc": datetime(season, month, 3),
    }
    return {
        "seasonyear": season,
        "eventname": event_name,
        **slots,
        **start_times,
        **overrides,
    }


def of(season: int, event_name: str, session: str, **values) -> dict:
    return {"seasonyear": season, "eventname": event_name, "session": session, **values}


def write_landed_tables(folder: Path, **tables: list[dict]) -> None:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(LANDED_TABLES[name], rows), folder / f"{name}.parquet"
        )


RESULT_ROWS = [
    of(2023, "Vale", "Race", abbreviation="AAA"),
    of(2023, "Vale", "Practice 1", abbreviation="AAA"),
]


@pytest.fixture
def ingest(spark, tmp_path, lake) -> Ingest:
    """Build an ingest with one 2022 event and two 2023 events whose names share a slug.

    The 2024 season has only a testing event and a future event.
    """
    past_events = [(2022, "Old"), (2023, "Vale"), (2023, "Vale."), (2024, "Shakedown")]
    write_landed_tables(
        tmp_path,
        event_calendar=[
            *(make_calendar_event(season, name, 3) for season, name in past_events[:3]),
            make_calendar_event(2024, "Shakedown", 2, eventformat="testing"),
            make_calendar_event(2024, "Future", 6),
        ],
        laps=[
            of(*event, session, driver="AAA")
            for event in past_events
            for session in ("Practice 1", "Race", "Race")
        ],
        session_results=RESULT_ROWS,
        session_info=[
            of(2023, "Vale", "Race", payload='{"A": {"B": 1}}'),
            of(2023, "Vale.", "Race", payload='{"A"'),
        ],
    )
    return Ingest(Landing(spark, str(tmp_path)), lake, [2022, 2023, 2024], AS_OF)


def run_ingest_report(ingest: Ingest) -> set[tuple]:
    return set(
        to_tuples(
            ingest.run().select("eventname", "session", "kind", "rows_stored", "status")
        )
    )


def test_run_ingests_open_sessions_and_skips_complete_sessions(ingest, tmp_path):
    assert run_ingest_report(ingest) == {
        ("Vale", "Practice 1", "laps", 1, "stored"),
        ("Vale", "Race", "laps", 2, "stored"),
        ("Vale", "Race", "results", 1, "stored"),
        ("Vale", "Race", "session_info", 1, "stored"),
        ("Vale.", "Practice 1", "laps", 1, "stored"),
        ("Vale.", "Race", "laps", 2, "stored"),
        ("Vale.", "Race", "results", 0, "empty"),
        ("Vale.", "Race", "session_info", 0, "failed"),
    }
    assert_rows_equal(
        explode_session_leaves(ingest.lake.session_info.read()),
        [(2023, "Vale", "Race", "ab", "1")],
    )

    write_landed_tables(
        tmp_path,
        session_results=[
            *RESULT_ROWS,
            *RESULT_ROWS,
            of(2023, "Vale.", "Race", abbreviation="AAA"),
        ],
    )
    assert run_ingest_report(ingest) == {
        ("Vale.", "Race", "laps", 2, "stored"),
        ("Vale.", "Race", "results", 1, "stored"),
        ("Vale.", "Race", "session_info", 0, "failed"),
    }
    assert (ingest.lake.laps.read().count(), ingest.lake.results.read().count()) == (
        6,
        2,
    )
    assert_rows_equal(
        ingest.open_sessions().select("eventname", "needs_results"),
        [("Old", False), ("Old", True)],
    )


def test_undeclared_columns_are_preserved_and_rerun_does_not_read_or_write_lap_files(
    ingest,
):
    landed_laps = pq.read_table(ingest.landing.path("laps"))
    pq.write_table(
        landed_laps.append_column("Tyre Life", pa.array([4] * len(landed_laps))),
        ingest.landing.path("laps"),
    )
    ingest.run()
    assert_rows_equal(ingest.lake.laps.read().select("tyre_life").distinct(), [(4,)])

    files = set(Path(ingest.lake.laps.path).glob("load-id=*/*/*/*.parquet"))
    for file in files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"not Parquet")
    assert ("Vale.", "Race", "laps", 2, "stored") in run_ingest_report(ingest)
    assert (
        set(Path(ingest.lake.laps.path).glob("load-id=*/*/*/*.parquet"))
        == files
        != set()
    )


def test_store_ingest_writes_one_file_per_path_and_isolates_failures(ingest, tmp_path):
    root = tmp_path / "a store"
    race_prefix, practice_prefix = (
        f"raw/2023/vale/{name}/2023_vale_{name}" for name in ("race", "practice_1")
    )
    (root / f"{practice_prefix}_laps.parquet").mkdir(parents=True)
    (root / race_prefix).parent.mkdir()
    for name in (f"{race_prefix}_laps.parquet", "raw/.marker"):
        (root / name).touch()

    def run_store_ingest() -> set[tuple]:
        return set(
            to_tuples(ingest_into_store(ingest.landing, str(root), [2023], AS_OF))
        )

    files = [f"{race_prefix}_laps.parquet", f"{race_prefix}_results.parquet"]
    marker_row = ("raw/.marker", "kept", None, "stray")
    assert run_store_ingest() == {
        (files[0], "replaced", 4, None),
        (files[1], "added", 1, None),
        marker_row,
    }
    (root / f"{practice_prefix}_laps.parquet").rmdir()
    unchanged_rows = {(file, "kept", None, None) for file in files}
    assert run_store_ingest() == {
        *unchanged_rows,
        marker_row,
        (f"{practice_prefix}_laps.parquet", "added", 2, None),
    }


def test_task_writes_to_mounted_store_match_hadoop_client_writes(
    spark, ingest, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "mount", None, raising=False)
        expected = to_tuples(
            ingest_into_store(ingest.landing, str(tmp_path / "other"), [2023], AS_OF)
        )
    for method_name in ("walk", "publish"):
        monkeypatch.delattr(Folder, method_name)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_rows_equal(
            ingest_into_store(ingest.landing, str(tmp_path / "mounted"), [2023], AS_OF),
            expected,
        )

    assert len(expected) == 3
    for path, *_ in expected:
        mounted_df, hadoop_df = (
            spark.read.parquet(str(tmp_path / store / path))
            for store in ("mounted", "other")
        )
        assert mounted_df.dtypes == hadoop_df.dtypes
        assert_rows_equal(mounted_df, hadoop_df)


def test_ingest_is_noop_when_lake_is_complete(spark, ingest):
    folders = [
        f"raw/{event}/{session}"
        for event in ("2022/old", "2023/vale")
        for session in ("practice_1", "race")
    ]
    paths = [
        {"path": f"{folder}/x_{kind}.parquet"}
        for folder in folders
        for kind in ("laps", "results")
    ]
    ingest_with_listing = replace(
        ingest, listing=make_df(spark, LAKE_FILES, paths, modified_at=AS_OF)
    )
    assert run_ingest_report(ingest_with_listing) == set()
    assert ingest_with_listing.backfill().isEmpty()
    assert ingest_with_listing.lake.laps.read().isEmpty()


def test_resumed_run_matches_uninterrupted_run(spark, ingest, tmp_path):
    uninterrupted = replace(ingest, lake=Lake(spark, str(tmp_path / "whole")))
    uninterrupted.refresh_schedule()
    uninterrupted.catch_up()

    ingest.refresh_schedule()
    ingest.catch_up(["session_info", "laps"])
    uncommitted_df = ingest.landing.read("session_results").selectExpr(
        "*", "0 AS `key-bucket`"
    )
    uncommitted_df.write.parquet(
        f"{ingest.lake.results.path}/load-id=x0",
        partitionBy=["seasonyear", "key-bucket"],
    )
    assert {row.session for row in ingest.catch_up().collect()} == {"Race"}
    for name in ("laps", "results", "session_info"):
        assert_rows_equal(
            getattr(ingest.lake, name).read(), getattr(uninterrupted.lake, name).read()
        )


def test_refresh_schedule_drops_unconfigured_seasons(ingest):
    assert ingest.refresh_schedule().count() == 10
    schedule_df = replace(ingest, seasons=[2022]).refresh_schedule()
    assert_rows_equal(
        schedule_df.select("session", "schedule_order"),
        [("Practice 1", 1), ("Race", 2)],
    )


def test_calendar_column_names_are_normalized_and_collisions_raise(ingest):
    path = ingest.landing.path("event_calendar")
    calendar = pq.read_table(path)
    pq.write_table(
        calendar.rename_columns(
            {"eventname": "Event.Name", "seasonyear": "SeasonYear"}
        ),
        path,
    )
    assert ingest.refresh_schedule().filter("eventname = 'Old'").count() == 2
    pq.write_table(calendar.rename_columns({"country": "Event-Name"}), path)
    with pytest.raises(ValueError, match="eventname"):
        ingest.refresh_schedule()


def test_stored_laps_match_landed_laps(messy, lake):
    ingest = messy.ingest(lake)
    ingest.refresh_schedule()
    sessions_df = ingest.catch_up(["laps"])
    landed_df = messy.read("laps").join(
        sessions_df, ["seasonyear", "eventname", "session"], "left_semi"
    )
    stored_df = lake.laps.read().select(*LAPS.names)
    assert stored_df.count() == landed_df.count() > 0
    assert stored_df.exceptAll(landed_df).isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_initial_load_streams_laps_when_session_list_is_too_large_to_broadcast(
    ingest, lap_writes
):
    ingest.refresh_schedule()
    ingest.catch_up(["laps"])
    assert lap_writes == ["streamed"]


@pytest.mark.usefixtures("as_if_large")
def test_laps_are_not_shuffled_when_large_session_list_excludes_few_sessions(
    spark, lake, tmp_path, monkeypatch
):
    races = [
        {"seasonyear": 2023, "eventname": f"Vale {number}", "session": "Race"}
        for number in range(40)
    ]
    landed_rows = [*races, *races[:5], races[0] | {"session": None}]
    pq.write_table(make_arrow_table(LAPS, landed_rows), tmp_path / "laps.parquet")
    appended_dfs = []
    monkeypatch.setattr(Table, "append", lambda _, df: appended_dfs.append(df))
    with session_settings(spark, {MAX_BROADCAST_BYTES: "500"}):
        Ingest(Landing(spark, str(tmp_path)), lake, [2023], AS_OF).store(
            make_df(spark, SESSION, races[2:]), ["laps"]
        )
    (laps_df,) = appended_dfs
    assert "Exchange hashpartitioning" not in physical_plan(laps_df)
    assert_rows_equal(
        laps_df.select(*SESSION.names), make_df(spark, SESSION, races[2:] + races[2:5])
    )


@pytest.mark.usefixtures("as_if_large")
def test_resumed_ingest_streams_remaining_laps(ingest, lap_writes):
    ingest.refresh_schedule()
    sessions_df = ingest.open_sessions()
    ingest.store(sessions_df.filter("session = 'Race'"), ["laps"])
    ingest.catch_up(["laps"])
    assert lap_writes == ["streamed", "streamed"]
    expected_df = ingest.landing.read("laps").join(
        sessions_df, ["seasonyear", "eventname", "session"], "left_semi"
    )
    assert_rows_equal(ingest.lake.laps.read().select(*expected_df.columns), expected_df)


@pytest.mark.usefixtures("as_if_large")
def test_resumed_ingest_adds_tasks_instead_of_sorting_laps_for_very_large_session_list(
    ingest, lap_writes, monkeypatch
):
    ingest.refresh_schedule()
    sessions_df = ingest.open_sessions()
    ingest.store(sessions_df.filter("session = 'Race'"), ["laps"])
    monkeypatch.setattr("lapcast.operators.skew.MAX_HASHED_BYTES", 20)
    ingest.catch_up(["laps"])
    assert lap_writes == ["streamed", "streamed"]
    expected_df = ingest.landing.read("laps").join(
        sessions_df, SESSION.names, "left_semi"
    )
    assert_rows_equal(ingest.lake.laps.read().select(*expected_df.columns), expected_df)


def test_file_inventory_supports_custom_layout_and_strict_mode(spark):
    listing_df = make_df(
        spark,
        LAKE_FILES,
        [{"path": "v2.0/2023/vale/race/a.orc"}, {"path": "v2.0/23/vale/race/a.orc"}],
    )
    layout = {"prefix": "v2.0/", "endings": {"laps": ".orc"}}
    assert_rows_equal(
        build_file_inventory(listing_df, **layout).select("valid", "session"),
        [(True, "Race"), (False, None)],
    )
    with pytest.raises(ValueError, match="v2.0/23/"):
        build_file_inventory(listing_df, **layout, strict=True)
