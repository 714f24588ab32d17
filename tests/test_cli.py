import shutil

import pytest

from lapcast.cli import main
from lapcast.schemas import LANDED_TABLES, LAPS
from lapcast.sources.landing import Landing
from lapcast.streaming.catalog import STREAMS, Streams
from lapcast.streaming.tables import LiveTables
from tests.support import data_folder, make_df


def test_pipeline_stages_run_end_to_end(spark, lake, tmp_path, capsys):
    path_args = ["--landing", data_folder("sf0.001"), "--lake", lake.root]
    as_of_args = ["--as-of", "2024-10-20"]
    main(["backfill", *path_args, "--seasons", "2024", *as_of_args])
    main(["transform", "--lake", lake.root, *as_of_args])
    main(
        [
            "predict",
            "--lake",
            lake.root,
            "--baseline",
            "--target",
            "points",
            "--output",
            str(tmp_path / "forecast"),
        ]
    )
    main(["runs", "--lake", lake.root])

    assert (
        spark.read.parquet(str(tmp_path / "forecast"))
        .filter("predicted_points IS NOT NULL")
        .count()
        > 0
    )
    assert "Linear Regression (Raw) - base_feature" in capsys.readouterr().out


def test_restarted_stream_processes_only_new_files(spark, lake, tmp_path):
    source_dir = tmp_path / "session_results.parquet"
    source_dir.mkdir()
    shutil.copy(f"{data_folder('sf0.001')}/session_results.parquet", source_dir)
    for _ in range(2):
        main(
            [
                "stream",
                "paired_results",
                "--landing",
                str(tmp_path),
                "--lake",
                lake.root,
            ]
        )

    paired_results = LiveTables(spark, lake.root).paired_results
    assert paired_results.read().count() > 0
    assert len({part.load for part in paired_results.parts()}) == 1
    assert paired_results.obsolete_folders() == []


def test_compaction_preserves_rows_and_prints_merged_folders(spark, lake, capsys):
    laps_df = make_df(spark, LAPS, [{"seasonyear": 2023, "driver": "AAA"}])
    for table in (lake.laps, lake.laps, lake.quarantined_laps):
        table.append(laps_df)
    merged_folders = {
        f"{lake.laps.path}/{part.load}/{part.folder}" for part in lake.laps.parts()
    }
    main(["compact", "--lake", lake.root, "--max-loads", "1"])

    assert {
        folder
        for folder in capsys.readouterr().out.splitlines()
        if "/_row_counts/" not in folder
    } == merged_folders
    assert (len(lake.laps.parts()), lake.laps.read().count()) == (1, 2)


def test_all_streams_can_be_built_once_schedule_is_loaded(spark, messy, lake, tmp_path):
    for name in LANDED_TABLES:
        (tmp_path / f"{name}.parquet").mkdir()
    messy.ingest(lake).refresh_schedule()
    streams = Streams(Landing(spark, str(tmp_path)), lake)
    assert all(build_job(streams).rows.isStreaming for build_job in STREAMS.values())


@pytest.mark.usefixtures("spark")
def test_queries_run_by_name(capsys):
    main(["query", "weekend_bounds", "--landing", data_folder("sf0.001")])
    assert "practice_1_dateutc" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--landing", data_folder("sf0.001")])
