"""Run a job on a data lake, or a predefined query on a folder of landing tables."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lapcast.models.examples import RACE_PACE, TARGETS
from lapcast.plans import corrections, maintenance, predict, transform
from lapcast.plans.end_to_end import ingest_transform_predict
from lapcast.plans.ingest import Ingest
from lapcast.plans.store_ingest import ingest_into_store
from lapcast.queries import features, forecasts, lake, standings, timing, training
from lapcast.runtime import build_session
from lapcast.sources.lake import Lake
from lapcast.sources.landing import Landing
from lapcast.sources.table import Table
from lapcast.streaming.catalog import STREAMS, Streams
from lapcast.streaming.tables import LiveTables

Arguments = argparse.Namespace

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (lake, timing, standings, features, training, forecasts)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

_OPTIONS = {
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "stream": {
        "choices": list(STREAMS),
        "metavar": "STREAM",
        "help": "one of: %(choices)s",
    },
    "--landing": {"required": True, "help": "folder of the landed tables"},
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--seasons": {
        "required": True,
        "type": int,
        "nargs": "+",
        "help": "the years to ingest",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "cut-off time, in UTC unless it has a zone (default: now)",
    },
    "--skip-listed": {
        "action": "store_true",
        "help": "count the files in the landed lake_files table as stored",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "help": "only merge in rows landed from this time on",
    },
    "--root": {
        "required": True,
        "help": "folder tree with a Parquet file per session and kind",
    },
    "--features": {
        "required": True,
        "help": "folder tree of plain Parquet feature files",
    },
    "--target": {
        "choices": TARGETS,
        "default": RACE_PACE,
        "help": "the outcome to predict (default: %(default)s)",
    },
    "--race": {
        "help": "event name; with --season, the race to predict (default: the latest)"
    },
    "--season": {"type": int, "help": "the year of --race"},
    "--baseline": {
        "action": "store_true",
        "help": "use the line on qualifying time instead of comparing models",
    },
    "--every": {
        "help": "keep running with a batch at this interval, such as '1 minute' (default: catch up and stop)"
    },
    "--max-loads": {
        "type": int,
        "default": maintenance.MAX_LOADS,
        "help": "seasons with no more loads are left alone",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
}


def _resolve_as_of(args: Arguments) -> datetime:
    return args.as_of or datetime.now(timezone.utc)


def _build_ingest_job(spark: SparkSession, args: Arguments) -> Ingest:
    landing = Landing(spark, args.landing)
    listing = (
        landing.read("lake_files") if getattr(args, "skip_listed", False) else None
    )
    return Ingest(
        landing, Lake(spark, args.lake), args.seasons, _resolve_as_of(args), listing
    )


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Refresh the schedule and ingest the missing sessions of the latest season that has any."""
    return _build_ingest_job(spark, args).run()


def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Refresh the schedule and ingest the missing sessions of every season."""
    job = _build_ingest_job(spark, args)
    job.refresh_schedule()
    return job.backfill()


def _ingest_store(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the missing sessions to a store with one file per session and kind, and audit the store."""
    return ingest_into_store(
        Landing(spark, args.landing), args.root, args.seasons, _resolve_as_of(args)
    )


def _replace_sessions(spark: SparkSession, args: Arguments) -> DataFrame:
    """Overwrite stored sessions with their re-fetched lap exports."""
    return corrections.replace_sessions(
        Lake(spark, args.lake), Landing(spark, args.landing).read("lap_exports")
    )


def _import_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Import the lap and results files of a legacy lake."""
    target_lake = Lake(spark, args.lake)
    imported_df = corrections.import_lap_files(target_lake, args.root)
    corrections.import_result_files(target_lake, args.root)
    return imported_df


def _transform(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the feature table from the raw layer, or update it incrementally."""
    data_lake = Lake(spark, args.lake)
    if args.since and data_lake.features.exists():
        raw_dfs = (
            data_lake.laps.read(),
            data_lake.results.read(),
            data_lake.schedule.read(required=True),
        )
        transform.update_features(
            data_lake.features, *raw_dfs, _resolve_as_of(args), args.since
        )
    else:
        transform.rebuild_features(data_lake, _resolve_as_of(args))
    return data_lake.features.read().groupBy("seasonyear").count()


def _predict(spark: SparkSession, args: Arguments) -> DataFrame:
    """Forecast a race from the feature table and store the run."""
    job = predict.predict_race_with_baseline if args.baseline else predict.predict_race
    return job(Lake(spark, args.lake), args.target, args.race, args.season).orderBy(
        "predicted_rank"
    )


def _predict_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Forecast a race from externally generated feature files and store the run."""
    scored_df = predict.predict_from_files(
        Lake(spark, args.lake), args.features, args.target, args.race, args.season
    )
    return scored_df.filter("role = 'predict'").orderBy("predicted")


def _run_all(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest, transform and forecast the latest race with the baseline."""
    return ingest_transform_predict(
        _build_ingest_job(spark, args), args.target
    ).orderBy("predicted_rank")


def _runs(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the stored prediction runs."""
    return predict.load_run_history(Lake(spark, args.lake)).orderBy(
        "run_timestamp", ascending=False
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on a landing table backed by a folder of incoming files."""
    streams = Streams(Landing(spark, args.landing), Lake(spark, args.lake), args.as_of)
    job = STREAMS[args.stream](streams)
    checkpoint_dir = streams.progress_folder(args.stream)
    if args.every:
        job.start(checkpoint_dir, args.every).awaitTermination()
    else:
        job.catch_up(checkpoint_dir)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the small files of every table and print the obsolete folders."""
    layers = Lake(spark, args.lake), LiveTables(spark, args.lake)
    tables = [
        table
        for layer in layers
        for table in vars(layer).values()
        if isinstance(table, Table)
    ]
    for folder in maintenance.compact(tables, args.max_loads):
        print(folder)


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query."""
    return QUERIES[args.query](spark, args.landing)


_INGEST_OPTIONS = ["--landing", "--lake", "--seasons", "--as-of", "--output"]
_COMMANDS = {
    "ingest": (_ingest, [*_INGEST_OPTIONS, "--skip-listed"]),
    "backfill": (_backfill, [*_INGEST_OPTIONS, "--skip-listed"]),
    "ingest-store": (
        _ingest_store,
        ["--landing", "--root", "--seasons", "--as-of", "--output"],
    ),
    "replace-sessions": (_replace_sessions, ["--landing", "--lake", "--output"]),
    "import-files": (_import_files, ["--root", "--lake", "--output"]),
    "transform": (_transform, ["--lake", "--as-of", "--since", "--output"]),
    "predict": (
        _predict,
        ["--lake", "--target", "--race", "--season", "--baseline", "--output"],
    ),
    "predict-files": (
        _predict_files,
        ["--features", "--lake", "--target", "--race", "--season", "--output"],
    ),
    "run-all": (_run_all, [*_INGEST_OPTIONS, "--target"]),
    "runs": (_runs, ["--lake", "--output"]),
    "stream": (_stream, ["stream", "--landing", "--lake", "--as-of", "--every"]),
    "compact": (_compact, ["--lake", "--max-loads"]),
    "query": (_query, ["query", "--landing", "--output"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lapcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    result = args.run(build_session(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
