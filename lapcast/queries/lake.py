"""Queries that load and inspect the raw layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapcast.operators import inventory
from lapcast.operators.schedule import get_scheduled_sessions
from lapcast.plans import corrections, history, maintenance
from lapcast.plans.ingest import TIMING_KINDS
from lapcast.queries.snapshot import AS_OF, Snapshot
from lapcast.runtime import checkpoint
from lapcast.schemas import RACE, SESSION_KEY
from lapcast.sources import lap_exports, session_info
from lapcast.sources.lake import Lake


def refresh_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Store the calendar as one row per session, numbered by start time."""
    snapshot = Snapshot(spark, folder)
    return snapshot.ingest(snapshot.new_lake()).refresh_schedule()


def run_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the ``pending_sessions`` and return the status for each session and kind of data."""
    snapshot = Snapshot(spark, folder)
    return snapshot.ingest(snapshot.new_lake(), snapshot.read("lake_files")).run()


def resume_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate failure recovery: stop an ingest after the laps, then resume it from the state of the lake."""
    snapshot = Snapshot(spark, folder)
    interrupted_ingest = snapshot.ingest(snapshot.new_lake())
    schedule = interrupted_ingest.refresh_schedule()
    interrupted_ingest.catch_up(["laps"])

    resumed_ingest = snapshot.ingest(Lake(spark, interrupted_ingest.lake.root))
    pending_df = resumed_ingest.catch_up(TIMING_KINDS).select(
        *SESSION_KEY, F.lit(True).alias("pending_at_restart")
    )
    due_df = inventory.filter_due_sessions(
        get_scheduled_sessions(schedule), AS_OF
    ).select(*SESSION_KEY)
    return (
        resumed_ingest.with_stored_rows(due_df)
        .join(pending_df, SESSION_KEY, "left")
        .fillna(False, ["pending_at_restart"])
    )


def backfill_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill laps and results missing from the file listing, season by season. Return one row per pass."""
    snapshot = Snapshot(spark, folder)
    ingest = snapshot.ingest(snapshot.new_lake(), snapshot.read("lake_files"))
    ingest.refresh_schedule()
    return ingest.backfill(TIMING_KINDS)


def replace_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Store the landed laps, then overwrite sessions that have re-fetched exports. Return one row per stored session."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake()
    lake.laps.replace(snapshot.read("laps"))
    return corrections.replace_sessions(lake, snapshot.read("lap_exports"))


def keep_source_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Evolve the lap schema with undeclared columns from re-fetched exports. Return one row per session and new column."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake()
    lake.laps.replace(snapshot.read("laps"))
    corrections.apply_exports(lake, snapshot.read("lap_exports"))
    return history.undeclared_column_profile(lake.laps)


def compact_lap_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load laps and exports in monthly batches and compact the table. Return read and stored totals per season."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake()
    history.load_by_month(lake, snapshot.read("laps"), snapshot.read("lap_exports"))
    maintenance.compact([lake.laps], max_loads=0)
    return history.season_totals(lake.laps)


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listed session files with the season, event, session and kind parsed from their paths."""
    return inventory.build_file_inventory(Snapshot(spark, folder).read("lake_files"))


def session_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each scheduled session has laps and results in the file listing."""
    snapshot = Snapshot(spark, folder)
    return inventory.flag_session_completeness(
        snapshot.sessions(), snapshot.read("lake_files")
    )


def pending_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sessions the next ingest would fetch: incomplete past sessions in the latest season that has any."""
    return inventory.filter_latest_season(
        inventory.open_sessions(session_completeness(spark, folder), AS_OF)
    )


def storage_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each scheduled session's file path and the number of sessions that map to that path."""
    return inventory.storage_paths(Snapshot(spark, folder).sessions())


def lake_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listed raw files that are unexpected, malformed, unscheduled, empty or superseded."""
    snapshot = Snapshot(spark, folder)
    return inventory.audit_lake_files(snapshot.sessions(), snapshot.read("lake_files"))


def normalize_export_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalized column name for each header field of each export, flagging collisions."""
    return lap_exports.export_headers(Snapshot(spark, folder).read("lap_exports"))


def read_lap_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all text exports into one typed DataFrame of laps."""
    return lap_exports.read_lap_exports(Snapshot(spark, folder).read("lap_exports"))


def lap_export_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exports and lines rejected by ``read_lap_exports``, with the rejection reason."""
    return lap_exports.export_problems(Snapshot(spark, folder).read("lap_exports"))


def _parse_race_records(spark: SparkSession, folder: str) -> DataFrame:
    return session_info.parse_session_info(
        Snapshot(spark, folder).read("session_info").filter(F.col("session") == RACE)
    )


def flatten_session_info(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each race's nested session record into one row per leaf field, with its flattened column name."""
    return session_info.explode_session_leaves(_parse_race_records(spark, folder))


def session_info_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return each race's session record in wide format, with one column per leaf field."""
    return session_info.with_leaf_columns(
        checkpoint(_parse_race_records(spark, folder))
    )


def rejected_session_info(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sessions whose record cannot be flattened, with the rejection reason."""
    records = session_info.parse_session_info(
        Snapshot(spark, folder).read("session_info")
    )
    return session_info.get_rejected_payloads(records)
