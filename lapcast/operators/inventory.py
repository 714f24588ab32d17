"""Reconcile an object store listing with the schedule to find stored sessions, due sessions and invalid files.

A listing has the columns ``path``, ``size_bytes`` and ``modified_at``. Session files are stored under
``<prefix><season>/<event slug>/<session slug>/``, and the filename suffix determines their kind.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapcast.functions.names import slug_to_display_name, slugify
from lapcast.functions.times import timestamp_literal
from lapcast.operators.schedule import is_testing
from lapcast.operators.skew import join_lookup
from lapcast.runtime import checkpoint
from lapcast.schemas import CLASSIFIED_SESSIONS, SESSION_KEY

# Raw layer layout for a store with one file per session and kind.
RAW_PREFIX = "raw/"
SCHEDULE_FILE = "schedules.parquet"
FILE_SUFFIXES = {
    "laps": "_laps.parquet",
    "results": "_results.parquet",
    "session_info": "_session_info.parquet",
}

_FOLDER_KEY = ["seasonyear", "event_slug", "session_slug"]


def expects_results() -> Column:
    return F.col("session").isin(CLASSIFIED_SESSIONS)


def is_complete(has_laps: Column, has_results: Column) -> Column:
    """Return whether a session has laps and, if its session type expects them, results."""
    return has_laps & (has_results | ~expects_results())


def session_folder(prefix: str = RAW_PREFIX) -> Column:
    """Build the session's folder path, with a trailing slash."""
    return F.concat(
        F.lit(prefix),
        F.concat_ws("/", "seasonyear", slugify("eventname"), slugify("session")),
        F.lit("/"),
    )


def session_file(kind: str, prefix: str = RAW_PREFIX) -> Column:
    """Build the path of the session's file of the given ``kind``."""
    stem = F.concat_ws("_", "seasonyear", slugify("eventname"), slugify("session"))
    return F.concat(session_folder(prefix), stem, F.lit(FILE_SUFFIXES[kind]))


def _file_kind(endings: Mapping[str, str]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("path").endswith(suffix), kind)
            for kind, suffix in endings.items()
        )
    )


def _relative_path(prefix: str) -> Column:
    return F.substr("path", F.lit(len(prefix) + 1))


def _parse_paths(
    listing: DataFrame, prefix: str, endings: Mapping[str, str]
) -> DataFrame:
    is_valid = _relative_path(prefix).rlike(r"(?s)^[0-9]{4}/[^/]+/[^/]+/.")
    parts = F.col("parts")
    return (
        listing.filter(F.col("path").startswith(prefix))
        .withColumns({"kind": _file_kind(endings), "valid": is_valid})
        .withColumn(
            "parts", F.when(F.col("valid"), F.split(_relative_path(prefix), "/", 4))
        )
        .withColumns(
            {
                "seasonyear": parts[0].cast("int"),
                "event_slug": parts[1],
                "session_slug": parts[2],
                "filename": parts[3],
            }
        )
    )


def build_file_inventory(
    listing: DataFrame,
    prefix: str = RAW_PREFIX,
    endings: Mapping[str, str] = FILE_SUFFIXES,
    strict: bool = False,
) -> DataFrame:
    """Return the listing's session files with their parsed path fields. If ``strict``, raise on a malformed path."""
    files = _parse_paths(listing, prefix, endings).filter(F.col("kind").isNotNull())
    if strict and (malformed := files.filter("NOT valid").select("path").first()):
        raise ValueError(f"Not a session file path: {malformed.path!r}")
    return files.select(
        "path",
        "kind",
        "valid",
        *_FOLDER_KEY,
        "filename",
        slug_to_display_name("event_slug").alias("eventname"),
        slug_to_display_name("session_slug").alias("session"),
    )


def _with_slugs(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        *SESSION_KEY,
        slugify("eventname").alias("event_slug"),
        slugify("session").alias("session_slug"),
    )


def storage_paths(sessions: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """Return each session's lap file path and the number of sessions that would write to that path."""
    paths = _with_slugs(sessions).withColumn("lap_path", session_file("laps", prefix))
    return join_lookup(
        paths,
        paths.groupBy("lap_path").agg(F.count("*").alias("sessions_sharing")),
        ["lap_path"],
    )


def first_arrival_times(listing: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """Return the earliest write times of the lap and results files in each session ``folder``. Supports streaming."""
    folder = F.concat(
        F.lit(prefix), F.regexp_substr(_relative_path(prefix), F.lit("^(?:[^/]*/){3}"))
    )
    return (
        listing.filter(F.col("path").startswith(prefix))
        .withColumns({"folder": folder, "kind": _file_kind(FILE_SUFFIXES)})
        .filter("folder IS NOT NULL AND kind IN ('laps', 'results')")
        .groupBy("folder")
        .agg(
            F.expr("min(modified_at) FILTER (WHERE kind = 'laps') AS laps_at"),
            F.expr("min(modified_at) FILTER (WHERE kind = 'results') AS results_at"),
        )
    )


def flag_session_completeness(
    sessions: DataFrame, listing: DataFrame, prefix: str = RAW_PREFIX
) -> DataFrame:
    """Add flags to ``get_scheduled_sessions`` output showing which files exist in each session's folder."""
    has_laps = F.col("laps_at").isNotNull()
    has_results = F.col("results_at").isNotNull()
    sessions_with_folder = sessions.withColumn("folder", session_folder(prefix))
    return join_lookup(
        sessions_with_folder, first_arrival_times(listing, prefix), ["folder"]
    ).select(
        *sessions.columns,
        has_laps.alias("lap_file_exist"),
        has_results.alias("session_results_exist"),
        is_complete(has_laps, has_results).alias("all_files_exist"),
    )


def filter_due_sessions(sessions: DataFrame, as_of: datetime) -> DataFrame:
    """Keep the sessions expected in the lake: those that started before ``as_of``, excluding testing events."""
    return sessions.filter(
        (F.col("sessiondateutc") < timestamp_literal(as_of)) & ~is_testing()
    )


def open_sessions(completeness: DataFrame, as_of: datetime) -> DataFrame:
    """Return the due but incomplete sessions from ``flag_session_completeness``, with flags for the missing files."""
    due_sessions = filter_due_sessions(completeness, as_of).select(
        *SESSION_KEY,
        "sessiondateutc",
        (~F.col("lap_file_exist")).alias("needs_laps"),
        (expects_results() & ~F.col("session_results_exist")).alias("needs_results"),
    )
    return due_sessions.filter("needs_laps OR needs_results")


def filter_latest_season(sessions: DataFrame) -> DataFrame:
    """Keep only the rows from the latest season present in ``sessions``."""
    sessions = checkpoint(sessions)
    return sessions.filter(
        F.col("seasonyear") == F.lit(sessions.agg(F.max("seasonyear")).first()[0])
    )


def audit_lake_files(
    sessions: DataFrame, listing: DataFrame, prefix: str = RAW_PREFIX
) -> DataFrame:
    """Return the raw-layer files that transforms should skip, each with the first ``problem`` found."""
    files = _parse_paths(
        listing.filter(F.col("path") != prefix + SCHEDULE_FILE), prefix, FILE_SUFFIXES
    )
    scheduled_folders = (
        _with_slugs(sessions)
        .select(*_FOLDER_KEY)
        .distinct()
        .withColumn("scheduled", F.lit(True))
    )
    version = F.struct("modified_at", "path")
    latest_versions = (
        files.filter("valid AND size_bytes != 0")
        .groupBy(*_FOLDER_KEY, "kind")
        .agg(F.max(version).alias("newest"))
    )
    problem = (
        F.when(F.col("kind").isNull(), "stray")
        .when(~F.col("valid"), "malformed")
        .when(F.col("scheduled").isNull(), "unscheduled")
        .when(F.col("size_bytes") == 0, "empty")
        .when(version < F.col("newest"), "superseded")
    )
    return (
        join_lookup(
            join_lookup(files, scheduled_folders, _FOLDER_KEY),
            latest_versions,
            [*_FOLDER_KEY, "kind"],
        )
        .select("path", problem.alias("problem"), "size_bytes")
        .filter(F.col("problem").isNotNull())
    )
