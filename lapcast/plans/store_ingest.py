"""Ingestion into a file store that is shared with other tools and holds one Parquet file per session and kind."""

import logging
import uuid
from collections.abc import Sequence
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapcast.functions.names import quoted
from lapcast.operators import inventory
from lapcast.operators.schedule import get_scheduled_sessions, unpivot_calendar
from lapcast.operators.skew import prepare_join_side
from lapcast.runtime import checkpoint, create_summary_table
from lapcast.schemas import BIGINT, SESSION_KEY, STRING, build_schema
from lapcast.sources import mounted
from lapcast.sources.files import list_files
from lapcast.sources.folder import Folder, escape_glob
from lapcast.sources.landing import Landing

_LANDING_TABLE_BY_KIND = {"laps": "laps", "results": "session_results"}
# Staged files are identified by a hash of their path. No stored column name has a hyphen, so these can't collide.
_FILE_PATH, _FILE_ID = "file-path", "file-id"


def ingest_into_store(
    landing: Landing, root: str, seasons: Sequence[int], as_of: datetime
) -> DataFrame:
    """Write missing laps and results for the latest incomplete season to the store at ``root``, then audit the store.

    Pending work is derived from the store's file listing; a missing root is treated as an empty store. A file that
    fails to publish is logged and stays pending. Returns every file's ``path``, its ``action`` (kept, replaced or
    added), the ``rows_stored`` read back from it if it was written, and any ``problem`` found by the audit.
    """
    spark = landing.spark
    store = Folder(landing.spark, root)
    sessions_df = checkpoint(
        get_scheduled_sessions(
            unpivot_calendar(landing.read_whole("event_calendar"), seasons)
        )
    )
    files_before_df = list_files(spark, root)
    pending_df = inventory.filter_latest_season(
        inventory.open_sessions(
            inventory.flag_session_completeness(sessions_df, files_before_df), as_of
        )
    )
    lap_files_df = _write_files(store, landing, "laps", pending_df)
    result_files_df = _write_files(
        store, landing, "results", pending_df.filter(inventory.expects_results())
    )

    files_after_df = list_files(spark, root)
    problems_df = inventory.audit_lake_files(sessions_df, files_after_df).filter(
        "problem != 'superseded'"
    )
    action_expr = "CASE WHEN rows_stored IS NULL THEN 'kept' WHEN existed THEN 'replaced' ELSE 'added' END AS action"
    return (
        files_after_df.join(
            files_before_df.selectExpr("path", "true AS existed"), "path", "left"
        )
        .join(lap_files_df.union(result_files_df), "path", "left")
        .join(problems_df, "path", "left")
        .selectExpr("path", action_expr, "rows_stored", "problem")
    )


def _write_files(
    store: Folder, landing: Landing, kind: str, sessions_df: DataFrame
) -> DataFrame:
    """Write all files of one kind in a single job. Returns the ``path`` and ``rows_stored`` of each published file.

    Each file needs a single writer, so this is the only place where a mass-entry session isn't split across tasks.
    Its rows are streamed instead.
    """
    files_df = prepare_join_side(
        sessions_df.select(*SESSION_KEY, inventory.session_file(kind).alias("path"))
    )
    landing_df = landing.read_whole(_LANDING_TABLE_BY_KIND[kind])
    records_df = landing_df.join(
        files_df.withColumnRenamed("path", _FILE_PATH), SESSION_KEY
    )
    staging_dir = f"_staging-{uuid.uuid4().hex}"
    try:
        if not (mount := store.mount):
            return _count_rows_per_file(
                landing,
                store,
                _write_through_hadoop(store, staging_dir, records_df, files_df),
            )
        write_status_df = mounted.write_files(
            records_df, _FILE_PATH, mount, staging_dir, landing_df.count()
        )
    finally:
        store.discard(staging_dir)
    for failure in (
        write_status_df.filter("error IS NOT NULL").repartition(1).toLocalIterator()
    ):
        _log_failure(failure.path, failure.error)
    return write_status_df.filter("error IS NULL").drop("error")


def _write_through_hadoop(
    store: Folder, staging_dir: str, records_df: DataFrame, files_df: DataFrame
) -> list[str]:
    """Stage the files with Spark's writer, then move each to its final path. Returns the published paths."""
    records_df = records_df.withColumn(_FILE_ID, F.md5(quoted(_FILE_PATH))).drop(
        _FILE_PATH
    )
    writer = records_df.repartition(quoted(_FILE_ID)).write.option(
        "maxRecordsPerFile", 0
    )
    writer.parquet(f"{store.root}/{staging_dir}", partitionBy=_FILE_ID)
    staged_by_id = {
        name.split("/")[1].partition("=")[2]: name
        for name, _ in store.data_files(staging_dir)
    }
    published_paths = []
    for file_id, path in (
        files_df.select(F.md5("path"), "path").distinct().toLocalIterator()
    ):
        if file_id not in staged_by_id:
            continue
        try:
            store.publish(staged_by_id[file_id], path)
            published_paths.append(path)
        except (OSError, Py4JJavaError) as error:
            _log_failure(path, error)
    return published_paths


def _log_failure(path: str, error: Exception | str) -> None:
    logging.getLogger(__name__).warning("Could not store %s: %s", path, error)


def _count_rows_per_file(
    landing: Landing, store: Folder, paths: Sequence[str]
) -> DataFrame:
    if not paths:
        return create_summary_table(
            landing.spark, [], build_schema(path=STRING, rows_stored=BIGINT)
        )
    df = landing.spark.read.schema("seasonyear int").parquet(
        *(escape_glob(f"{store.root}/{path}") for path in paths)
    )
    # Spark reports the path as a URI. URL decoding is safe because slugs contain no characters it could misinterpret.
    relative_path = F.url_decode(
        F.substring_index("_metadata.file_path", "/", -paths[0].count("/") - 1)
    )
    return df.groupBy(relative_path.alias("path")).agg(
        F.count("*").alias("rows_stored")
    )
