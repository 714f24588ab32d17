"""Streaming jobs that ingest laps and re-fetched exports, and monitor file arrivals in the lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapcast.functions.times import seconds_between
from lapcast.operators.inventory import (
    first_arrival_times,
    is_complete,
    expects_results,
    session_folder,
)
from lapcast.operators.schedule import is_testing, get_scheduled_sessions
from lapcast.operators.skew import Groups, prepare_join_side, join_lookup
from lapcast.runtime import checkpoint
from lapcast.schemas import LAP_KEY, SESSION_KEY
from lapcast.sources.lake import Lake
from lapcast.sources.lap_exports import (
    export_versions,
    newest_versions,
    only,
    read_lap_exports,
)
from lapcast.streaming.job import StreamJob, read_rows_matching_batch
from lapcast.streaming.tables import LiveTables


def ingest_laps(laps_df: DataFrame, schedule_df: DataFrame, lake: Lake) -> StreamJob:
    """Deduplicate laps and append them to the lake, quarantining those from unscheduled or testing sessions."""
    valid_sessions_df = prepare_join_side(
        get_scheduled_sessions(schedule_df).filter(~is_testing()).select(*SESSION_KEY)
    )

    def process_batch(batch_df: DataFrame) -> None:
        # A redelivered lap keeps its original landed_at, so only stored laps with the same timestamps need checking.
        stored_df = read_rows_matching_batch(
            batch_df, "landed_at", lake.laps, lake.quarantined_laps
        )
        deduped_df = Groups.of_distinct(batch_df, [*SESSION_KEY, "driver"]).rows()
        new_df = checkpoint(
            join_lookup(
                deduped_df,
                prepare_join_side(stored_df.select(*LAP_KEY)),
                LAP_KEY,
                "left_anti",
            )
        )
        lake.laps.append(
            join_lookup(new_df, valid_sessions_df, SESSION_KEY, "left_semi")
        )
        lake.quarantined_laps.append(
            join_lookup(new_df, valid_sessions_df, SESSION_KEY, "left_anti")
        )

    return StreamJob(laps_df, process_batch)


def summarize_lap_destinations(lake: Lake) -> DataFrame:
    """Summarize ``ingest_laps`` output per session and destination: lap count, driver count and latest arrival time."""
    accepted_df = lake.laps.read().withColumn("destination", F.lit("lake"))
    quarantined_df = lake.quarantined_laps.read().withColumn(
        "destination", F.lit("quarantine")
    )
    return (
        accepted_df.unionByName(quarantined_df, allowMissingColumns=True)
        .groupBy(*SESSION_KEY, "destination")
        .agg(
            F.count("*").alias("laps_stored"),
            F.count_distinct("driver").alias("drivers"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def upsert_latest_exports(exports_df: DataFrame, live_tables: LiveTables) -> StreamJob:
    """Upsert each session's latest non-empty export into ``exported_laps``, regardless of arrival order."""

    def process_batch(batch_df: DataFrame) -> None:
        incoming_df = checkpoint(export_versions(batch_df))
        stored_df = live_tables.export_versions.read_around(incoming_df).join(
            incoming_df, SESSION_KEY, "left_semi"
        )
        latest_df = prepare_join_side(
            newest_versions(incoming_df.unionByName(stored_df))
        )
        live_tables.exported_laps.upsert(read_lap_exports(only(batch_df, latest_df)))
        live_tables.export_versions.upsert(latest_df)

    return StreamJob(exports_df, process_batch)


def track_session_completeness(
    listing_df: DataFrame, schedule_df: DataFrame, live_tables: LiveTables
) -> StreamJob:
    """Record in ``completed_sessions`` when each scheduled session had all its files, and the delay from its start."""
    sessions_df = checkpoint(
        get_scheduled_sessions(schedule_df).withColumn("folder", session_folder())
    )
    completed_at = F.greatest("laps_at", F.when(expects_results(), F.col("results_at")))

    def process_batch(arrivals_df: DataFrame) -> None:
        matched_df = join_lookup(sessions_df, arrivals_df, ["folder"], "inner")
        complete_df = matched_df.filter(
            is_complete(F.col("laps_at").isNotNull(), F.col("results_at").isNotNull())
        )
        delay = seconds_between("sessiondateutc", completed_at)
        live_tables.completed_sessions.upsert(
            complete_df.select(
                *SESSION_KEY, completed_at.alias("completed_at"), delay.alias("delay_s")
            )
        )

    return StreamJob(first_arrival_times(listing_df), process_batch)
