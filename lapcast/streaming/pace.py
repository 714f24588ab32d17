"""Streaming jobs over laps: per-driver metrics and windowed session pace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapcast.functions.times import nanos_to_seconds
from lapcast.operators.pace import speed_aggregates
from lapcast.operators.quality import is_late_arrival
from lapcast.operators.skew import Groups
from lapcast.runtime import checkpoint
from lapcast.schemas import LAP_KEY
from lapcast.streaming.job import StreamJob, read_rows_matching_batch
from lapcast.streaming.tables import WINDOW_KEY, LiveTables


def track_speed_aggregates(laps: DataFrame, live: LiveTables) -> StreamJob:
    """Keep ``speed_aggregates`` equal to the batch aggregation over all laps received so far."""
    return StreamJob(speed_aggregates(laps), live.speed_aggregates.upsert)


def track_pace_windows(
    laps: DataFrame, live: LiveTables, length: str = "5 minutes"
) -> StreamJob:
    """Upsert each session's pace into ``pace_windows``, using tumbling windows over lap start time.

    Late-arriving laps are counted but excluded from the lap time statistics.
    """
    window_start = F.window("lapstartdate", length)["start"].alias("window_start")
    windowed_laps = laps.filter(F.col("lapstartdate").isNotNull()).select(
        *LAP_KEY, window_start, "laptime", is_late_arrival().alias("late")
    )
    valid_laptime = F.expr("IF(NOT late AND laptime > 0, laptime, NULL)")

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*windowed_laps.columns).agg(F.bool_and("new").alias("new"))

    def write_batch(batch: DataFrame) -> None:
        # Recompute the affected windows from deduplicated laps, so duplicates and replayed batches count only once.
        existing_laps = checkpoint(
            read_rows_matching_batch(batch, "window_start", live.windowed_laps)
        )
        combined_laps = batch.withColumn("new", F.lit(True)).unionByName(
            existing_laps.withColumn("new", F.lit(False))
        )
        # Co-locating a window's laps in one task keeps storage compact and pre-aggregates the window to a single row.
        distinct_laps = checkpoint(
            Groups.of_distinct(combined_laps, WINDOW_KEY, deduplicate).rows()
        )
        live.windowed_laps.append(distinct_laps.filter("new").drop("new"))
        laps_by_window = distinct_laps.groupBy(*WINDOW_KEY)
        live.pace_windows.upsert(
            laps_by_window.agg(
                F.count_if(~F.col("late")).alias("on_time_laps"),
                F.count_if("late").alias("late_laps"),
                nanos_to_seconds(F.min(valid_laptime)).alias("best_laptime_s"),
                nanos_to_seconds(F.avg(valid_laptime)).alias("mean_laptime_s"),
            )
        )

    return StreamJob(windowed_laps, write_batch)
