"""Schemas and definitions of the tables maintained by the streaming jobs."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from lapcast.models.linear import LINEAR_MODEL_SCHEMA
from lapcast.operators.pace import METRICS
from lapcast.operators.standings import DRIVER_FORM
from lapcast.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    ENTRANT,
    ENTRANT_KEY,
    EVENT_KEY,
    TIMESTAMP,
    INT,
    LAPS,
    NANOSECONDS,
    SESSION,
    SESSION_KEY,
    STRING,
    build_schema,
)
from lapcast.sources.lap_exports import EXPORTED_COLUMNS
from lapcast.sources.table import Table

WINDOW = build_schema(SESSION, window_start=TIMESTAMP)
WINDOW_KEY = WINDOW.names

SPEED_AGGREGATES = build_schema(
    SESSION, driver=STRING, **dict.fromkeys(METRICS, DOUBLE)
)
WINDOWED_LAPS = build_schema(
    WINDOW, driver=STRING, lapnumber=DOUBLE, laptime=NANOSECONDS, late=BOOLEAN
)
PACE_WINDOWS = build_schema(
    WINDOW,
    on_time_laps=BIGINT,
    late_laps=BIGINT,
    best_laptime_s=DOUBLE,
    mean_laptime_s=DOUBLE,
)
EXPORT_VERSIONS = build_schema(SESSION, landed_at=TIMESTAMP, export_id=BIGINT)
EXPORTED_LAPS = build_schema(
    SESSION,
    line_number=INT,
    export_id=BIGINT,
    **{name: LAPS[name].dataType for name in EXPORTED_COLUMNS},
)
COMPLETED_SESSIONS = build_schema(SESSION, completed_at=TIMESTAMP, delay_s=DOUBLE)
RACE_PLACES = build_schema(
    ENTRANT,
    result_order=BIGINT,
    teamid=STRING,
    finished=BOOLEAN,
    points=DOUBLE,
    finalposition=INT,
)
DRIVER_STANDINGS = build_schema(
    ENTRANT,
    roundnumber=INT,
    teamid=STRING,
    finalposition=INT,
    **dict.fromkeys(DRIVER_FORM, DOUBLE),
)
PAIRED_RESULTS = build_schema(
    ENTRANT,
    qtime_s=DOUBLE,
    teamid=STRING,
    finished=BOOLEAN,
    points=DOUBLE,
    paired_at=TIMESTAMP,
)
PACE_FORECASTS = build_schema(
    ENTRANT, qtime_s=DOUBLE, predicted_race_laptime_s_mean=DOUBLE
)


class LiveTables:
    """Streaming sink tables under ``root/live``, alongside the layers of the ``Lake`` with the same root."""

    def __init__(self, spark: SparkSession, root: str):
        def make_table(
            name: str, schema: StructType, key: list[str], **options
        ) -> Table:
            return Table(spark, f"{root}/live/{name}", schema, key, **options)

        session_bucketing = {"bucket_by": SESSION_KEY}
        driver_season_key = ["seasonyear", "driver"]
        self.speed_aggregates = make_table(
            "speed_aggregates",
            SPEED_AGGREGATES,
            [*SESSION_KEY, "driver"],
            **session_bucketing,
        )
        self.windowed_laps = make_table(
            "windowed_laps", WINDOWED_LAPS, WINDOW_KEY, **session_bucketing
        )
        self.pace_windows = make_table(
            "pace_windows", PACE_WINDOWS, WINDOW_KEY, **session_bucketing
        )
        self.export_versions = make_table(
            "export_versions", EXPORT_VERSIONS, SESSION_KEY
        )
        self.exported_laps = make_table("exported_laps", EXPORTED_LAPS, SESSION_KEY)
        self.completed_sessions = make_table(
            "completed_sessions", COMPLETED_SESSIONS, SESSION_KEY
        )
        self.race_places = make_table(
            "race_places", RACE_PLACES, EVENT_KEY, bucket_by=EVENT_KEY
        )
        self.driver_places = make_table(
            "driver_places", RACE_PLACES, ENTRANT_KEY, bucket_by=driver_season_key
        )
        self.driver_standings = make_table(
            "driver_standings", DRIVER_STANDINGS, driver_season_key
        )
        self.paired_results = make_table(
            "paired_results", PAIRED_RESULTS, ENTRANT_KEY, bucket_by=EVENT_KEY
        )
        self.pace_model = make_table(
            "pace_model", LINEAR_MODEL_SCHEMA, [], by_season=False, file_format="json"
        )
        self.pace_forecasts = make_table(
            "pace_forecasts", PACE_FORECASTS, ENTRANT_KEY, bucket_by=EVENT_KEY
        )
