"""Table definitions for the raw, transformed and predictions layers of the data lake."""

from pyspark.sql import SparkSession

from lapcast import schemas
from lapcast.operators.features import FEATURES_SCHEMA
from lapcast.schemas import (
    BIGINT,
    DOUBLE,
    ENTRANT_KEY,
    EVENT,
    EVENT_KEY,
    INT,
    SESSION_KEY,
    STRING,
    build_schema,
)
from lapcast.sources.table import Table

RUN = build_schema(EVENT, target_column=STRING, run_timestamp=STRING)
RUN_KEY = RUN.names
PREDICTIONS = build_schema(RUN, driver=STRING, predicted=DOUBLE, predicted_rank=INT)
TOP_FEATURES = build_schema(
    RUN, model_variant=STRING, feature=STRING, importance=DOUBLE, importance_rank=INT
)
RUN_METADATA = build_schema(
    RUN,
    race=STRING,
    best_model=STRING,
    best_model_r2=DOUBLE,
    base_model_r2=DOUBLE,
    training_rows=BIGINT,
)


class Lake:
    """The data lake tables under ``root``, which can be any Hadoop-compatible URI and does not have to exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        session_options = {"key": SESSION_KEY, "grows": True, "counted": True}
        self.schedule = Table(
            spark, f"{root}/raw/schedule", schemas.SCHEDULE, EVENT_KEY, by_season=False
        )
        self.laps = Table(
            spark, f"{root}/raw/laps", schemas.STORED_LAPS, **session_options
        )
        self.quarantined_laps = Table(
            spark,
            f"{root}/raw/quarantined_laps",
            schemas.STORED_LAPS,
            SESSION_KEY,
            grows=True,
        )
        self.results = Table(
            spark, f"{root}/raw/results", schemas.SESSION_RESULTS, **session_options
        )
        self.session_info = Table(
            spark,
            f"{root}/raw/session_info",
            schemas.SESSION_RECORDS,
            **session_options,
        )
        self.features = Table(
            spark, f"{root}/transformed/features", FEATURES_SCHEMA, ENTRANT_KEY
        )
        self.predictions = Table(
            spark, f"{root}/predictions/predictions", PREDICTIONS, RUN_KEY
        )
        self.top_features = Table(
            spark, f"{root}/predictions/top_features", TOP_FEATURES, RUN_KEY
        )
        self.run_metadata = Table(
            spark,
            f"{root}/predictions/metadata",
            RUN_METADATA,
            RUN_KEY,
            file_format="json",
        )
