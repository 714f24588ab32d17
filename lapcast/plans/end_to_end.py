"""End-to-end pipeline. Each stage reads only the previous stage's stored output, so it can be rerun independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapcast.models.examples import RACE_PACE, validate_targets
from lapcast.plans.ingest import TIMING_KINDS, Ingest
from lapcast.plans.predict import predict_race_with_baseline
from lapcast.plans.transform import rebuild_features


def ingest_transform_predict(ingest: Ingest, target: str = RACE_PACE) -> DataFrame:
    """Ingest missing timing data, rebuild the feature table and forecast the latest race with the baseline model.

    Returns the stored forecast, with the feature table's row count as ``feature_rows``.
    """
    validate_targets([target])
    ingest.refresh_schedule()
    ingest.catch_up(TIMING_KINDS)
    feature_row_count = rebuild_features(ingest.lake, ingest.as_of)
    forecast_df = predict_race_with_baseline(ingest.lake, target)
    return forecast_df.withColumn(
        "feature_rows", F.lit(feature_row_count).cast("bigint")
    )
