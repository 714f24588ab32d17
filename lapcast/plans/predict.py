"""Prediction jobs that forecast races from the feature table and persist every run in the predictions layer."""

from collections.abc import Mapping
from datetime import datetime, timezone
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapcast.functions.numbers import nan_to_null
from lapcast.functions.times import to_utc, format_run_timestamp
from lapcast.models.baseline import QUESTION_KEY, answer_questions, baseline_columns
from lapcast.models.examples import (
    BASELINE_INPUT,
    RACE_PACE,
    Race,
    find_race,
    validate_targets,
    resolve_requests,
    split_at_race,
)
from lapcast.models.learner import Learner
from lapcast.models.linear import LeastSquares
from lapcast.models.metrics import with_predicted_rank
from lapcast.models.study import (
    BASE_FEATURE,
    LEARNERS,
    LINEAR,
    FeatureSets,
    Leaderboard,
    Study,
    Variant,
    variant_name,
)
from lapcast.operators.features import FEATURES_SCHEMA
from lapcast.runtime import checkpoint
from lapcast.schemas import DOUBLE, ENTRANT_KEY
from lapcast.sources.files import read_parquet_tree
from lapcast.sources.lake import PREDICTIONS, RUN_KEY, Lake

BASELINE_VARIANT = variant_name(LINEAR, BASE_FEATURE)
# File name suffix of standalone feature files.
FEATURE_FILE_SUFFIX = "transformed_race_data.parquet"


def predict_race(
    lake: Lake,
    target: str = RACE_PACE,
    race_name: str | None = None,
    race_season: int | None = None,
    *,
    learners: Mapping[str, Learner] = LEARNERS,
    sets: FeatureSets | None = None,
    top_n: int = 10,
    run_at: datetime | None = None,
) -> DataFrame:
    """Compare model variants on the history up to a race, forecast it with the best one and store the run.

    Defaults to the latest race if no name and season are given. Returns the stored predictions with the run metadata.
    """
    features_df, race = _load_features_and_race(lake, target, race_name, race_season)
    study = Study(features_df, race, target)
    return _store_forecast(
        lake, race, target, study.examples, study.compare(learners, sets), top_n, run_at
    )


def predict_from_files(
    lake: Lake,
    input_dir: str,
    target: str = RACE_PACE,
    race_name: str | None = None,
    race_season: int | None = None,
    *,
    learners: Mapping[str, Learner] = LEARNERS,
    sets: FeatureSets | None = None,
    top_n: int = 10,
    run_at: datetime | None = None,
) -> DataFrame:
    """Like ``predict_race``, but reads externally written feature files recursively from ``input_dir``.

    Skips unreadable files and raises if none is readable. The run is stored in ``lake``. Returns every row used, with
    its ``role``, ``actual`` and ``predicted`` values, so that the input files can be evaluated too.
    """
    validate_targets([target])
    raw_df = read_parquet_tree(
        lake.spark, input_dir, FEATURE_FILE_SUFFIX, FEATURES_SCHEMA, required=True
    ).select(*FEATURES_SCHEMA.names)
    features_df = checkpoint(
        nan_to_null(
            raw_df,
            [field.name for field in FEATURES_SCHEMA if field.dataType == DOUBLE],
        )
    )
    study = Study(
        features_df, _resolve_dated_race(features_df, race_name, race_season), target
    )
    leaderboard = study.compare(learners, sets)
    _store_forecast(
        lake, study.race, target, study.examples, leaderboard, top_n, run_at
    )
    scored_df = leaderboard.best.model.predict(study.examples).selectExpr(
        *ENTRANT_KEY, "role", "target AS actual", "predicted"
    )
    return scored_df.withColumns(_best_model_metadata(leaderboard))


def predict_race_with_baseline(
    lake: Lake,
    target: str = RACE_PACE,
    race_name: str | None = None,
    race_season: int | None = None,
    *,
    run_at: datetime | None = None,
) -> DataFrame:
    """Like ``predict_race``, but uses only a linear regression on qualifying time, fitted on all training rows."""
    features_df, race = _load_features_and_race(lake, target, race_name, race_season)
    examples_df = split_at_race(
        features_df.select(*baseline_columns([target])), race, [target]
    )
    model = LeastSquares().fit(
        examples_df.filter(F.col("role") == "train"), [BASELINE_INPUT]
    )
    leaderboard = Leaderboard(
        lake.spark, [Variant(BASELINE_VARIANT, BASE_FEATURE, model, mae=None, r2=None)]
    )
    return _store_forecast(
        lake, race, target, examples_df, leaderboard, top_n=1, run_at=run_at
    )


def predict_for_requests(
    features_df: DataFrame, requests_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Run ``answer_questions`` on valid requests, deduplicated by ``QUESTION_KEY`` with the latest request time."""
    valid_df = resolve_requests(requests_df, features_df).filter(
        F.col("status") == "ok"
    )
    deduplicated_df = valid_df.groupBy(*QUESTION_KEY).agg(
        format_run_timestamp(F.max("requested_at")).alias("run_timestamp")
    )
    return answer_questions(features_df, deduplicated_df)


def store_request_predictions(
    lake: Lake, features_df: DataFrame, requests_df: DataFrame
) -> None:
    """Generate baseline predictions for the valid requests and store each forecast as a run."""
    models_df, predictions_df = predict_for_requests(features_df, requests_df)
    top_features_df = models_df.select(
        *RUN_KEY,
        F.lit(BASELINE_VARIANT).alias("model_variant"),
        F.lit(BASELINE_INPUT).alias("feature"),
        F.col("slope").alias("importance"),
        F.lit(1).alias("importance_rank"),
    )
    metadata_df = models_df.select(
        *RUN_KEY, "training_rows", F.lit(BASELINE_VARIANT).alias("best_model")
    )
    store_runs(lake, predictions_df, top_features_df, metadata_df)


def store_runs(
    lake: Lake,
    predictions_df: DataFrame,
    top_features_df: DataFrame,
    metadata_df: DataFrame,
) -> None:
    """Upsert runs by race, target and timestamp. Metadata is written last, so every run it lists is complete."""
    lake.predictions.upsert(predictions_df.select(*PREDICTIONS.names))
    lake.top_features.upsert(top_features_df)
    lake.run_metadata.upsert(
        metadata_df.withColumn("race", F.concat_ws(" ", "eventname", "seasonyear"))
    )


def load_run(
    lake: Lake, season: int, race_name: str, target: str, run_timestamp: str
) -> DataFrame:
    """Load the predictions of one stored run, joined with the run's metadata."""
    key_items = zip(RUN_KEY, (season, race_name, target, run_timestamp), strict=True)
    run_filter = reduce(and_, (F.col(name) == value for name, value in key_items))
    # Safe to broadcast: a run has a single metadata row.
    metadata_df = F.broadcast(lake.run_metadata.read([season]).filter(run_filter))
    predictions_df = (
        lake.predictions.read([season])
        .filter(run_filter)
        .withColumnRenamed("predicted", f"predicted_{target}")
    )
    return predictions_df.join(metadata_df, RUN_KEY)


def load_run_history(lake: Lake) -> DataFrame:
    """Return one row per run with its metadata, the best model's top feature, its row count and top-ranked driver."""
    top_feature_df = lake.top_features.read().filter(F.col("importance_rank") == 1)
    top_feature_df = top_feature_df.selectExpr(
        *RUN_KEY, "model_variant AS best_model", "feature AS top_feature", "importance"
    )
    by_run = lake.predictions.read().groupBy(*RUN_KEY)
    stats_df = by_run.agg(
        F.count("*").alias("prediction_rows"),
        F.min_by("driver", "predicted_rank").alias("first_driver"),
    )
    return (
        lake.run_metadata.read()
        .join(top_feature_df, [*RUN_KEY, "best_model"], "left")
        .join(stats_df, RUN_KEY, "left")
    )


def _load_features_and_race(
    lake: Lake, target: str, race_name: str | None, season: int | None
) -> tuple[DataFrame, Race]:
    validate_targets([target])
    features_df = lake.features.read(required=True)
    return features_df, _resolve_dated_race(features_df, race_name, season)


def _resolve_dated_race(
    features_df: DataFrame, race_name: str | None, season: int | None
) -> Race:
    race = find_race(features_df, race_name, season)
    if race.eventdate is None:
        raise ValueError("The feature table has no dated race to predict")
    return race


def _best_model_metadata(leaderboard: Leaderboard) -> dict[str, Column]:
    return {
        "best_model": F.lit(leaderboard.best.name),
        "best_model_r2": F.lit(leaderboard.best.r2).cast("double"),
        "base_model_r2": F.lit(leaderboard.base_r2).cast("double"),
    }


def _store_forecast(
    lake: Lake,
    race: Race,
    target: str,
    examples_df: DataFrame,
    leaderboard: Leaderboard,
    top_n: int,
    run_at: datetime | None,
) -> DataFrame:
    run_timestamp = to_utc(run_at or datetime.now(timezone.utc)).strftime(
        "%Y%m%d_%H%M%S"
    )
    run_key_values = race.seasonyear, race.eventname, target, run_timestamp
    entrants_df = examples_df.filter(race.is_predicted())
    predictions_df = with_predicted_rank(
        leaderboard.best.model.predict(entrants_df), sized_by=entrants_df
    )
    metadata_df = examples_df.agg(
        F.count_if(race.is_history()).alias("training_rows")
    ).withColumns(_best_model_metadata(leaderboard))
    run_key_cols = {
        name: F.lit(value) for name, value in zip(RUN_KEY, run_key_values, strict=True)
    }
    store_runs(
        lake,
        *(
            df.withColumns(run_key_cols)
            for df in (predictions_df, leaderboard.top_features(top_n), metadata_df)
        ),
    )
    return load_run(lake, *run_key_values)
