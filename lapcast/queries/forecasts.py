"""Queries for forecasts, prediction run history and backtests."""

from pyspark.sql import DataFrame, SparkSession

from lapcast.models.baseline import QUESTION_KEY, baseline_columns, walk_forward
from lapcast.models.examples import RACE_PACE, TARGETS, resolve_requests
from lapcast.models.metrics import accuracy_by_day
from lapcast.plans import predict
from lapcast.plans.backtest import replay_model_selection
from lapcast.plans.end_to_end import ingest_transform_predict
from lapcast.queries.snapshot import SEASONS, Snapshot
from lapcast.runtime import checkpoint
from lapcast.schemas import ENTRANT_KEY, EVENT_KEY

_FORECAST_COLUMNS = [*ENTRANT_KEY, f"predicted_{RACE_PACE}", "predicted_rank"]


def run_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast race pace for the latest race using the best of six model variants."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake()
    lake.features.replace(snapshot.feature_rows())
    predictions = predict.predict_race(lake, RACE_PACE)
    return predictions.select(
        *_FORECAST_COLUMNS,
        "target_column",
        "race",
        "best_model",
        "best_model_r2",
        "base_model_r2",
    )


def raw_to_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Run ingest, transform and a baseline forecast of the latest race, starting from an empty lake."""
    snapshot = Snapshot(spark, folder)
    forecast = ingest_transform_predict(snapshot.ingest(snapshot.new_lake()), RACE_PACE)
    return forecast.select(*_FORECAST_COLUMNS, "feature_rows", "training_rows")


def resolve_target_races(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each prediction request to a race and report whether the request is valid."""
    snapshot = Snapshot(spark, folder)
    races = snapshot.feature_rows([*EVENT_KEY, "eventdate"])
    return resolve_requests(snapshot.read("prediction_requests"), races).drop(
        "requested_at"
    )


def answer_prediction_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return baseline predictions for every valid request, each trained on the history up to its race."""
    snapshot = Snapshot(spark, folder)
    _, predictions = predict.predict_for_requests(
        snapshot.features(baseline_columns(TARGETS)),
        snapshot.read("prediction_requests"),
    )
    return predictions.select(
        *QUESTION_KEY, "driver", "training_rows", "predicted", "predicted_rank"
    )


def store_prediction_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Store the predictions of ``answer_prediction_requests`` as runs and return the run history."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake()
    predict.store_request_predictions(
        lake,
        snapshot.features(baseline_columns(TARGETS)),
        snapshot.read("prediction_requests"),
    )
    run_columns = [
        "run_timestamp",
        "race",
        "best_model",
        "top_feature",
        "importance",
        "prediction_rows",
        "first_driver",
    ]
    return predict.load_run_history(lake).select(*QUESTION_KEY, *run_columns)


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the baseline on every historical race, returning predicted and actual race pace."""
    return walk_forward(
        Snapshot(spark, folder).features(baseline_columns([RACE_PACE])), RACE_PACE
    )


def backtest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the accuracy metrics of ``walk_forward_backtest`` per race day."""
    return accuracy_by_day(checkpoint(walk_forward_backtest(spark, folder)))


def backtest_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Report which of the six variants is selected, and how each performs, per race day of the latest season."""
    return replay_model_selection(
        Snapshot(spark, folder).features(), max(SEASONS), RACE_PACE
    )
