import json
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from lapcast.models.examples import RACE_PACE, TARGETS
from lapcast.models.linear import LeastSquares
from lapcast.models.study import LINEAR, build_feature_sets
from lapcast.models.tree_trials import EnsembleShape
from lapcast.models.trees import TreeEnsemble
from lapcast.plans.predict import (
    predict_race,
    predict_race_with_baseline,
    load_run_history,
)
from lapcast.queries.forecasts import raw_to_forecast
from tests.support import assert_rows_equal

RUN_AT = datetime(2024, 3, 10, 2, 30, 5)
LEARNERS = {
    LINEAR: LeastSquares(),
    "Stump": TreeEnsemble(DecisionTreeRegressor, {"maxDepth": 1}, EnsembleShape(1)),
}


def test_predict_race_uses_best_variant_and_persists_run(planted, lake):
    race = {"race_name": "Track 30 Grand Prix", "race_season": 2023}
    is_race = F.col("eventname") == race["race_name"]
    actual = dict(planted.where(is_race).select("driver", RACE_PACE).dropna().collect())
    outlier_targets = {
        name: F.when(is_race, 1e9).otherwise(F.col(name))
        for name in TARGETS
        if name.startswith("race_")
    }
    lake.features.replace(planted.withColumns(outlier_targets))

    forecast_df = predict_race(
        lake,
        **race,
        learners=LEARNERS,
        sets=build_feature_sets([1, 12]),
        top_n=3,
        run_at=RUN_AT,
    )
    rows = forecast_df.orderBy("predicted_rank").toPandas().set_index("driver")
    predicted = rows[f"predicted_{RACE_PACE}"]
    assert rows.predicted_rank.tolist() == list(range(1, 17))
    assert predicted.is_monotonic_increasing
    assert predicted[list(actual)].to_dict() == pytest.approx(actual, abs=2)

    (metadata,) = (
        json.loads(path.read_text())
        for path in Path(lake.run_metadata.path).rglob("*.json")
    )
    assert (
        metadata["best_model"]
        == "Linear Regression (KBest) - all_features"
        == rows.best_model.iloc[0]
    )
    assert (metadata["race"], metadata["run_timestamp"]) == (
        "Track 30 Grand Prix 2023",
        "20240310_023005",
    )
    assert 0.5 < metadata["base_model_r2"] < 0.95 < metadata["best_model_r2"]
    assert (
        sorted(
            row["count"]
            for row in lake.top_features.read()
            .groupBy("model_variant")
            .count()
            .collect()
        )[-1]
        == 3
    )


def test_runs_are_keyed_by_target_and_timestamp_and_reruns_are_idempotent(
    planted, lake
):
    lake.features.replace(planted)
    runs = [
        ("points", RUN_AT),
        ("points", RUN_AT),
        ("finished", RUN_AT),
        ("points", datetime(2025, 1, 1)),
    ]
    for target, run_at in runs:
        assert predict_race_with_baseline(lake, target, run_at=run_at).count() == 16
    assert_rows_equal(
        load_run_history(lake).select(
            "target_column", "run_timestamp", "top_feature", "prediction_rows"
        ),
        [
            ("points", "20240310_023005", "qtime_s", 16),
            ("finished", "20240310_023005", "qtime_s", 16),
            ("points", "20250101_000000", "qtime_s", 16),
        ],
    )


def test_invalid_requests_and_failed_fits_write_no_predictions(planted, lake):
    with pytest.raises(FileNotFoundError):
        predict_race(lake)
    lake.features.replace(planted)
    with pytest.raises(ValueError, match="status"):
        predict_race(lake, "status")
    with pytest.raises(ValueError, match="no race"):
        predict_race(lake, RACE_PACE, "Track 30 Grand Prix", 2024)
    with pytest.raises(ValueError, match="no rows"):
        predict_race(
            lake, "race_time_s", learners=LEARNERS, sets={"grid": ["startingposition"]}
        )
    assert not lake.predictions.exists()
