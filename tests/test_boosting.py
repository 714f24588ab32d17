"""Test that batch-trained gradient boosting models match models fitted individually with MLlib."""

from dataclasses import replace

import pytest

from lapcast.models import boosting
from lapcast.models.examples import RaceDay
from lapcast.models.learner import FitSpec
from lapcast.models.study import build_feature_sets
from lapcast.models.tree_trials import EnsembleShape
from lapcast.models.trees import GRADIENT_BOOSTING, BoostedEnsemble
from tests.support import assert_rows_equal


def make_boosted_learner(**params) -> BoostedEnsemble:
    return replace(
        GRADIENT_BOOSTING,
        params={**GRADIENT_BOOSTING.params, **params},
        trial_shape=EnsembleShape(1),
    )


def examples(spark, start: int, end: int):
    """Generate labelled examples with continuous, sparse, low-cardinality and constant features."""
    uniform_expr = "(pmod(xxhash64(id, {}), 1000003) / 1000003D)".format
    feature_exprs = (
        f"{uniform_expr(1)} - 0.5 AS a",
        f"IF({uniform_expr(2)} < 0.3, {uniform_expr(3)}, 0) AS b",
        "double(id % 3) AS c",
        "1D AS flat",
    )
    key_exprs = "2023 AS seasonyear", "'Vale' AS eventname", "string(id) AS driver"
    df = spark.range(start, end).selectExpr("id", *key_exprs, *feature_exprs)
    return df.selectExpr("*", f"90 + 8 * a * c - 5 * b + {uniform_expr(4)} AS target")


def assert_matches_individual_fits(
    spark, learner: BoostedEnsemble, fit_specs: list[FitSpec]
) -> None:
    holdout_df = examples(spark, -200, 0).coalesce(1)
    for fit_spec, batched_model in zip(
        fit_specs, learner.fit_together(fit_specs), strict=True
    ):
        assert_rows_equal(
            *(
                model.predict(holdout_df).select("id", "predicted")
                for model in (batched_model, learner.fit(*fit_spec))
            )
        )


def filter_first_race_days(features_df, num_days: int):
    dates = sorted(
        features_df.filter("seasonyear = 2024")
        .select("eventdate")
        .dropna()
        .distinct()
        .collect()
    )
    return features_df.filter(RaceDay(dates[num_days - 1].eventdate).is_known())


def test_batched_models_match_individual_fits(spark, monkeypatch):
    monkeypatch.setattr(boosting, "STAGES_PER_UPDATE", 2)
    monkeypatch.setattr(boosting, "UPDATES_PER_CHECKPOINT", 2)
    features_by_row_count = {
        1: ["a"],
        20: ["flat"],
        30: ["flat", "a", "b", "c"],
        700: ["a"],
        2500: ["c", "b", "a"],
    }
    fit_specs = [
        FitSpec(examples(spark, 0, row_count), features)
        for row_count, features in features_by_row_count.items()
    ]
    assert_matches_individual_fits(spark, make_boosted_learner(maxIter=7), fit_specs)


def test_distributed_model_with_sampled_thresholds_matches_individual_fit(
    spark, monkeypatch
):
    monkeypatch.setattr(boosting, "MODEL_ROWS_PER_TASK", 12_000)
    assert_matches_individual_fits(
        spark,
        make_boosted_learner(maxIter=3),
        [FitSpec(examples(spark, 0, 45_000), ["a", "b", "c"])],
    )


def test_non_default_hyperparameters_are_applied(spark):
    assert_matches_individual_fits(
        spark,
        make_boosted_learner(maxIter=2, minInstancesPerNode=40),
        [FitSpec(examples(spark, 0, 99), ["a"])],
    )


def test_feature_importances_match_individual_fit(spark):
    learner = make_boosted_learner(maxIter=3)
    fit_spec = FitSpec(examples(spark, 0, 300), ["a", "b", "c", "flat"])
    assert learner.fit_together([fit_spec])[0].importances == pytest.approx(
        learner.fit(*fit_spec).importances
    )
