"""Test data splits, feature selection and least squares against dense-matrix reference implementations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapcast.models import examples, selection
from lapcast.models.classifier import with_finish_probability
from lapcast.models.examples import RACE_PACE, Candidates, find_race
from lapcast.models.linear import LeastSquares, LinearModel
from lapcast.models.moments import Moments
from lapcast.models.selection import FeatureScorer, TrainingSet
from lapcast.models.study import LINEAR, Leaderboard, Study, Variant
from lapcast.models.targets import compare_targets
from lapcast.operators.features import FEATURES_SCHEMA
from lapcast.schemas import ENTRANT_KEY
from tests import brute_force
from tests.support import assert_rows_equal, make_df, table, to_tuples

LINEAR_ONLY_LEARNERS = {LINEAR: LeastSquares()}


@pytest.fixture(scope="module")
def study(planted) -> Study:
    return Study(planted, find_race(planted), RACE_PACE)


@pytest.fixture(scope="module")
def dense(planted):
    """Return the feature rows, the candidate feature matrix and the holdout mask."""
    rows, x = brute_force.build_dense_matrix(
        planted.withColumn("held_out", examples.is_holdout())
    )
    return rows, x, rows.held_out


def test_race_split_validates_inputs_and_excludes_post_race_columns_and_future_races(
    planted,
):
    with pytest.raises(ValueError, match="no race"):
        find_race(planted, "track 05 grand prix", 2023)
    race = find_race(planted, "Track 04 Grand Prix", 2023)
    with pytest.raises(ValueError, match="status"):
        examples.split_at_race(planted, race, ["status"])

    split_df = examples.split_at_race(planted, race, ["finished"])
    assert not set(split_df.columns) & set(examples.POST_RACE_COLUMNS)
    expected_roles = [
        (f"Track {n:02d} Grand Prix", "predict" if n == 4 else "train")
        for n in range(6)
    ]
    assert_rows_equal(split_df.select("eventname", "role").distinct(), expected_roles)


def test_holdout_is_one_fifth_of_each_group_regardless_of_partitioning(spark):
    entrants_df = (
        spark.range(20_000)
        .selectExpr("int(2022 + id % 3)", "string(id % 4)", "string(id)")
        .toDF(*ENTRANT_KEY)
    )
    holdout_df = entrants_df.where(examples.is_holdout())
    for _, _, count in to_tuples(holdout_df.groupBy("seasonyear", "eventname").count()):
        assert abs(count - 20_000 / 12 / 5) <= 2 * (20_000 / 12) ** 0.5
    assert_rows_equal(
        entrants_df.repartition(7).where(examples.is_holdout()), holdout_df
    )


@pytest.mark.parametrize("rows", [0, 3, 5, 17])
def test_fold_boundaries_assign_remainder_rows_to_first_folds(rows):
    assert np.diff(examples.fold_boundaries(rows)).tolist() == [
        len(fold) for fold in np.array_split(range(rows), 5)
    ]


def test_pooled_moments_are_numerically_stable_with_large_mean():
    values = np.random.default_rng(0).normal(1e9, 1, (90, 3))
    partial_moments = [
        Moments.unpacked(Moments.of(chunk).packed())
        for chunk in np.split(values, [1, 40])
    ]
    assert Moments.pooled(partial_moments).scatter == pytest.approx(
        np.cov(values.T) * 89, abs=1e-4
    )


def test_f_scores_match_known_values(spark):
    samples = zip([2, 4, 5, 4, 5], [1, 2, 3, 4, 5], [2, 1, 2, 1, 3], strict=True)
    rows = [
        {"points": y, "q1_s": q1, "q2_s": q2, "q3_s": 0.1, "qtime_s": 3 * y}
        for y, q1, q2 in samples
    ]
    features_df = make_df(
        spark, FEATURES_SCHEMA, [*rows, {"eventname": "Unraced"}], eventname="Vale"
    )
    training_df = examples.build_examples(features_df, ["points"]).dropna(
        subset=["target"]
    )
    scorer = FeatureScorer(training_df, Candidates.of(features_df), ["points"])
    ranked_scores = {
        "qtime_s": np.inf,
        "q1_s": 4.5,
        "q2_s": 0.189873,
        "event_vale": 0,
        "event_unraced": 0,
        "q3_s": 0,
    }
    assert_rows_equal(
        scorer.f_scores([TrainingSet("points")]).select("feature", "f_score"),
        ranked_scores.items(),
        1e-5,
    )
    assert scorer.rankings([TrainingSet("points")], 10) == [list(ranked_scores)]


@pytest.mark.usefixtures("as_if_large")
def test_least_squares_on_top_features_handles_duplicate_and_constant_features(
    study, dense
):
    rows, x, holdout_mask = dense
    y = rows[RACE_PACE].dropna()
    top_features = study.best_features(10)
    assert top_features == brute_force.rank_features(x.loc[y.index], y)[:10]
    assert {"qtime_s", "q1_s", "p1_speedst_max", "team_t0"} <= set(top_features)

    feature_cols = [*top_features, "q3_s"]
    y_train = y[~holdout_mask]
    model = study.fit(LeastSquares(), feature_cols)
    x_scored = x.loc[
        rows[RACE_PACE].notna() | (rows.eventdate == rows.eventdate.max()), feature_cols
    ]
    expected = brute_force.fit_least_squares(
        x.loc[y_train.index, feature_cols], y_train
    )(x_scored)
    predictions_df = model.predict(study.examples).select(*ENTRANT_KEY, "predicted")
    assert_rows_equal(
        predictions_df,
        [(*key, value) for key, value in zip(x_scored.index, expected, strict=True)],
    )
    weights = dict(zip(feature_cols, model.coefficients, strict=True))
    assert (weights["q3_s"], weights["qtime_s"]) == (0, pytest.approx(weights["q1_s"]))


def test_linear_tune_k_matches_refitting_each_fold(study, dense):
    rows, x, _ = dense
    y = rows[RACE_PACE].dropna()
    k_values = [*range(1, 31), 500]
    expected_scores = brute_force.cross_validate(x.loc[y.index], y, k_values)
    best_k = k_values[np.argmax(expected_scores)]
    expected_curve = [
        (LINEAR, k, score, k == best_k)
        for k, score in zip(k_values, expected_scores, strict=True)
    ]
    assert_rows_equal(
        study.tune_k(LINEAR_ONLY_LEARNERS, k_values), expected_curve, tolerance=1e-7
    )


def test_leaderboard_reports_holdout_metrics_and_coefficient_importances(study, dense):
    rows, x, holdout_mask = dense
    y = rows[RACE_PACE].dropna()
    y_train = y[~holdout_mask]
    y_holdout = y[holdout_mask]
    feature_sets = {
        "planted": ["team_t0", "qtime_s", "p1_speedst_max"],
        "base_feature": ["qtime_s"],
    }
    scores, importances = [], []
    for rank, (name, feature_cols) in enumerate(feature_sets.items(), 1):
        model = brute_force.fit_least_squares(
            x.loc[y_train.index, feature_cols], y_train
        )
        y_pred, variant = (
            model(x.loc[y_holdout.index, feature_cols]),
            f"Linear Regression (Raw) - {name}",
        )
        metrics = (y_pred - y_holdout).abs().mean(), brute_force.r_squared(
            y_holdout, y_pred
        )
        scores.append((variant, *metrics, len(feature_cols), rank))
        coefficients = model(np.eye(len(feature_cols))) - model(
            np.zeros(len(feature_cols))
        )
        importances += [
            (variant, feature, coefficients[i], i + 1)
            for i, feature in enumerate(feature_cols)
        ]

    leaderboard = study.compare(LINEAR_ONLY_LEARNERS, feature_sets)
    assert_rows_equal(leaderboard.table(), scores)
    assert_rows_equal(leaderboard.top_features(), importances)
    assert leaderboard.base_r2 == pytest.approx(scores[1][2])


def test_compare_targets_uses_separate_folds_per_target(planted, dense):
    rows, x, _ = dense
    expected = [("points", 640, None, None), ("race_time_s", 0, None, None)]
    for target in (RACE_PACE, "finished"):
        y = rows[target].dropna().astype(float)
        scores = [
            brute_force.cross_validate(features.loc[y.index], y, [10])[0]
            for features in (x[["qtime_s"]], x)
        ]
        expected.append((target, len(y), *scores))
    assert_rows_equal(
        compare_targets(planted, find_race(planted), [row[0] for row in expected]),
        expected,
        tolerance=1e-7,
    )


def test_forward_selection_adds_best_feature_and_skips_duplicates(study, dense):
    rows, x, _ = dense
    y = rows[RACE_PACE].dropna()

    def compute_r2(feature_cols: list[str]) -> float:
        x_subset = x.loc[y.index, feature_cols]
        return brute_force.r_squared(
            y, brute_force.fit_least_squares(x_subset, y)(x_subset)
        )

    selected, expected = [], []
    for step in range(1, 5):
        r2_scores = {
            name: compute_r2([*selected, name])
            for name in study.candidates.numeric
            if name not in selected
        }
        selected.append(
            max(reversed(r2_scores), key=lambda name: round(r2_scores[name], 10))
        )
        expected.append((step, selected[-1], r2_scores[selected[-1]]))
    assert selected[:2] == ["qtime_s", "p1_speedst_max"]

    training_df = study.examples.where("role != 'predict'")
    assert_rows_equal(
        selection.forward_selection(training_df, study.candidates.numeric, max_steps=4),
        expected,
    )
    assert (
        selection.forward_selection(training_df, ["q1_s", "q3_s", "qtime_s"]).count()
        == 1
    )
    assert selection.forward_selection(
        training_df.withColumn("target", F.lit(0.1)), ["qtime_s"]
    ).isEmpty()


def test_top_features_rank_by_signed_importance(spark):
    model = LinearModel(["a", "b", "d", "c"], [0.5, -9.0, 0.1, 0.1], 0.0, 1)
    top_features_df = Leaderboard(
        spark, [Variant("line", "any", model, None, None)]
    ).top_features(3)
    assert_rows_equal(
        top_features_df,
        [("line", "a", 0.5, 1), ("line", "c", 0.1, 2), ("line", "d", 0.1, 3)],
    )


def test_finish_probabilities_are_calibrated_with_auc_comparable_to_grid_position(
    planted,
):
    split_df = examples.with_holdout(
        examples.split_at_race(planted, find_race(planted), ["finished"])
    )
    scored = with_finish_probability(split_df).toPandas()
    train = scored[scored.role == "fit"]
    holdout = scored[scored.role == "holdout"]

    def compute_auc(score) -> float:
        margins = np.subtract.outer(
            score[holdout.target == 1].to_numpy(), score[holdout.target == 0].to_numpy()
        )
        return np.mean(np.sign(margins) + 1) / 2

    assert scored.finish_probability.between(0, 1).all()
    assert train.finish_probability.mean() == pytest.approx(
        train.target.mean(), abs=0.005
    )
    assert (
        compute_auc(holdout.finish_probability)
        > compute_auc(-holdout.startingposition) - 0.03
    )
    single_class_df = with_finish_probability(split_df.withColumn("target", F.lit(1.0)))
    assert_rows_equal(single_class_df.select("finish_probability").distinct(), [(1.0,)])
