"""Test built-in queries with no SQL equivalent against reference implementations on the messy dataset."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from lapcast.models.examples import RACE_PACE, TARGETS
from lapcast.models.study import LEARNERS
from lapcast.models.tree_trials import EnsembleShape
from lapcast.queries import forecasts, lake, training
from lapcast.queries.sql import load_statement
from lapcast.schemas import ENTRANT_KEY, LANDED_TABLES, SESSION_KEY
from tests import brute_force
from tests.support import assert_rows_equal, run_sql, to_tuples


@pytest.fixture(scope="module")
def stated(messy):
    return lambda name: run_sql(load_statement(name), messy.folder)


@pytest.fixture(scope="module")
def history(messy) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the feature rows with an event date, excluding the latest race, and their candidate feature matrix."""
    rows, x = brute_force.build_dense_matrix(
        messy.feature_rows().where("eventdate IS NOT NULL")
    )
    history_mask = (rows.seasonyear != rows.seasonyear.iloc[-1]) | (
        rows.eventname != rows.eventname.iloc[-1]
    )
    return rows[history_mask], x[history_mask]


@pytest.fixture
def few_trees(monkeypatch) -> None:
    """Shrink the tree ensembles for tests that combine many fits. Full-size ensembles are tested individually."""
    for name, overrides in {
        "Random Forest": {"numTrees": 5},
        "Gradient Boosting": {"maxIter": 4},
    }.items():
        small_learner = replace(
            LEARNERS[name],
            params={**LEARNERS[name].params, **overrides},
            trial_shape=EnsembleShape(2),
        )
        monkeypatch.setitem(LEARNERS, name, small_learner)


def test_unpivoted_wide_session_info_matches_flattened_session_info(
    spark, messy, stated
):
    wide_pdf = lake.session_info_wide(spark, messy.folder).toArrow().to_pandas()
    expected = [
        leaf
        for leaf in to_tuples(stated("flatten_session_info"))
        if leaf[-1] is not None
    ]
    assert sorted(
        wide_pdf.melt(SESSION_KEY).dropna().itertuples(index=False)
    ) == sorted(expected)


def test_linear_fit_uses_top_ten_features_and_excludes_holdout(spark, messy, history):
    rows, x = history
    y = rows[RACE_PACE].dropna()
    holdout_mask = (
        training.holdout_split(spark, messy.folder)
        .toPandas()
        .set_index(ENTRANT_KEY)
        .is_holdout
    )
    y_train = y[~holdout_mask]
    x_train = x.loc[y_train.index, brute_force.rank_features(x.loc[y.index], y)[:10]]
    expected = zip(
        y_train.index,
        y_train,
        brute_force.fit_least_squares(x_train, y_train)(x_train),
        strict=True,
    )

    result_df = (
        training.fit_linear_k_best(spark, messy.folder)
        .where("role = 'fit'")
        .drop("role")
    )
    assert_rows_equal(
        result_df,
        [(*key, actual, predicted) for key, actual, predicted in expected],
        tolerance=1e-7,
    )


def test_every_target_is_cross_validated(spark, messy, history):
    rows, x = history
    expected = []
    for target in TARGETS:
        y = rows[target].dropna().astype(float)
        scores = [
            brute_force.cross_validate(features.loc[y.index], y, [10])[0]
            for features in (x[["qtime_s"]], x)
        ]
        expected.append((target, len(y), *scores))
    assert_rows_equal(
        training.compare_targets(spark, messy.folder), expected, tolerance=1e-6
    )


def test_tune_k_returns_validation_curve_with_one_best_k_per_model(
    spark, messy, history
):
    rows, x = history
    y = rows[RACE_PACE].dropna()
    curves = dict(
        list(
            training.tune_k(spark, messy.folder)
            .toPandas()
            .sort_values("k")
            .groupby("model")
        )
    )
    assert list(curves) == ["Gradient Boosting", "Linear Regression", "Random Forest"]
    for curve in curves.values():
        assert curve.k.tolist() == list(range(5, 31))
        assert np.flatnonzero(curve.is_best).tolist() == [curve.mean_r2.argmax()]
    expected = brute_force.cross_validate(x.loc[y.index], y, range(5, 31))
    assert curves["Linear Regression"].mean_r2.tolist() == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.usefixtures("few_trees")
def test_backtest_scores_six_variants_per_date_and_selects_best_holdout_r2(
    spark, messy, history
):
    label_counts = (
        history[0].query("seasonyear == 2024").groupby("eventdate")[RACE_PACE].count()
    )
    variants_by_date = dict(
        list(
            forecasts.backtest_model_selection(spark, messy.folder)
            .toPandas()
            .groupby("eventdate")
        )
    )
    assert list(variants_by_date) == label_counts[label_counts > 0].index.tolist()
    for eventdate, variants in variants_by_date.items():
        assert variants.scored_rows.tolist() == [label_counts[eventdate]] * 6
        assert variants[variants.is_winner].holdout_r2.tolist() == [
            variants.holdout_r2.max()
        ]


def test_compacting_monthly_loads_writes_one_file_per_season_and_drops_superseded_rows(
    spark, messy, tmp_path
):
    for name, offset_col in (("laps", "lapnumber"), ("lap_exports", "export_id")):
        landed_at_expr = f"TIMESTAMPTZ '2024-01-31 23:00:00Z' + to_days(({offset_col} % 3 * 29)::INT)"
        query = f"SELECT * REPLACE ({landed_at_expr} AS landed_at) FROM {name}"
        pq.write_table(run_sql(query, messy.folder), tmp_path / f"{name}.parquet")
    for name in set(LANDED_TABLES) - {"laps", "lap_exports"}:
        (tmp_path / f"{name}.parquet").symlink_to(messy.path(name))
    expected = [
        (*row, 1)
        for row in to_tuples(
            run_sql(load_statement("laps_loaded_by_month"), str(tmp_path))
        )
    ]
    assert_rows_equal(lake.compact_lap_table(spark, str(tmp_path)), expected)


@pytest.mark.usefixtures("few_trees")
def test_top_features_lists_ten_per_k_best_variant_and_one_per_baseline(spark, messy):
    top_features_pdf = training.top_features(spark, messy.folder).toPandas()
    assert len(top_features_pdf) == 33
    for name, rows in top_features_pdf.sort_values("importance_rank").groupby(
        "model_variant"
    ):
        assert rows.importance.is_monotonic_decreasing
        assert (
            len(rows) == 10 if "KBest" in name else rows.feature.tolist() == ["qtime_s"]
        )
        assert "Linear" in name or (
            rows.importance.min() >= 0 and 0.5 < rows.importance.sum() <= 1 + 1e-9
        )


def test_mean_finish_probability_matches_finish_rate(spark, messy, history):
    rows = (
        training.classify_finish(spark, messy.folder)
        .where("role != 'predict'")
        .toPandas()
    )
    train_rows = rows[rows.role == "fit"]
    assert len(rows) == history[0].finished.count()
    assert train_rows.finish_probability.mean() == pytest.approx(
        train_rows.actual.mean(), abs=0.01
    )


def test_forward_selection_reports_cumulative_r2_at_each_step(spark, messy, history):
    y = history[0][RACE_PACE].dropna()
    steps = sorted(training.forward_feature_selection(spark, messy.folder).collect())
    assert steps
    for step in steps:
        x_selected = history[1].loc[
            y.index, [row.feature for row in steps[: step.step]]
        ]
        assert step.r2 == pytest.approx(
            brute_force.r_squared(
                y, brute_force.fit_least_squares(x_selected, y)(x_selected)
            )
        )
