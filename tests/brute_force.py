"""Brute-force reference implementations of the modelling steps, using a dense in-memory matrix."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from lapcast.operators.features import NUMERIC_INPUTS
from lapcast.schemas import ENTRANT_KEY

Predictor = Callable[[np.ndarray], np.ndarray]


def build_dense_matrix(features: DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the feature rows sorted by date, and an aligned matrix with one column per candidate feature."""
    rows = (
        features.toPandas()
        .sort_values(["eventdate", *ENTRANT_KEY])
        .set_index(ENTRANT_KEY, drop=False)
    )
    numeric_cols = [
        name for name in NUMERIC_INPUTS if rows[name].count() * 10 >= len(rows)
    ]
    one_hot = pd.get_dummies(rows.eventname.str.lower(), "event"), pd.get_dummies(
        rows.teamid.str.lower(), "team"
    )
    return rows, pd.concat([rows[numeric_cols].fillna(0), *one_hot], axis=1).astype(
        float
    )


def f_scores(x: pd.DataFrame, y: pd.Series) -> pd.Series:
    has_variance = (x.nunique() > 1) & (y.nunique() > 1)
    r2 = x.loc[:, has_variance].corrwith(y).reindex(x.columns, fill_value=0) ** 2
    return r2 / (1 - r2) * (len(y) - 2)


def rank_features(x: pd.DataFrame, y: pd.Series) -> list[str]:
    scores = f_scores(x, y)
    return sorted(reversed(x.columns), key=lambda name: -float(f"{scores[name]:.8e}"))


def fit_least_squares(x: pd.DataFrame, y: pd.Series) -> Predictor:
    weights = np.linalg.lstsq(x - x.mean(), y - y.mean(), rcond=1e-10)[0]
    return lambda rows: (np.asarray(rows) - x.mean().to_numpy()) @ weights + y.mean()


def r_squared(actual: Sequence[float], predicted: Sequence[float]) -> float:
    return 1 - np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2) / np.var(
        np.asarray(actual)
    )


def cross_validate(
    x: pd.DataFrame, y: pd.Series, feature_counts: Sequence[int]
) -> list[float]:
    """Return the mean 5-fold R² of least squares per feature count, selecting features on the training folds only."""
    scores = []
    for fold in np.array_split(np.arange(len(y)), 5):
        is_train = ~np.isin(np.arange(len(y)), fold)
        ranked = rank_features(x[is_train], y[is_train])
        predictions = [
            fit_least_squares(x.loc[is_train, ranked[:k]], y[is_train])(
                x.loc[~is_train, ranked[:k]]
            )
            for k in feature_counts
        ]
        scores.append([r_squared(y[~is_train], predicted) for predicted in predictions])
    return np.mean(scores, axis=0).tolist()


def fit_tree(x: np.ndarray, y: np.ndarray, depth: int) -> Predictor:
    """Fit a regression tree, trying every value of every feature as a split threshold."""
    best_gain, best_split = 1e-9, None
    for column in range(x.shape[1] if depth and len(y) > 1 else 0):
        order = np.argsort(x[:, column])
        values = x[order, column]
        sums = np.cumsum(y[order] - y.mean())[:-1]
        counts = np.arange(1, len(y))
        gains = sums**2 * len(y) / (counts * counts[::-1]) * (values[:-1] < values[1:])
        if gains.max() > best_gain * (1 + 1e-9):
            best_gain = gains.max()
            best_split = (column, values[gains.argmax()])
    if best_split is None:
        return lambda rows: np.full(len(rows), y.mean())
    column, threshold = best_split
    left, right = (
        fit_tree(x[mask], y[mask], depth - 1)
        for mask in (x[:, column] <= threshold, x[:, column] > threshold)
    )
    return lambda rows: np.where(rows[:, column] <= threshold, left(rows), right(rows))


def fit_forest(
    x: np.ndarray, y: np.ndarray, depth: int, samples: Sequence[np.ndarray]
) -> Predictor:
    trees = [fit_tree(x[sample], y[sample], depth) for sample in samples]
    return lambda rows: np.mean([tree(rows) for tree in trees], axis=0)


def fit_boosted_trees(
    x: np.ndarray, y: np.ndarray, depth: int, weights: Sequence[float]
) -> Predictor:
    stages, residual = [], y
    for weight in weights:
        stages.append(fit_tree(x, residual, depth))
        residual = residual - weight * stages[-1](x)
    return lambda rows: sum(
        weight * stage(rows) for weight, stage in zip(weights, stages, strict=True)
    )
