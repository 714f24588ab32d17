"""Ordinary least squares with an intercept, solved from co-moments."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lapcast.models.examples import input_value
from lapcast.models.learner import Trial, TrialSet
from lapcast.models.moments import BlockMoments, Moments, compute_block_moments
from lapcast.runtime import create_summary_table
from lapcast.schemas import BIGINT, DOUBLE, STRING, build_schema

# Correlation matrix eigenvalues below this fraction of the largest are treated as zero, indicating collinearity.
RANK_TOLERANCE = 1e-12

LINEAR_MODEL_SCHEMA = build_schema(
    features=ArrayType(STRING),
    coefficients=ArrayType(DOUBLE),
    intercept=DOUBLE,
    training_rows=BIGINT,
)


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear regression model. Without training rows, ``intercept`` is ``None`` and predictions are null."""

    features: Sequence[str]
    coefficients: Sequence[float]
    intercept: float | None
    training_rows: int

    @classmethod
    def solve(cls, moments: Moments, features: Sequence[str]) -> "LinearModel":
        """Fit by least squares, using the minimum-norm solution if features are constant or collinear."""
        weights = dict.fromkeys(features, 0.0)
        if moments.varies("target") and (
            non_constant := [name for name in features if moments.varies(name)]
        ):
            target_idx, *feature_idxs = moments.positions(["target", *non_constant])
            solution = _solve_min_norm(
                moments.scatter[np.ix_(feature_idxs, feature_idxs)],
                moments.scatter[feature_idxs, target_idx],
            )
            weights.update(zip(non_constant, solution.tolist(), strict=True))
        target_idx, *feature_idxs = moments.positions(["target", *features])
        coefficients = list(weights.values())
        intercept = (
            float(moments.mean[target_idx] - moments.mean[feature_idxs] @ coefficients)
            if moments.count
            else None
        )
        return cls(list(features), coefficients, intercept, moments.count)

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "LinearModel":
        return cls(*model_df.select(*LINEAR_MODEL_SCHEMA.names).first())

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as a single-row DataFrame with ``LINEAR_MODEL_SCHEMA``, so it can be saved as a table."""
        return create_summary_table(
            spark,
            [[getattr(self, name) for name in LINEAR_MODEL_SCHEMA.names]],
            LINEAR_MODEL_SCHEMA,
        )

    @property
    def importances(self) -> Sequence[float]:
        return self.coefficients

    def value(self) -> Column:
        terms = (
            input_value(name) * weight
            for name, weight in zip(self.features, self.coefficients, strict=True)
        )
        return sum(terms, F.lit(self.intercept).cast("double"))

    def predict(self, examples: DataFrame) -> DataFrame:
        return examples.withColumn("predicted", self.value())

    def squared_error(self, moments: Moments) -> float:
        """Return the sum of squared errors on the rows summarised by ``moments``."""
        indices = moments.positions(["target", *self.features])
        residual_weights = np.array([1.0, *(-weight for weight in self.coefficients)])
        bias = residual_weights @ moments.mean[indices] - self.intercept
        return float(
            max(
                residual_weights
                @ moments.scatter[np.ix_(indices, indices)]
                @ residual_weights,
                0,
            )
            + moments.count * bias**2
        )

    def r_squared(self, moments: Moments) -> float | None:
        """Return R-squared on the rows summarised by ``moments``, or ``None`` if unfitted or the target is constant."""
        return (
            None
            if self.intercept is None
            else moments.r_squared(self.squared_error(moments))
        )


def _solve_min_norm(scatter: np.ndarray, target_scatter: np.ndarray) -> np.ndarray:
    # Determine rank from correlations, so a 0/1 indicator isn't mistaken for noise next to a large-scale feature like speed.
    scale = np.sqrt(np.diag(scatter))
    eigenvalues, eigenvectors = np.linalg.eigh(scatter / np.outer(scale, scale))
    above_tolerance = eigenvalues > RANK_TOLERANCE * eigenvalues[-1]
    basis = eigenvectors[:, above_tolerance]
    solution = (
        basis
        @ (basis.T @ (target_scatter / scale) / eigenvalues[above_tolerance])
        / scale
    )
    null_space, _ = np.linalg.qr(eigenvectors[:, ~above_tolerance] / scale[:, None])
    return solution - null_space @ (null_space.T @ solution)


def compute_trial_errors(moments: BlockMoments, trial: Trial) -> np.ndarray:
    """Return a trial's OLS sums of squared errors, with one row per feature count and one column per evaluation set."""
    train_moments = moments.over(trial.fitted_on)
    eval_sets = [moments.over(blocks) for blocks in trial.scored_on]
    models = [LinearModel.solve(train_moments, trial.features[:k]) for k in trial.sizes]
    return np.array(
        [
            [model.squared_error(eval_moments) for eval_moments in eval_sets]
            for model in models
        ]
    )


class LeastSquares:
    """Learner for ``LinearModel``. Evaluates any number of trials in a single pass."""

    def fit(self, examples: DataFrame, features: Sequence[str]) -> LinearModel:
        return LinearModel.solve(
            compute_block_moments(examples, features).over(), features
        )

    def squared_errors(self, trial_set: TrialSet) -> list[np.ndarray]:
        moments = compute_block_moments(trial_set.examples, trial_set.features)
        return [compute_trial_errors(moments, trial) for trial in trial_set.trials]
