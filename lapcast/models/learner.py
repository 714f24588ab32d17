"""Interfaces that learners and models implement for use in model search and comparison."""

from collections.abc import Callable, Sequence
from threading import Lock
from typing import NamedTuple, Protocol, TypeVar, runtime_checkable

import numpy as np
from pyspark.sql import DataFrame

from lapcast.models.examples import Blocks

Prepared = TypeVar("Prepared")


class Trial(NamedTuple):
    """For each k in ``sizes``, fit the first k ``features`` on ``fitted_on`` and evaluate on each set in ``scored_on``."""

    features: Sequence[str]
    sizes: Sequence[int]
    fitted_on: Blocks
    scored_on: Sequence[Blocks]


class TrialSet:
    """A set of ``trials`` over the same ``examples``, which several learners may run concurrently."""

    def __init__(self, examples: DataFrame, trials: Sequence[Trial]):
        self.examples, self.trials = examples, trials
        self.features = sorted({name for trial in trials for name in trial.features})
        self._prepared, self._lock = {}, Lock()

    def shared(self, prepare: Callable[["TrialSet"], Prepared]) -> Prepared:
        """Return the memoised ``prepare(self)``. The first caller computes it while concurrent callers block."""
        with self._lock:
            if prepare not in self._prepared:
                self._prepared[prepare] = prepare(self)
            return self._prepared[prepare]


class FitSpec(NamedTuple):
    """The training examples and features for one model."""

    examples: DataFrame
    features: Sequence[str]


class Model(Protocol):
    features: Sequence[str]
    importances: Sequence[float]

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the column ``predicted``."""


class Learner(Protocol):
    def fit(self, examples: DataFrame, features: Sequence[str]) -> Model:
        """Fit a new model that predicts ``target`` from ``features``."""

    def squared_errors(self, trial_set: TrialSet) -> list[np.ndarray]:
        """Return each trial's sums of squared errors, with one row per feature count and one column per evaluation set."""


@runtime_checkable
class JointLearner(Learner, Protocol):
    """A learner that can fit multiple models jointly in fewer passes than fitting them separately."""

    def fit_together(self, specs: Sequence[FitSpec]) -> list[Model]:
        """Fit one model per spec, with the same predictions as calling ``fit`` on each separately."""
