"""Select the number of top-ranked features for a learner by cross-validation."""

from collections.abc import Hashable, Iterable, Mapping, Sequence
from statistics import fmean
from typing import TypeVar

from lapcast.models.examples import Blocks
from lapcast.models.learner import Learner, Trial, TrialSet
from lapcast.models.selection import FeatureScorer, TrainingSet

Key = TypeVar("Key", bound=Hashable)

# Round scores to this precision so that floating-point summation order doesn't break ties.
SCORE_DECIMALS = 12


def rank_by_score(scores: Mapping[Key, float | None]) -> list[Key]:
    """Sort keys by descending score, with ``None`` scores last and ties broken by the smaller key."""
    return sorted(
        scores, key=lambda key: (scores[key] is None, -(scores[key] or 0), key)
    )


def mean_score(scores: Iterable[float | None]) -> float | None:
    valid_scores = [score for score in scores if score is not None]
    return round(fmean(valid_scores), SCORE_DECIMALS) if valid_scores else None


class FeatureCountSearch:
    """Cross-validated search over ``folds`` for the best feature count, up to ``max_features``.

    Features are re-ranked with each fold held out. Folds with a constant target can't be scored and are skipped.
    """

    def __init__(
        self,
        scorer: FeatureScorer,
        target: str,
        folds: Sequence[Blocks],
        max_features: int,
    ):
        self._examples = scorer.examples
        all_blocks = frozenset().union(*folds)
        self._folds = [
            (all_blocks - fold, fold, moments)
            for fold in folds
            if (moments := scorer.moments[target].over(fold)).varies("target")
        ]
        training_sets = [
            TrainingSet(target, blocks)
            for blocks in (
                all_blocks,
                *(train_blocks for train_blocks, _, _ in self._folds),
            )
        ]
        self._ranking, *self._fold_rankings = scorer.rankings(
            training_sets, max_features
        )
        self._trial_sets: dict[tuple[int, ...], TrialSet] = {}

    def curve(
        self, learner: Learner, feature_counts: Sequence[int]
    ) -> dict[int, float | None]:
        """Return the learner's mean R-squared across folds for each feature count."""
        trials = [
            Trial(ranking[: max(feature_counts)], feature_counts, train_blocks, [fold])
            for (train_blocks, fold, _), ranking in zip(
                self._folds, self._fold_rankings, strict=True
            )
        ]
        trial_set = self._trial_sets.setdefault(
            tuple(feature_counts), TrialSet(self._examples, trials)
        )
        errors = learner.squared_errors(trial_set) if trials else []
        scores = {k: [] for k in feature_counts}
        for (_, _, moments), fold_errors in zip(self._folds, errors, strict=True):
            for k, (squared_error,) in zip(feature_counts, fold_errors, strict=True):
                scores[k].append(moments.r_squared(squared_error))
        return {k: mean_score(fold_scores) for k, fold_scores in scores.items()}

    def best_features(
        self, learner: Learner, feature_counts: Sequence[int]
    ) -> list[str]:
        """Return the top k features ranked on all folds, where k has the learner's best cross-validation score."""
        return self._ranking[: rank_by_score(self.curve(learner, feature_counts))[0]]
