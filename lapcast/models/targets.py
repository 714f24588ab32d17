"""Measure which targets benefit from features beyond qualifying time."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from lapcast.models.examples import (
    BASELINE_INPUT,
    FOLD_BLOCKS,
    Blocks,
    Candidates,
    Race,
    build_fold_examples,
)
from lapcast.models.linear import LinearModel
from lapcast.models.moments import BlockMoments, compute_moments_by_target
from lapcast.models.search import mean_score
from lapcast.models.selection import FeatureScorer, TrainingSet
from lapcast.runtime import create_summary_table
from lapcast.schemas import BIGINT, DOUBLE, STRING, build_schema

TARGET_SCORES_SCHEMA = build_schema(
    target_column=STRING, training_rows=BIGINT, base_r2=DOUBLE, k_best_r2=DOUBLE
)


def compare_targets(
    features: DataFrame, race: Race, targets: Sequence[str], k: int = 10
) -> DataFrame:
    """Compute each target's cross-validated R² for linear models on qualifying time and on the ``k`` best features.

    Features are ranked for all targets and folds together. The models are then fitted from moments computed in one
    additional pass.
    """
    examples = build_fold_examples(features, race, targets)
    target_folds = list(product(targets, FOLD_BLOCKS))
    scorer = FeatureScorer(examples, Candidates.of(features, race), targets)
    rankings = scorer.rankings(
        [TrainingSet(target, _training_blocks(fold)) for target, fold in target_folds],
        k,
    )
    best_features = dict(zip(target_folds, rankings, strict=True))

    used_features = {
        target: {BASELINE_INPUT}.union(
            *(best_features[target, fold] for fold in FOLD_BLOCKS)
        )
        for target in targets
    }
    rows = [
        (
            target,
            moments.over().count,
            mean_score(
                _score_fold(moments, fold, [BASELINE_INPUT]) for fold in FOLD_BLOCKS
            ),
            mean_score(
                _score_fold(moments, fold, best_features[target, fold])
                for fold in FOLD_BLOCKS
            ),
        )
        for target, moments in compute_moments_by_target(
            examples, {target: sorted(used_features[target]) for target in targets}
        ).items()
    ]
    return create_summary_table(features.sparkSession, rows, TARGET_SCORES_SCHEMA)


def _training_blocks(fold: Blocks) -> Blocks:
    return frozenset().union(*FOLD_BLOCKS) - fold


def _score_fold(
    moments: BlockMoments, fold: Blocks, features: Sequence[str]
) -> float | None:
    return LinearModel.solve(moments.over(_training_blocks(fold)), features).r_squared(
        moments.over(fold)
    )
