"""Model comparison for one race and target: tune the number of features, fit each variant and score the holdout.

Feature selection uses all training rows, including the holdout, and the holdout also selects the best model. Its R²
is therefore slightly optimistic; ``lapcast.plans.backtest`` evaluates forecasts on races that no step has seen.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import product
from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapcast.models.examples import (
    BASELINE_INPUT,
    FOLD_BLOCKS,
    Candidates,
    Race,
    build_fold_examples,
    split_at_race,
    build_training_examples,
    with_holdout,
)
from lapcast.models.learner import FitSpec, JointLearner, Learner, Model
from lapcast.models.linear import LeastSquares
from lapcast.models.metrics import mean_absolute_error, r_squared
from lapcast.models.search import FeatureCountSearch, rank_by_score
from lapcast.models.selection import FeatureScorer, TrainingSet
from lapcast.models.trees import GRADIENT_BOOSTING, RANDOM_FOREST, laid_out
from lapcast.runtime import run_concurrently, create_summary_table
from lapcast.schemas import BOOLEAN, DOUBLE, INT, STRING, build_schema

# The models and feature sets to compare. Stored runs refer to them by these names.
LINEAR = "Linear Regression"
BASE_FEATURE = "base_feature"
ALL_FEATURES = "all_features"
CANDIDATE_FEATURE_COUNTS = range(5, 31)
LEARNERS = {
    "Random Forest": RANDOM_FOREST,
    "Gradient Boosting": GRADIENT_BOOSTING,
    LINEAR: LeastSquares(),
}


@dataclass(frozen=True)
class KBest:
    """A feature set of the k best candidates. Given several ``sizes``, each learner cross-validates its own k."""

    sizes: Sequence[int]


FeatureSets = Mapping[str, Sequence[str] | KBest]


def build_feature_sets(sizes: Sequence[int] = CANDIDATE_FEATURE_COUNTS) -> FeatureSets:
    """Build the baseline feature set (qualifying time only) and the k-best set drawn from all candidates."""
    return {BASE_FEATURE: [BASELINE_INPUT], ALL_FEATURES: KBest(sizes)}


def variant_name(learner: str, feature_set: str, selected: bool = False) -> str:
    return f"{learner} ({'KBest' if selected else 'Raw'}) - {feature_set}"


class Scores(NamedTuple):
    rows: int = 0
    mae: float | None = None
    rmse: float | None = None
    r2: float | None = None


def score_models(models: Sequence[Model], examples: DataFrame) -> list[Scores]:
    """Evaluate all models in a single pass over the ``examples`` that have a non-null target."""
    examples = examples.filter(F.col("target").isNotNull())
    for index, model in enumerate(models):
        examples = model.predict(examples).withColumnRenamed(
            "predicted", f"predicted_{index}"
        )
    predictions = F.posexplode(
        F.array(*(f"predicted_{index}" for index in range(len(models))))
    ).alias("model", "predicted")
    rmse = F.expr("sqrt(avg(pow(target - predicted, 2)))")
    by_model = examples.select("target", predictions).groupBy("model")
    metrics_df = by_model.agg(F.count("*"), mean_absolute_error(), rmse, r_squared())
    scores_by_model = {
        index: Scores(*scores) for index, *scores in metrics_df.collect()
    }
    return [scores_by_model.get(index, Scores()) for index in range(len(models))]


@dataclass(frozen=True)
class Variant:
    """One learner fitted on one feature set, with its holdout scores."""

    name: str
    feature_set: str
    model: Model
    mae: float | None
    r2: float | None


@dataclass(frozen=True)
class Leaderboard:
    """Variants ranked by holdout R², best first."""

    spark: SparkSession
    variants: Sequence[Variant]

    @property
    def best(self) -> Variant:
        return self.variants[0]

    @property
    def base_r2(self) -> float | None:
        """The best R² among the variants that use only qualifying time."""
        return next(
            (
                variant.r2
                for variant in self.variants
                if variant.feature_set == BASE_FEATURE
            ),
            None,
        )

    def table(self) -> DataFrame:
        rows = [
            (variant.name, variant.mae, variant.r2, len(variant.model.features), rank)
            for rank, variant in enumerate(self.variants, 1)
        ]
        schema = build_schema(
            model_variant=STRING,
            mae=DOUBLE,
            r2=DOUBLE,
            num_features=INT,
            model_rank=INT,
        )
        return create_summary_table(self.spark, rows, schema)

    def top_features(self, top_n: int = 10) -> DataFrame:
        """Return each variant's ``top_n`` features by signed importance, so a large negative coefficient ranks last."""
        rows = []
        all_importances = run_concurrently(
            self.spark, lambda variant: variant.model.importances, self.variants
        )
        for variant, values in zip(self.variants, all_importances, strict=True):
            importances = dict(zip(variant.model.features, values, strict=True))
            ranked = rank_by_score(importances)[:top_n]
            rows += [
                (variant.name, name, importances[name], rank)
                for rank, name in enumerate(ranked, 1)
            ]
        schema = build_schema(
            model_variant=STRING, feature=STRING, importance=DOUBLE, importance_rank=INT
        )
        return create_summary_table(self.spark, rows, schema)


class PrecomputedFits(NamedTuple):
    """Features selected and models fitted before a comparison, keyed by learner and feature set."""

    features: dict[tuple[str, str], Sequence[str]]
    models: dict[tuple[str, str], Model]


class Study:
    """Models of one target for one race. ``features`` is read many times, so pass a stored or checkpointed table."""

    def __init__(self, features: DataFrame, race: Race, target: str):
        self.features = features
        self.race = race
        self.target = target
        self.spark = features.sparkSession
        self.examples = with_holdout(split_at_race(features, race, [target]))

    @cached_property
    def candidates(self) -> Candidates:
        return Candidates.of(self.features, self.race)

    def best_features(self, k: int) -> list[str]:
        """Return the ``k`` candidates with the highest F score over all training rows, best first."""
        training_df = build_training_examples(self.features, self.race, [self.target])
        return FeatureScorer(training_df, self.candidates, [self.target]).rankings(
            [TrainingSet(self.target)], k
        )[0]

    def fit(self, learner: Learner, features: Sequence[str]) -> Model:
        """Fit on the training rows, excluding the holdout."""
        return learner.fit(self.examples.filter(F.col("role") == "fit"), features)

    def tune_k(
        self,
        learners: Mapping[str, Learner] = LEARNERS,
        sizes: Sequence[int] = CANDIDATE_FEATURE_COUNTS,
    ) -> DataFrame:
        """Compute the cross-validated R² per learner and feature count, and flag each learner's best count."""
        search = self._search(max(sizes))
        curves = run_concurrently(
            self.spark, lambda learner: search.curve(learner, sizes), learners.values()
        )
        rows = [
            (name, k, scores[k], k == rank_by_score(scores)[0])
            for name, scores in zip(learners, curves, strict=True)
            for k in sizes
        ]
        return create_summary_table(
            self.spark,
            rows,
            build_schema(model=STRING, k=INT, mean_r2=DOUBLE, is_best=BOOLEAN),
        )

    def choose_features(
        self, learners: Mapping[str, Learner], sets: FeatureSets
    ) -> dict[tuple[str, str], Sequence[str]]:
        """Return the features that ``compare`` fits each variant on, keyed by learner and feature set."""
        select_features = self._chooser(
            [features for features in sets.values() if isinstance(features, KBest)]
        )

        def resolve_features(key: tuple[str, str]) -> Sequence[str]:
            learner, features = learners[key[0]], sets[key[1]]
            return (
                select_features(learner, features.sizes)
                if isinstance(features, KBest)
                else features
            )

        keys = list(product(learners, sets))
        return dict(
            zip(keys, run_concurrently(self.spark, resolve_features, keys), strict=True)
        )

    def compare(
        self,
        learners: Mapping[str, Learner] = LEARNERS,
        sets: FeatureSets | None = None,
        precomputed: PrecomputedFits | None = None,
    ) -> Leaderboard:
        """Fit every learner on every feature set concurrently. If any fit fails, the comparison fails.

        Features and models in ``precomputed``, this study's result from ``precompute_fits``, are reused.
        """
        sets, precomputed = (
            sets or build_feature_sets(),
            precomputed or PrecomputedFits({}, {}),
        )
        features_by_variant = {
            key: precomputed.features.get(key, sets[key[1]])
            for key in product(learners, sets)
        }
        k_best = [
            features
            for features in features_by_variant.values()
            if isinstance(features, KBest)
        ]
        setup_steps = partial(self._chooser, k_best), partial(
            laid_out, self.examples.filter(F.col("role") == "fit")
        )
        select_features, training_df = run_concurrently(self.spark, call, setup_steps)

        def train(key: tuple[str, str]) -> Model:
            if key in precomputed.models:
                return precomputed.models[key]
            learner = learners[key[0]]
            features = features_by_variant[key]
            return learner.fit(
                training_df,
                (
                    select_features(learner, features.sizes)
                    if isinstance(features, KBest)
                    else features
                ),
            )

        keys, variants = list(features_by_variant), {}
        models = run_concurrently(self.spark, train, keys)
        holdout_scores = score_models(
            models, self.examples.filter(F.col("role") == "holdout")
        )
        for (learner, feature_set), model, scores in zip(
            keys, models, holdout_scores, strict=True
        ):
            name = variant_name(
                learner, feature_set, selected=isinstance(sets[feature_set], KBest)
            )
            variants[name] = Variant(name, feature_set, model, scores.mae, scores.r2)
        ranked_names = rank_by_score(
            {name: variant.r2 for name, variant in variants.items()}
        )
        return Leaderboard(self.spark, [variants[name] for name in ranked_names])

    def _chooser(
        self, k_best: Sequence[KBest]
    ) -> Callable[[Learner, Sequence[int]], list[str]]:
        """Rank the features once for all variants and return a selector. A single size needs no cross-validation."""
        max_features = max((max(features.sizes) for features in k_best), default=0)
        if any(len(features.sizes) > 1 for features in k_best):
            return self._search(max_features).best_features
        ranking = self.best_features(max_features) if k_best else []
        return lambda _, sizes: ranking[: sizes[0]]

    def _search(self, max_features: int) -> FeatureCountSearch:
        scorer = FeatureScorer(
            build_fold_examples(self.features, self.race, [self.target]),
            self.candidates,
            [self.target],
        )
        return FeatureCountSearch(scorer, self.target, FOLD_BLOCKS, max_features)


def precompute_fits(
    studies: Sequence[Study],
    learners: Mapping[str, Learner],
    sets: FeatureSets,
    max_concurrency: int,
) -> dict[Study, PrecomputedFits]:
    """Select features for all ``studies``, ``max_concurrency`` at a time, and fit the models that can share data passes."""
    if not studies:
        return {}
    selected_features = run_concurrently(
        studies[0].spark,
        lambda study: study.choose_features(learners, sets),
        studies,
        max_concurrency,
    )
    precomputed = {
        study: PrecomputedFits(features, {})
        for study, features in zip(studies, selected_features, strict=True)
    }
    for name, learner in learners.items():
        if isinstance(learner, JointLearner):
            variants = list(product(studies, product([name], sets)))
            specs = [
                FitSpec(
                    study.examples.filter("role = 'fit'"),
                    precomputed[study].features[key],
                )
                for study, key in variants
            ]
            for (study, key), model in zip(
                variants, learner.fit_together(specs), strict=True
            ):
                precomputed[study].models[key] = model
    return precomputed
