"""Feature selection by univariate F statistic or by forward selection with a linear model."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lapcast.functions.numbers import round_to_significant_digits
from lapcast.models.examples import Blocks, Candidates
from lapcast.models.linear import LinearModel
from lapcast.models.moments import compute_block_moments, compute_moments_by_target
from lapcast.operators.indicators import ACTIVE_INDICATOR_COLUMNS
from lapcast.runtime import create_summary_table
from lapcast.schemas import BIGINT, DOUBLE, INT, STRING, build_schema

TIE_DIGITS = 9
# A squared correlation this close to 1 is treated as a perfect fit, to allow for floating-point error.
PERFECT_FIT_TOLERANCE = 1e-13

# SQL expressions for the squared correlation between a target and an indicator, and for the F statistic of a squared
# correlation. The indicator is true on ``ones`` of n rows, and the target sums to ``total`` over those rows.
_INDICATOR_R2 = (
    "try_divide(pow(total - ones * mean, 2) * n, scatter * ones * (n - ones))"
)
_F_STATISTIC = f"""CASE
    WHEN n < 3 OR r2 IS NULL OR isnan(r2) THEN 0
    WHEN r2 > 1 - {PERFECT_FIT_TOLERANCE} THEN double('inf')
    ELSE r2 / (1 - r2) * (n - 2)
END"""

_TRAINING_SETS_SCHEMA = build_schema(
    training_set=INT, target_column=STRING, n=BIGINT, mean=DOUBLE, scatter=DOUBLE
)
_NUMERIC_SCORES_SCHEMA = build_schema(
    training_set=INT, feature=STRING, position=INT, r=DOUBLE
)
_MEMBERSHIP_SCHEMA = build_schema(
    target_column=STRING, block=INT, training_sets=ArrayType(INT)
)
_CORRELATIONS_SCHEMA = build_schema(
    feature_a=STRING, feature_b=STRING, correlation=DOUBLE
)
_STEPS_SCHEMA = build_schema(step=INT, feature=STRING, r2=DOUBLE)


class TrainingSet(NamedTuple):
    """The examples for one target, restricted to ``blocks`` if given."""

    target: str
    blocks: Blocks | None = None


class FeatureScorer:
    """Scores candidate features on any number of training sets drawn from the same ``examples``.

    Sums are computed once per block and then combined for each training set. The number of numeric features is fixed,
    so they are scored from their ``moments``. The number of indicators grows with the data, so they stay in a
    DataFrame; the tables broadcast to it have only one row per training set or block.
    """

    def __init__(
        self, examples: DataFrame, candidates: Candidates, targets: Sequence[str]
    ):
        self.examples = (
            examples
            if "block" in examples.columns
            else examples.withColumn("block", F.lit(0))
        )
        self.candidates = candidates
        self.moments = compute_moments_by_target(
            self.examples, dict.fromkeys(targets, candidates.numeric)
        )

    def f_scores(self, training_sets: Sequence[TrainingSet]) -> DataFrame:
        """Compute each candidate's univariate F statistic per training set, indexed by the ``training_set`` column."""
        target_rows, numeric_rows = [], []
        for index, (target, blocks) in enumerate(training_sets):
            stats = self.moments[target].over(blocks)
            target_rows.append(
                (
                    index,
                    target,
                    stats.count,
                    stats.mean[0],
                    stats.scatter[0, 0] * stats.varies("target"),
                )
            )
            for position, name in enumerate(self.candidates.numeric):
                numeric_rows.append(
                    (index, name, position, stats.correlation("target", name))
                )

        spark = self.examples.sparkSession
        numeric_df = create_summary_table(spark, numeric_rows, _NUMERIC_SCORES_SCHEMA)
        return (
            numeric_df.unionByName(
                self._indicator_sums(training_sets), allowMissingColumns=True
            )
            .join(
                F.broadcast(
                    create_summary_table(spark, target_rows, _TRAINING_SETS_SCHEMA)
                ),
                "training_set",
            )
            .withColumn("r2", F.expr(f"coalesce(r * r, {_INDICATOR_R2})"))
            .withColumn("f_score", F.expr(_F_STATISTIC))
            .selectExpr(
                "training_set",
                "target_column",
                "feature",
                "f_score",
                "n AS training_rows",
                "position",
            )
        )

    def best_features(self, training_sets: Sequence[TrainingSet], k: int) -> DataFrame:
        """Return the top ``k`` ``f_scores`` per training set with their ``score_rank``. Ties go to the later candidate.

        Spark keeps only the top ``k`` rows of each partition before this window, regardless of the number of indicators.
        """
        order = (
            round_to_significant_digits("f_score", TIE_DIGITS).desc(),
            F.desc_nulls_first("position"),
            F.desc("feature"),
        )
        rank = F.row_number().over(Window.partitionBy("training_set").orderBy(*order))
        return (
            self.f_scores(training_sets)
            .withColumn("score_rank", rank)
            .filter(F.col("score_rank") <= k)
        )

    def rankings(self, training_sets: Sequence[TrainingSet], k: int) -> list[list[str]]:
        """Return the names of the ``best_features`` for each training set, best first."""
        rankings = [[] for _ in training_sets]
        for row in sorted(
            self.best_features(training_sets, k).collect(), key=attrgetter("score_rank")
        ):
            rankings[row.training_set].append(row.feature)
        return rankings

    def _indicator_sums(self, training_sets: Sequence[TrainingSet]) -> DataFrame:
        """Count the rows where each indicator is true and sum their target, per training set; null if there are none."""
        sets_by_block = defaultdict(list)
        for index, (target, blocks) in enumerate(training_sets):
            for block in self.moments[target].blocks if blocks is None else blocks:
                sets_by_block[target, block].append(index)
        membership_df = create_summary_table(
            self.examples.sparkSession,
            [(*key, sets_by_block[key]) for key in sets_by_block],
            _MEMBERSHIP_SCHEMA,
        )
        block_sums_df = (
            self.examples.withColumn(
                "feature", F.explode(F.array(*ACTIVE_INDICATOR_COLUMNS))
            )
            .filter(F.col("feature").isNotNull())
            .groupBy("target_column", "block", "feature")
            .agg(F.count("*").alias("ones"), F.sum("target").alias("total"))
            .join(F.broadcast(membership_df), ["target_column", "block"])
        )
        all_indicators_df = self.candidates.indicators.selectExpr(
            "*", f"sequence(0, {len(training_sets) - 1}) AS training_sets"
        )
        return (
            block_sums_df.unionByName(all_indicators_df, allowMissingColumns=True)
            .withColumn("training_set", F.explode("training_sets"))
            .groupBy("training_set", "feature")
            .agg(F.sum("ones").alias("ones"), F.sum("total").alias("total"))
        )


def feature_correlations(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the pairwise Pearson correlations of ``features``; null where either feature is constant."""
    stats = compute_block_moments(examples, features).over()
    pairs = [
        (first, second, stats.correlation(first, second))
        for first, second in combinations(sorted(features), 2)
    ]
    return create_summary_table(examples.sparkSession, pairs, _CORRELATIONS_SCHEMA)


def forward_selection(
    examples: DataFrame,
    features: Sequence[str],
    max_steps: int = 10,
    min_gain: float = 1e-6,
    tie_tolerance: float = 1e-9,
) -> DataFrame:
    """At each ``step``, select the feature that most increases a linear model's ``r2``. Ties go to the later feature."""
    stats = compute_block_moments(examples, features).over()
    selected, steps, current_r2 = [], [], 0.0
    while stats.varies("target") and len(selected) < min(max_steps, len(features)):
        remaining = [name for name in features if name not in selected]
        r2_by_feature = {
            name: LinearModel.solve(stats, [*selected, name]).r_squared(stats)
            for name in remaining
        }
        best_r2 = max(r2_by_feature.values())
        best_feature = next(
            name
            for name in reversed(remaining)
            if r2_by_feature[name] >= best_r2 - tie_tolerance
        )
        if r2_by_feature[best_feature] - current_r2 < min_gain:
            break
        selected.append(best_feature)
        current_r2 = r2_by_feature[best_feature]
        steps.append((len(selected), best_feature, current_r2))
    return create_summary_table(examples.sparkSession, steps, _STEPS_SCHEMA)
