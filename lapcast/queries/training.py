"""Queries for training data, feature selection and model comparison. Unless noted, the target is the latest race's pace."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapcast.models import examples, selection, study, targets
from lapcast.models.baseline import baseline_columns, fit_baselines
from lapcast.models.classifier import with_finish_probability
from lapcast.models.examples import (
    BASELINE_INPUT,
    RACE_PACE,
    TARGETS,
    Candidates,
    Race,
    find_race,
)
from lapcast.models.learner import Learner
from lapcast.models.linear import LeastSquares
from lapcast.models.selection import FeatureScorer, TrainingSet
from lapcast.models.study import Study
from lapcast.models.trees import GRADIENT_BOOSTING, RANDOM_FOREST
from lapcast.operators.features import ALL_COLUMNS, NUMERIC_INPUTS
from lapcast.queries.snapshot import Snapshot
from lapcast.schemas import ENTRANT_KEY

K_BEST = 10


def _latest(
    spark: SparkSession, folder: str, columns: Sequence[str] = ALL_COLUMNS
) -> tuple[DataFrame, Race]:
    features = Snapshot(spark, folder).features(columns)
    return features, find_race(features)


def _build_pace_study(spark: SparkSession, folder: str) -> Study:
    return Study(*_latest(spark, folder), RACE_PACE)


def _build_feature_scorer(
    spark: SparkSession, folder: str, outcomes: list[str]
) -> FeatureScorer:
    features, race = _latest(spark, folder)
    return FeatureScorer(
        examples.build_training_examples(features, race, outcomes),
        Candidates.of(features, race),
        outcomes,
    )


def _fit_on_k_best(spark: SparkSession, folder: str, learner: Learner) -> DataFrame:
    pace_study = _build_pace_study(spark, folder)
    model = pace_study.fit(learner, pace_study.best_features(K_BEST))
    return model.predict(pace_study.examples).selectExpr(
        *ENTRANT_KEY, "role", "target AS actual", "predicted"
    )


def split_train_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training and prediction rows with the baseline feature and the target."""
    split_df = examples.split_at_race(
        *_latest(spark, folder, baseline_columns([RACE_PACE])), [RACE_PACE]
    )
    return split_df.select(*ENTRANT_KEY, "role", "eventdate", BASELINE_INPUT, "target")


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the 20% of training rows held out to evaluate every model variant."""
    train_df = split_train_predict(spark, folder).filter(F.col("role") == "train")
    return train_df.select(*ENTRANT_KEY, examples.is_holdout().alias("is_holdout"))


def date_ordered_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Split the training rows into five chronological cross-validation folds."""
    folds_df = examples.build_fold_examples(
        *_latest(spark, folder, [*ENTRANT_KEY, "eventdate", RACE_PACE]), [RACE_PACE]
    )
    return folds_df.selectExpr(*ENTRANT_KEY, "row_order", "block AS fold")


def model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-zero entries of the feature matrix, flagging those of the baseline feature."""
    features, race = _latest(spark, folder)
    split_df = examples.split_at_race(features, race, [RACE_PACE])
    entries_df = Candidates.of(features, race).cells(split_df, *ENTRANT_KEY, "role")
    in_base = (F.col("feature") == BASELINE_INPUT).alias("in_base")
    return entries_df.select(*ENTRANT_KEY, "feature", "feature_value", "role", in_base)


def feature_f_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the univariate F statistic of every candidate feature, including indicator features."""
    scores = _build_feature_scorer(spark, folder, [RACE_PACE]).f_scores(
        [TrainingSet(RACE_PACE)]
    )
    return scores.select("feature", "f_score", "training_rows")


def select_k_best(spark: SparkSession, folder: str) -> DataFrame:
    """Select the ten features with the highest F statistic for each numeric target."""
    selected_df = _build_feature_scorer(spark, folder, TARGETS).best_features(
        [TrainingSet(target) for target in TARGETS], K_BEST
    )
    return selected_df.select("target_column", "feature", "f_score", "score_rank")


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between numeric features to identify redundant ones."""
    train_df = examples.build_training_examples(*_latest(spark, folder), [RACE_PACE])
    return selection.feature_correlations(train_df, NUMERIC_INPUTS)


def forward_feature_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Select up to ten numeric features by greedy forward selection."""
    features, race = _latest(spark, folder)
    train_df = examples.build_training_examples(features, race, [RACE_PACE])
    return selection.forward_selection(train_df, Candidates.of(features, race).numeric)


def fit_linear_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear regression of each numeric target on qualifying time and report its error metrics."""
    features, race = _latest(spark, folder, baseline_columns(TARGETS))
    return fit_baselines(
        examples.build_training_examples(features, race, TARGETS), TARGETS
    )


def fit_linear_k_best(spark: SparkSession, folder: str) -> DataFrame:
    """Fit least squares on the ten best features and predict the training, holdout and target race rows."""
    return _fit_on_k_best(spark, folder, LeastSquares())


def fit_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a random forest on the ten best features and predict the training, holdout and target race rows."""
    return _fit_on_k_best(spark, folder, RANDOM_FOREST)


def fit_gradient_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Fit gradient-boosted trees on the ten best features and predict the training, holdout and target race rows."""
    return _fit_on_k_best(spark, folder, GRADIENT_BOOSTING)


def tune_k(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's cross-validated R-squared with 5 to 30 features."""
    return _build_pace_study(spark, folder).tune_k()


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return a leaderboard of three models, each trained on qualifying time alone and on its tuned number of features."""
    return _build_pace_study(spark, folder).compare().table()


def top_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each variant's ten most important features, out of the thirty best candidates."""
    return (
        _build_pace_study(spark, folder)
        .compare(sets=study.build_feature_sets([max(study.CANDIDATE_FEATURE_COUNTS)]))
        .top_features()
    )


def compare_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the cross-validation scores of ten selected features and of qualifying time alone, per numeric target."""
    return targets.compare_targets(*_latest(spark, folder), TARGETS, K_BEST)


def classify_finish(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each entrant's probability of finishing from pre-race features."""
    split_df = examples.with_holdout(
        examples.split_at_race(*_latest(spark, folder), ["finished"])
    )
    return with_finish_probability(split_df).selectExpr(
        *ENTRANT_KEY, "role", "target = 1 AS actual", "finish_probability"
    )
