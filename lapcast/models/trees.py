"""Random forests and gradient-boosted trees, trained by MLlib. Boosted models can also be fitted in shared passes."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapcast.models import boosting, tree_trials
from lapcast.models.examples import SEED, input_array
from lapcast.models.learner import FitSpec, Model, TrialSet
from lapcast.models.tree_trials import EnsembleShape
from lapcast.runtime import checkpoint, run_concurrently, scratch_folder
from lapcast.schemas import ENTRANT_KEY

ROWS_PER_TASK = 250_000
# Small inputs are still split across up to this many tasks, provided each has enough rows to justify its overhead.
SMALL_INPUT_TASKS = 8
MIN_ROWS_PER_TASK = 1_000

_PARTITIONED_KEY = "laid_out"
_SUPPORTED_BOOSTING_PARAMS = {
    "maxIter",
    "maxDepth",
    "stepSize",
    "lossType",
    "maxBins",
    "seed",
}


def laid_out(examples: DataFrame) -> DataFrame:
    """Repartition and sort ``examples`` by key, then checkpoint them. Several fits can share the result.

    MLlib's sampling depends on partition and row order, so a deterministic layout makes fits reproducible.
    """
    if _PARTITIONED_KEY in examples.columns:
        return examples
    partitioned_df = examples.repartition(
        _num_tasks(examples.count(), MIN_ROWS_PER_TASK), *ENTRANT_KEY
    )
    return checkpoint(
        partitioned_df.sortWithinPartitions(*ENTRANT_KEY).withColumn(
            _PARTITIONED_KEY, F.lit(True)
        )
    )


def _num_tasks(num_rows: int, min_rows_per_task: int) -> int:
    return max(
        math.ceil(num_rows / ROWS_PER_TASK),
        min(num_rows // min_rows_per_task, SMALL_INPUT_TASKS),
        1,
    )


@dataclass(frozen=True)
class TreeModel:
    """A fitted ensemble and its feature names."""

    spark: SparkSession
    features: Sequence[str]
    ensemble: Transformer

    @cached_property
    def importances(self) -> Sequence[float]:
        """Each feature's share of the reduction in squared error; all 0 if no tree splits."""
        if len(self.features) == 1:
            return self.ensemble.featureImportances.toArray().tolist()
        reductions = self.error_reductions()
        return (reductions / (reductions.sum() or 1)).tolist()

    def error_reductions(self) -> np.ndarray:
        """Compute the reduction in training squared error from each feature's splits, summed over all trees.

        MLlib's built-in importances weight every tree equally, regardless of its contribution. The nodes are read from
        the saved model's Parquet data because fetching them individually would take several JVM calls per node.
        """
        model_path = scratch_folder(self.spark, "trees")
        self.ensemble.write().save(model_path)
        nodes_df = self.spark.read.parquet(f"{model_path}/data")
        nodes_df = (
            nodes_df.select("treeID", "nodeData.*")
            if "nodeData" in nodes_df.columns
            else nodes_df
        )
        reduction = F.col("gain") * F.col("impurityStats")[0]
        if isinstance(self.ensemble, GBTRegressionModel):
            # Each later tree h is fitted to twice the residual, so adding s * h reduces the error by (s - s²) times its gain.
            step_size = self.ensemble.getStepSize()
            reduction *= F.when(
                F.col("treeID") > 0, step_size * (1 - step_size)
            ).otherwise(1)
        totals = dict(
            nodes_df.filter("leftChild >= 0")
            .groupBy("split.featureIndex")
            .agg(F.sum(reduction))
            .collect()
        )
        return np.array([totals.get(index, 0.0) for index in range(len(self.features))])

    def predict(self, examples: DataFrame) -> DataFrame:
        assembled_df = examples.withColumn(
            "features", array_to_vector(input_array(self.features))
        )
        return self.ensemble.transform(assembled_df).drop("features")


@dataclass(frozen=True)
class TreeEnsemble:
    """The learner for an MLlib tree regressor with the given ``params``.

    Trials are only compared with each other, so they use the cheaper ``trial_shape``.
    """

    estimator: type[Estimator]
    params: Mapping[str, Any]
    trial_shape: EnsembleShape
    rows_worth_a_task: int = 10_000

    def fit(self, examples: DataFrame, features: Sequence[str]) -> TreeModel:
        training_df = self._in_tasks(examples, examples.count())
        training_df = training_df.select(
            "target", array_to_vector(input_array(features)).alias("features")
        )
        estimator = self.estimator(
            labelCol="target", predictionCol="predicted", **self.params
        )
        return TreeModel(examples.sparkSession, features, estimator.fit(training_df))

    def squared_errors(self, trial_set: TrialSet) -> list[np.ndarray]:
        return tree_trials.squared_errors(trial_set, self.trial_shape)

    def _in_tasks(self, examples: DataFrame, num_rows: int) -> DataFrame:
        if not num_rows:
            raise ValueError("There are no rows to fit trees on")
        return laid_out(examples).coalesce(_num_tasks(num_rows, self.rows_worth_a_task))


class BoostedEnsemble(TreeEnsemble):
    """The learner for ``GBTRegressor``. Each fit runs hundreds of short Spark jobs, which multiple models can share."""

    def fit_together(self, specs: Sequence[FitSpec]) -> list[Model]:
        """Fit the models jointly, or separately if the params go beyond plain least-squares boosting."""
        if not specs:
            return []
        spark = specs[0].examples.sparkSession
        estimator = self.estimator(**self.params)
        depth = estimator.getMaxDepth()
        max_bins = estimator.getMaxBins()
        seed = estimator.getSeed()
        is_supported = (
            self.params.keys() <= _SUPPORTED_BOOSTING_PARAMS
            and estimator.getLossType() == "squared"
        )
        if not (
            is_supported
            and 0 < depth <= boosting.MAX_DEPTH
            and max_bins <= boosting.MAX_BINS
        ):
            return run_concurrently(spark, lambda spec: self.fit(*spec), specs)

        def bin_examples(spec: FitSpec) -> boosting.BinnedRows:
            df = spec.examples.select(
                *ENTRANT_KEY, "target", input_array(spec.features).alias("inputs")
            )
            num_rows = df.count()
            return boosting.binned(
                self._in_tasks(df, num_rows)["target", "inputs"],
                num_rows,
                spec.features,
                max_bins,
                seed,
            )

        binned_datasets = run_concurrently(spark, bin_examples, specs)
        return boosting.fit_boosted_trees(
            binned_datasets,
            estimator.getMaxIter(),
            depth,
            estimator.getStepSize(),
            max_bins,
        )


# The forest has 100 bootstrapped trees that consider every feature at each split. Boosting uses 100 stages of depth 3.
RANDOM_FOREST = TreeEnsemble(
    RandomForestRegressor,
    {
        "numTrees": 100,
        "maxDepth": 8,
        "featureSubsetStrategy": "all",
        "maxBins": 64,
        "seed": SEED,
    },
    EnsembleShape(depth=4, samples=5),
    rows_worth_a_task=MIN_ROWS_PER_TASK,
)
# The effective learning rate is 0.1. MLlib fits each stage to twice the residual (the loss gradient), so stepSize is halved.
GRADIENT_BOOSTING = BoostedEnsemble(
    GBTRegressor,
    {
        "maxIter": 100,
        "maxDepth": 3,
        "stepSize": 0.05,
        "lossType": "squared",
        "maxBins": 128,
        "seed": SEED,
    },
    EnsembleShape(depth=3, stages=4),
)
