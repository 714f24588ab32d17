"""Train multiple gradient-boosted tree models in shared passes, each with its own rows and features.

MLlib runs one job per tree level, per stage, per model. Here one job adds a level to all models: tasks aggregate
histograms over their blocks of binned rows, and only the chosen splits are collected. Thresholds, gains and step sizes
match ``GBTRegressor`` with squared loss, so a model is the same whether it is fitted alone or with others.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapcast.models.examples import input_array
from lapcast.models.summaries import to_matrix
from lapcast.runtime import checkpoint

# Bin and leaf indices must fit in one byte.
MAX_BINS = 255
MAX_DEPTH = 8
# Approximate number of rows per task, for a single model and across all of the task's models.
MODEL_ROWS_PER_TASK = 250_000
ROWS_PER_TASK = 1_000_000
# Update the cached predictions at this stage interval, so each pass applies only the trees added since the last update.
STAGES_PER_UPDATE = 5
UPDATES_PER_CHECKPOINT = 5

_EPSILON = np.finfo(float).eps


class BinnedRows(NamedTuple):
    """One model's ``count`` training rows as a DataFrame of blocks, with features binned by ``thresholds``."""

    features: Sequence[str]
    thresholds: Sequence[np.ndarray]
    count: int
    blocks: DataFrame


class _Tree(NamedTuple):
    """A regression tree stored level by level.

    Each level holds, per node, the split feature, the highest bin routed left, and the reduction in squared error.
    ``sums`` has one column per leaf: row count, sum of labels and sum of squared labels.
    """

    weight: float
    levels: tuple[tuple[np.ndarray, np.ndarray, np.ndarray], ...] = ()
    sums: np.ndarray | None = None

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        nodes = np.zeros(bins.shape[1], np.uint8)
        for features, split_bins, _ in self.levels:
            goes_right = np.zeros(len(nodes), bool)
            for node, (feature, split_bin) in enumerate(
                zip(features.tolist(), split_bins.tolist(), strict=True)
            ):
                goes_right |= (nodes == node) & (bins[feature] > split_bin)
            nodes = 2 * nodes + goes_right
        return nodes

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return (self.sums[1] / np.maximum(self.sums[0], 1) * self.weight).take(
            self.leaves(bins)
        )

    def deepened(self, histograms: np.ndarray) -> "_Tree":
        """Split each leaf to maximise variance reduction. Ties go to the first feature and the lowest bin."""
        left = histograms.cumsum(axis=3)
        right = left[..., -1:] - left
        is_valid = (left[0] > 0) & (right[0] > 0)
        sums = (
            self.sums
            if self.levels
            else (left + right)[:, :, is_valid[0].any(axis=1).argmax(), 0]
        )
        variance = _variance(sums)
        counts = np.maximum(sums[0], 1)[:, None, None]
        gains = (
            variance[:, None, None]
            - left[0] / counts * _variance(left)
            - right[0] / counts * _variance(right)
        )
        gains = np.where(is_valid, gains, 0).reshape(len(variance), -1)
        should_split = (gains.max(axis=1) > 0) & (
            (abs(variance) >= _EPSILON) | (not self.levels)
        )
        features, split_bins = np.divmod(gains.argmax(axis=1), histograms.shape[3])
        best = slice(None), np.arange(len(variance)), features, split_bins
        # An unsplit leaf routes all its rows to the left child.
        children = np.stack(
            [
                np.where(should_split, left[best], sums),
                np.where(should_split, right[best], 0),
            ],
            axis=2,
        )
        level = (
            features,
            np.where(should_split, split_bins, MAX_BINS),
            should_split * gains.max(axis=1) * sums[0],
        )
        return _Tree(self.weight, (*self.levels, level), children.reshape(3, -1))


class _Block(NamedTuple):
    """A block of one model's data. ``bins`` has one row per feature; ``predicted`` is ``None`` before the first tree."""

    model: int
    bins: np.ndarray
    target: np.ndarray
    predicted: np.ndarray | None = None

    def after(self, trees: Iterable[_Tree]) -> "_Block":
        predicted = self.predicted
        for tree in trees:
            predicted = tree.predict(self.bins) + (
                0 if predicted is None else predicted
            )
        return self._replace(predicted=predicted)

    def histograms(self, tree: _Tree, max_bins: int) -> np.ndarray:
        """Compute the three ``_Tree.sums`` by leaf, feature and bin. After the first tree, labels are twice the residuals."""
        labels = (
            self.target
            if self.predicted is None
            else 2 * (self.target - self.predicted)
        )
        num_leaves = 2 ** len(tree.levels)
        leaf_offsets = tree.leaves(self.bins).astype(int) * max_bins
        stat_weights = (None, labels, labels * labels)
        sums = np.empty((3, num_leaves, len(self.bins), max_bins))
        for feature, bins in enumerate(self.bins):
            indices = leaf_offsets + bins
            for stat, weights in enumerate(stat_weights):
                sums[stat, :, feature] = np.bincount(
                    indices, weights, num_leaves * max_bins
                ).reshape(num_leaves, -1)
        return sums


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted gradient-boosted tree model and its feature names."""

    features: Sequence[str]
    thresholds: Sequence[np.ndarray]
    trees: Sequence[_Tree]

    @property
    def importances(self) -> Sequence[float]:
        """Each feature's share of the reduction in squared error; all 0 if no tree splits."""
        reductions = np.zeros(len(self.features))
        for stage, tree in enumerate(self.trees):
            for features, _, gains in tree.levels:
                np.add.at(
                    reductions,
                    features,
                    gains * (tree.weight * (1 - tree.weight) if stage else 1),
                )
        return (reductions / (reductions.sum() or 1)).tolist()

    def predict(self, examples: DataFrame) -> DataFrame:
        @F.arrow_udf("double")
        def predict_batch(inputs: pa.Array) -> pa.Array:
            bins = _bin_inputs(to_matrix(inputs), self.thresholds)
            return pa.array(sum(tree.predict(bins) for tree in self.trees))

        return examples.withColumn(
            "predicted", predict_batch(input_array(self.features))
        )


def binned(
    rows: DataFrame, count: int, features: Sequence[str], max_bins: int, seed: int
) -> BinnedRows:
    """Bin the ``inputs`` arrays of ``count`` rows and checkpoint them with ``target`` as one block per partition."""
    thresholds = _compute_thresholds(
        rows, count, len(features), min(max_bins, count), seed
    )

    def serialize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = [
            (
                _bin_inputs(_require_finite(to_matrix(batch["inputs"])), thresholds),
                batch["target"].to_numpy(),
            )
            for batch in batches
        ]
        if chunks:
            bins, target = map(np.hstack, zip(*chunks, strict=True))
            yield pa.record_batch(
                {
                    "bins": [bins.tobytes()],
                    "target": [_require_finite(target).astype(float).tobytes()],
                }
            )

    return BinnedRows(
        features,
        thresholds,
        count,
        checkpoint(rows.mapInArrow(serialize_partition, "bins binary, target binary")),
    )


def fit_boosted_trees(
    models: Sequence[BinnedRows], stages: int, depth: int, step: float, max_bins: int
) -> list[BoostedTrees]:
    """Fit all ``models`` in ``stages * depth`` passes. The first tree has weight 1 and later trees weight ``step``."""
    blocks, ensembles, cached_stages = (
        _partition_blocks(models),
        [[] for _ in models],
        0,
    )
    needs_reduce = any(rows.count > MODEL_ROWS_PER_TASK for rows in models)
    for stage in range(stages):
        if stage % STAGES_PER_UPDATE == 0:
            should_checkpoint = (
                stage % (STAGES_PER_UPDATE * UPDATES_PER_CHECKPOINT) == 0
            )
            blocks, cached_stages = (
                _update_predictions(
                    blocks,
                    [trees[cached_stages:] for trees in ensembles],
                    should_checkpoint,
                ),
                stage,
            )
        pending_trees = [trees[cached_stages:] for trees in ensembles]
        current_trees = [_Tree(step if stage else 1.0)] * len(models)
        for _ in range(depth):
            histograms = blocks.mapPartitions(
                partial(_compute_histograms, pending_trees, current_trees, max_bins)
            )
            current_trees = _grow_one_level(
                current_trees,
                histograms.reduceByKey(np.add) if needs_reduce else histograms,
            )
        for trees, tree in zip(ensembles, current_trees, strict=True):
            trees.append(tree)
    blocks.unpersist()
    return [
        BoostedTrees(rows.features, rows.thresholds, trees)
        for rows, trees in zip(models, ensembles, strict=True)
    ]


def _partition_blocks(models: Sequence[BinnedRows]) -> RDD[_Block]:
    """Partition the blocks round-robin, largest models first. A model's partition count scales with its row count."""
    sc = models[0].blocks.sparkSession.sparkContext
    model_order = sorted(
        range(len(models)),
        key=lambda model: -models[model].count * len(models[model].features),
    )
    partition_counts = [
        math.ceil(models[model].count / MODEL_ROWS_PER_TASK) for model in model_order
    ]
    keyed_rdds = [
        models[model].blocks.rdd.mapPartitionsWithIndex(
            partial(_deserialize_blocks, model, range(end - num_partitions, end))
        )
        for model, num_partitions, end in zip(
            model_order, partition_counts, accumulate(partition_counts), strict=True
        )
    ]
    num_tasks = max(
        math.ceil(sum(rows.count for rows in models) / ROWS_PER_TASK),
        sc.defaultParallelism,
    )
    return (
        sc.union(keyed_rdds)
        .partitionBy(min(num_tasks, sum(partition_counts)), int)
        .values()
    )


def _deserialize_blocks(
    model: int, places: range, partition: int, rows: Iterable[tuple]
) -> Iterator[tuple[int, _Block]]:
    for bins, target_bytes in rows:
        target = np.frombuffer(target_bytes)
        block = _Block(
            model, np.frombuffer(bins, np.uint8).reshape(-1, len(target)), target
        )
        yield places[partition % len(places)], block


def _update_predictions(
    blocks: RDD[_Block], trees: Sequence[Sequence[_Tree]], should_checkpoint: bool
) -> RDD[_Block]:
    """Add each model's ``trees`` to its blocks' predictions, persist the result and unpersist the previous RDD."""
    updated_blocks = blocks.map(lambda block: block.after(trees[block.model])).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    if should_checkpoint:
        updated_blocks.checkpoint()
    updated_blocks.count()
    blocks.unpersist()
    return updated_blocks


def _compute_histograms(
    recent: Sequence[Sequence[_Tree]],
    growing: Sequence[_Tree],
    max_bins: int,
    blocks: Iterable[_Block],
) -> Iterable[tuple[int, np.ndarray]]:
    totals = {}
    for block in blocks:
        sums = block.after(recent[block.model]).histograms(
            growing[block.model], max_bins
        )
        totals[block.model] = totals.get(block.model, 0) + sums
    return totals.items()


def _grow_one_level(
    growing: Sequence[_Tree], histograms: RDD[tuple[int, np.ndarray]]
) -> list[_Tree]:
    trees_by_model = histograms.map(
        lambda kv: (kv[0], growing[kv[0]].deepened(kv[1]))
    ).collectAsMap()
    return [trees_by_model[model] for model in range(len(growing))]


def _variance(sums: np.ndarray) -> np.ndarray:
    counts = np.maximum(sums[0], 1)
    return (sums[2] - sums[1] * sums[1] / counts) / counts


def _bin_inputs(inputs: np.ndarray, thresholds: Sequence[np.ndarray]) -> np.ndarray:
    return np.array(
        [
            splits.searchsorted(values)
            for splits, values in zip(thresholds, inputs.T, strict=True)
        ],
        np.uint8,
    )


def _require_finite(values: np.ndarray) -> np.ndarray:
    if not np.isfinite(values).all():
        raise ValueError("Trees can't be fitted on NaN or infinite values")
    return values


def _compute_thresholds(
    rows: DataFrame, count: int, num_features: int, bins: int, seed: int
) -> list[np.ndarray]:
    """Compute each feature's split candidates. As in MLlib, they are quantiles of a sample that grows with ``bins``."""
    fraction = min(max(bins**2, 10_000) / count, 1)

    def find_feature_splits(group: pa.Table) -> pa.Table:
        splits = _find_split_points(group["col"].to_numpy(), fraction * count, bins)
        return pa.table(
            {
                "pos": group["pos"][:1],
                "cuts": pa.array([splits], pa.list_(pa.float64())),
            }
        )

    non_zero_df = (
        (_sample_like_mllib(rows, fraction, seed) if fraction < 1 else rows)
        .select(F.posexplode("inputs"))
        .filter("col != 0")
    )
    splits_by_feature = dict(
        non_zero_df.groupBy("pos")
        .applyInArrow(find_feature_splits, "pos int, cuts array<double>")
        .collect()
    )
    return [
        np.array(splits_by_feature.get(position, []))
        for position in range(num_features)
    ]


def _sample_like_mllib(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as MLlib. ``DataFrame.sample`` selects different rows for the same seed."""
    spark = rows.sparkSession
    derived_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
        seed
    ).nextInt()
    sampled_rdd = rows._jdf.javaRDD().sample(False, fraction, derived_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, rows._jdf.schema()), spark
    )


def _find_split_points(non_zero: np.ndarray, rows: float, bins: int) -> np.ndarray:
    """Return midpoints that split ``rows`` values into roughly equal-frequency ``bins``. Omitted values count as 0."""
    values, counts = np.unique(non_zero, return_counts=True)
    if (num_zeros := rows - len(non_zero)) > _EPSILON * len(non_zero) * 100:
        zero_index = values.searchsorted(0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, num_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints
    cumulative_counts = counts.cumsum().tolist()
    split_indices = []
    target_count = rows / bins
    for index in range(len(midpoints)):
        if abs(cumulative_counts[index] - target_count) < abs(
            cumulative_counts[index + 1] - target_count
        ):
            split_indices.append(index)
            target_count += rows / bins
    return midpoints[split_indices]
