"""Train the trees of many trials in shared passes over the examples.

A search over 26 feature counts and 5 folds needs 130 ensembles per model, and MLlib would scan the examples a dozen
times for each. Here, one pass adds a level to every tree of every trial: tasks build partial histograms, a shuffle
merges them and finds each feature's best split, and only those splits are collected.

Within a trial, different feature counts also share trees for as long as they choose the same splits. They usually
do, because they differ only in the weakest features.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapcast.functions.numbers import round_to_significant_digits
from lapcast.models.examples import input_array, deterministic_uniform
from lapcast.models.learner import Trial, TrialSet
from lapcast.models.summaries import KeyedArrays, to_matrix, aggregate_arrays_by_key
from lapcast.runtime import checkpoint
from lapcast.schemas import ENTRANT_KEY

NUM_BINS = 32
# Candidate thresholds are exact quantiles over all rows, after rounding to this many significant digits. Rounding bounds
# the number of distinct values to count, and unlike a quantile sketch the result does not depend on partitioning.
THRESHOLD_DIGITS = 4
# Per-task memory limit for histograms. A tree level that exceeds it is split across several passes.
HISTOGRAM_BYTES_PER_PASS = 256 * 2**20

# Cumulative probabilities that a bootstrap sample draws a given row 0, 1, 2, ... times.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(draws) for draws in range(12)])


@dataclass(frozen=True)
class EnsembleShape:
    """An ensemble of ``stages`` boosted trees, averaged over bootstrap ``samples`` (1 disables resampling).

    As in MLlib, the first tree has weight 1 and each later tree has weight ``learning_rate``.
    """

    depth: int
    samples: int = 1
    stages: int = 1
    learning_rate: float = 0.1


class _Tree(NamedTuple):
    """A regression tree: per level, each node's split feature and the highest bin that goes left, plus the leaf values."""

    levels: tuple[tuple[np.ndarray, np.ndarray], ...] = ()
    values: np.ndarray = np.zeros(1)

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        rows = np.arange(len(bins))
        nodes = np.zeros(len(bins), int)
        for features, split_bins in self.levels:
            nodes = 2 * nodes + (bins[rows, features[nodes]] > split_bins[nodes])
        return nodes


class _Chain(NamedTuple):
    """The boosted trees of one trial and bootstrap sample, shared by the ``sizes`` with identical splits so far."""

    trial: int
    sample: int
    sizes: tuple[int, ...]
    grown: tuple[_Tree, ...] = ()
    growing: _Tree = _Tree()

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return sum(
            (tree.values[tree.leaves(bins)] for tree in self.grown), np.zeros(len(bins))
        )

    def deepened(self, splits: np.ndarray) -> Iterator["_Chain"]:
        """Split every leaf on its best feature, yielding one chain per group of sizes that choose the same features."""
        gains, split_bins, left_mean, right_mean = splits.reshape(
            4, len(self.growing.values), -1
        )
        sizes_by_features = defaultdict(list)
        for size in self.sizes:
            sizes_by_features[tuple(gains[:, :size].argmax(axis=1))].append(size)
        for features, sizes in sizes_by_features.items():
            best_index = np.arange(len(features)), np.array(features)
            level = best_index[1], split_bins[best_index].astype(int)
            tree = _Tree(
                (*self.growing.levels, level),
                np.column_stack(
                    [left_mean[best_index], right_mean[best_index]]
                ).ravel(),
            )
            yield self._replace(sizes=tuple(sizes), growing=tree)

    def next_stage(self, weight: float) -> "_Chain":
        weighted_tree = self.growing._replace(values=self.growing.values * weight)
        return self._replace(grown=(*self.grown, weighted_tree), growing=_Tree())


class _BatchLayout(NamedTuple):
    """The trials and per-feature thresholds that a task needs to select and bin a trial's data in a batch."""

    trials: Sequence[Trial]
    thresholds: dict[str, np.ndarray]

    def binned(self, batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        columns = zip(
            self.thresholds.items(), to_matrix(batch["inputs"]).T, strict=True
        )
        return {
            name: np.searchsorted(bin_edges, values).astype(np.uint8)
            for (name, bin_edges), values in columns
        }


def squared_errors(trial_set: TrialSet, shape: EnsembleShape) -> list[np.ndarray]:
    """Implement ``Learner.squared_errors`` for regression trees. All trials share one pass per level, memory permitting."""
    df, layout = trial_set.shared(_prepare_inputs)
    trials = trial_set.trials
    samples = range(shape.samples)
    df = df.withColumn(
        "draws", F.array(*(deterministic_uniform(sample + 1) for sample in samples))
    ).drop(*ENTRANT_KEY)

    chains = [
        _Chain(index, sample, tuple(trial.sizes))
        for index, trial in enumerate(trials)
        for sample in samples
    ]
    max_features = max(len(trial.features) for trial in trials)
    for stage in range(shape.stages):
        for level in range(shape.depth):
            chains_per_pass = max(
                HISTOGRAM_BYTES_PER_PASS
                // (2**level * max_features * NUM_BINS * 2 * 8),
                1,
            )
            chunks = [
                chains[start : start + chains_per_pass]
                for start in range(0, len(chains), chains_per_pass)
            ]
            chains = [
                chain
                for chunk in chunks
                for chain in _grow_one_level(df, layout, chunk)
            ]
        chains = [
            chain.next_stage(shape.learning_rate if stage else 1) for chain in chains
        ]

    errors = aggregate_arrays_by_key(
        df, partial(_compute_squared_errors, layout, chains, shape.samples)
    )
    return [
        errors[index].reshape(len(trial.sizes), -1)
        for index, trial in enumerate(trials)
    ]


def _prepare_inputs(trial_set: TrialSet) -> tuple[DataFrame, _BatchLayout]:
    """Checkpoint the feature matrix and compute its bin thresholds. Neither depends on the ensemble shape."""
    inputs = input_array(trial_set.features).alias("inputs")
    df = checkpoint(trial_set.examples.select(*ENTRANT_KEY, "block", "target", inputs))
    return df, _BatchLayout(
        trial_set.trials, _compute_thresholds(df, trial_set.features)
    )


def _compute_thresholds(
    df: DataFrame, features: Sequence[str]
) -> dict[str, np.ndarray]:
    exploded_df = df.select(F.posexplode("inputs")).withColumn("size", F.abs("col"))
    rounded = F.signum("col") * round_to_significant_digits("size", THRESHOLD_DIGITS)
    counts_df = exploded_df.groupBy("pos", rounded.alias("value")).count()
    probabilities = ", ".join(str(step / NUM_BINS) for step in range(1, NUM_BINS))
    quantiles = (
        counts_df.groupBy("pos")
        .agg(F.expr(f"percentile(value, array({probabilities}), count)"))
        .collect()
    )
    return {
        features[position]: np.unique(bin_edges)
        for position, bin_edges in sorted(quantiles)
    }


def _grow_one_level(
    df: DataFrame, layout: _BatchLayout, chains: Sequence[_Chain]
) -> Iterator[_Chain]:
    splits = aggregate_arrays_by_key(
        df, partial(_compute_histograms, layout, chains), finish=_find_best_splits
    )
    for index, chain in enumerate(chains):
        yield from chain.deepened(splits[index])


def _compute_histograms(
    layout: _BatchLayout, chains: Sequence[_Chain], batch: pa.RecordBatch
) -> KeyedArrays:
    """For each chain, sum the batch's row weights and weighted residuals by leaf, feature and bin."""
    binned = layout.binned(batch)
    blocks = batch["block"].to_numpy()
    target = batch["target"].to_numpy()
    draws = to_matrix(batch["draws"])
    weights = (
        np.searchsorted(_POISSON_CDF, draws).astype(float)
        if draws.shape[1] > 1
        else np.ones_like(draws)
    )
    for trial_index, indexed_chains in groupby(
        enumerate(chains), key=lambda pair: pair[1].trial
    ):
        trial = layout.trials[trial_index]
        train_mask = np.isin(blocks, list(trial.fitted_on))
        inputs = np.column_stack([binned[name] for name in trial.features])
        for chain_index, chain in indexed_chains:
            sampled_rows = np.flatnonzero(train_mask * weights[:, chain.sample])
            bins = inputs[sampled_rows, : max(chain.sizes)]
            weight = weights[sampled_rows, chain.sample]
            num_features, num_leaves = bins.shape[1], len(chain.growing.values)
            flat_indices = (
                (chain.growing.leaves(bins) * num_features * NUM_BINS)[:, None]
                + np.arange(num_features) * NUM_BINS
                + bins
            ).ravel()
            terms = weight, weight * (target[sampled_rows] - chain.predict(bins))
            yield chain_index, np.array(
                [
                    np.bincount(
                        flat_indices,
                        term.repeat(num_features),
                        num_leaves * num_features * NUM_BINS,
                    )
                    for term in terms
                ]
            )


def _find_best_splits(histograms: np.ndarray) -> np.ndarray:
    """Return the best split per leaf and feature: its squared error reduction, its bin, and the left and right means."""
    left_weight, left_sum = histograms.reshape(2, -1, NUM_BINS).cumsum(axis=2)
    right_weight = left_weight[:, -1:] - left_weight
    right_sum = left_sum[:, -1:] - left_sum
    left_mean = left_sum / np.maximum(left_weight, 1)
    right_mean = right_sum / np.maximum(right_weight, 1)
    gains = (
        (left_mean - right_mean) ** 2
        * left_weight
        * right_weight
        / np.maximum(left_weight[:, -1:], 1)
    )
    # Cast to single precision so that equally good splits tie regardless of summation order.
    gains = gains.astype(np.float32)
    # If no split has a positive gain, use the last bin, which sends every row to the left child.
    split_bins = np.where(gains.max(axis=1) > 0, gains.argmax(axis=1), NUM_BINS - 1)
    best_index = np.arange(len(split_bins)), split_bins
    return np.array(
        [gains[best_index], split_bins, left_mean[best_index], right_mean[best_index]],
        float,
    )


def _compute_squared_errors(
    layout: _BatchLayout, chains: Sequence[_Chain], samples: int, batch: pa.RecordBatch
) -> KeyedArrays:
    """For each trial, sum the batch's squared errors by feature count and evaluation set."""
    binned = layout.binned(batch)
    blocks = batch["block"].to_numpy()
    target = batch["target"].to_numpy()
    for trial_index, trial_chains in groupby(chains, key=attrgetter("trial")):
        trial = layout.trials[trial_index]
        eval_masks = np.column_stack(
            [np.isin(blocks, list(eval_blocks)) for eval_blocks in trial.scored_on]
        )
        eval_rows = np.flatnonzero(eval_masks.any(axis=1))
        bins = np.column_stack([binned[name][eval_rows] for name in trial.features])
        predicted = np.zeros((len(trial.sizes), len(eval_rows)))
        for chain in trial_chains:
            predicted[np.isin(trial.sizes, chain.sizes)] += (
                chain.predict(bins) / samples
            )
        squared_residuals = (predicted - target[eval_rows]) ** 2
        yield trial_index, np.column_stack(
            [squared_residuals[:, mask].sum(axis=1) for mask in eval_masks[eval_rows].T]
        )
