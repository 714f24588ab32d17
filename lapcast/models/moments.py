"""Means and co-moments of a few dozen columns: the sufficient statistics for correlations and least squares.

A single pass aggregates the examples into a small matrix per target and block. All linear fits and cross-validation
scores are computed from those matrices, so additional feature sets or folds need no extra pass over the data.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapcast.models.examples import input_array
from lapcast.models.summaries import to_matrix, aggregate_arrays_by_key


@dataclass(frozen=True)
class Moments:
    """Statistics of ``count`` rows: per-column mean, min and max, and the scatter matrix (centred cross-product sums)."""

    columns: Sequence[str]
    count: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, columns: Sequence[str] = ()) -> "Moments":
        mean = values.mean(axis=0)
        deviations = values - mean
        return cls(
            columns,
            len(values),
            mean,
            values.min(axis=0),
            values.max(axis=0),
            deviations.T @ deviations,
        )

    @classmethod
    def pooled(
        cls, parts: Sequence["Moments"], columns: Sequence[str] = ()
    ) -> "Moments":
        """Merge partial moments. The total scatter is the within-group scatter plus the between-group scatter."""
        if not parts:
            zeros = np.zeros(len(columns))
            return cls(columns, 0, zeros, zeros, zeros, np.diag(zeros))
        counts = np.array([part.count for part in parts])
        means = np.array([part.mean for part in parts])
        mean = np.average(means, axis=0, weights=counts)
        scatter = sum(part.scatter for part in parts) + ((means - mean).T * counts) @ (
            means - mean
        )
        low = np.min([part.low for part in parts], axis=0)
        high = np.max([part.high for part in parts], axis=0)
        return cls(columns, int(counts.sum()), mean, low, high, scatter)

    @classmethod
    def unpacked(cls, packed: np.ndarray, columns: Sequence[str] = ()) -> "Moments":
        matrix = packed[1:].reshape(-1, math.isqrt(len(packed)) - 1)
        return cls(columns, int(packed[0]), *matrix[:3], matrix[3:])

    def packed(self) -> np.ndarray:
        return np.concatenate(
            [[self.count], self.mean, self.low, self.high, self.scatter.ravel()]
        )

    def positions(self, columns: Sequence[str]) -> list[int]:
        return [self.columns.index(column) for column in columns]

    def varies(self, column: str) -> bool:
        """Return whether the column is non-constant. Checks min and max, as rounding gives constants a tiny scatter."""
        index = self.columns.index(column)
        return bool(
            self.low[index] < self.high[index]
            and 0 < self.scatter[index, index] < np.inf
        )

    def correlation(self, col1: str, col2: str) -> float | None:
        """Return the Pearson correlation, or ``None`` if either column is constant."""
        if not (self.varies(col1) and self.varies(col2)):
            return None
        i, j = self.positions([col1, col2])
        return max(
            -1.0,
            min(
                1.0,
                float(self.scatter[i, j])
                / math.sqrt(self.scatter[i, i] * self.scatter[j, j]),
            ),
        )

    def r_squared(self, squared_error: float) -> float | None:
        """Return R-squared given the sum of squared errors on these rows, or ``None`` if ``target`` is constant."""
        index = self.columns.index("target")
        return (
            float(1 - squared_error / self.scatter[index, index])
            if self.varies("target")
            else None
        )


@dataclass(frozen=True)
class BlockMoments:
    """The moments of each non-empty block."""

    columns: Sequence[str]
    blocks: Mapping[int, Moments]

    def over(self, blocks: Iterable[int] | None = None) -> Moments:
        """Return the pooled moments of the given blocks, or of all blocks by default."""
        block_ids = (
            self.blocks.keys() if blocks is None else self.blocks.keys() & blocks
        )
        return Moments.pooled(
            [self.blocks[block] for block in sorted(block_ids)], self.columns
        )


def compute_block_moments(examples: DataFrame, features: Sequence[str]) -> BlockMoments:
    """Compute per-block moments of ``target`` and ``features``. Without a ``block`` column, all rows are in block 0."""
    return compute_moments_by_target(
        examples.withColumn("target_column", F.lit("")), {"": features}
    )[""]


def compute_moments_by_target(
    examples: DataFrame, features: Mapping[str, Sequence[str]]
) -> dict[str, BlockMoments]:
    """Like ``compute_block_moments``, but for several targets in one pass, each with its own ``features``."""
    targets = list(features)
    columns = {target: ["target", *names] for target, names in features.items()}
    default_columns = columns[targets[0]]
    overrides = {
        target: input_array(names)
        for target, names in columns.items()
        if names != default_columns
    }
    vector = F.coalesce(
        *(F.when(F.col("target_column") == name, x) for name, x in overrides.items()),
        input_array(default_columns)
    )
    block = F.col("block") if "block" in examples.columns else F.lit(0)
    key_col = (
        block * len(targets)
        + F.array_position(F.lit(targets), F.col("target_column"))
        - 1
    )

    moments_by_target = {target: {} for target in targets}
    for key, packed in aggregate_arrays_by_key(
        examples.select(key_col.alias("key"), vector.alias("x")),
        _compute_batch_moments,
        _merge_moments,
    ).items():
        target = targets[key % len(targets)]
        moments_by_target[target][key // len(targets)] = Moments.unpacked(
            packed, columns[target]
        )
    return {
        target: BlockMoments(columns[target], moments_by_target[target])
        for target in targets
    }


def _compute_batch_moments(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    keys = batch["key"].to_numpy()
    for key in np.unique(keys):
        yield key, Moments.of(
            to_matrix(batch["x"].take(np.flatnonzero(keys == key)))
        ).packed()


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return Moments.pooled([Moments.unpacked(left), Moments.unpacked(right)]).packed()
