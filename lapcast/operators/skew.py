"""Joins and window functions that stay parallel on skewed keys.

A mass-entry race or a works team can account for a third of a table. Aggregations handle this through partial
aggregation before the shuffle, but a window sorts each group in a single task. ``Groups`` therefore uses plain windows
for ordinary groups and range-partitions oversized groups into slices, combining the results of each slice with the
aggregates of the preceding slices. Both strategies give the same result.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapcast.functions.names import quoted
from lapcast.functions.numbers import null_to_zero
from lapcast.runtime import checkpoint

# Session config: maximum number of rows of one group to sort in a single task.
MAX_GROUP_ROWS = "spark.lapcast.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000
# Session config: target number of rows per task for ``repartition_by_row_count``.
TASK_ROWS = "spark.lapcast.taskRows"
DEFAULT_TASK_ROWS = 250_000
# Rows sampled from a group at the size limit (about 3% error). The estimate picks the strategy, never the result.
PROBES_PER_FULL_GROUP = 1000
# Maximum number of oversized groups to isolate with a filter. Above this, every group is sliced.
MAX_NAMED_GROUPS = 256
# Session config: maximum size of a table that ``prepare_join_side`` broadcasts.
MAX_BROADCAST_BYTES = "spark.lapcast.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 2**20
# Maximum build-side size per task in a shuffled hash join, as the hash table can't spill.
MAX_HASHED_BYTES = 64 * 2**20
# Number of 64-bit words in the ``prefilter_by_keys`` bitmap. A million keys give a 3% false positive rate.
BITMAP_WORDS = 2**19
# Cap on tasks producing partial sketches and matrices, since with few keys only a few tasks merge them.
MAX_PARTIAL_SUMMARIES = 4096
# Default column limit. Exceeding it suggests malformed input, such as values parsed as headers.
MAX_COLUMNS = 50_000

Order = Sequence[Column | str]


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with one row per key, using null-safe equality.

    AQE splits a skewed partition only if both sides come directly from a shuffle, which a ``lookup_df`` just
    grouped by ``keys`` does not. Null-safe equality hashes differently from the grouping, which forces that shuffle.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a join hint based on its estimated size, ahead of a join with a large table.

    A small ``df`` is broadcast; without the hint, Spark would shuffle the large table before learning the size.
    A larger one uses a shuffled hash join if each partition fits in a task, which avoids sorting the large table.
    """
    df = checkpoint(df)
    size_bytes = _estimate_size_bytes(df)
    if size_bytes <= _get_max_broadcast_bytes(df):
        return F.broadcast(df)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.hint("shuffle_hash")
        if size_bytes <= num_partitions * MAX_HASHED_BYTES
        else df
    )


def semi_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The ``rows`` whose non-null ``keys`` are in ``table``. Both are read more than once, so pass stored ones.

    The rows are shuffled only if neither the keys to keep nor those to leave out are few enough to broadcast.
    They are never sorted: more keys get more tasks, so that each can hash its share.
    """
    keys_df = lookup_df.select(*keys)
    max_broadcast_bytes = _get_max_broadcast_bytes(lookup_df)
    if (size_bytes := _estimate_size_bytes(keys_df)) <= max_broadcast_bytes:
        return df.join(F.broadcast(keys_df), list(keys), "left_semi")
    unmatched_keys_df = checkpoint(
        df.select(*keys).distinct().join(keys_df, list(keys), "left_anti")
    )
    if _estimate_size_bytes(unmatched_keys_df) <= max_broadcast_bytes:
        return join_lookup(df, F.broadcast(unmatched_keys_df), keys, "left_anti")
    num_partitions = math.ceil(size_bytes / MAX_HASHED_BYTES)
    if num_partitions > int(
        lookup_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        df = df.repartition(num_partitions, *keys)
        keys_df = keys_df.repartition(num_partitions, *keys)
    return df.join(keys_df.hint("shuffle_hash"), list(keys), "left_semi")


def _estimate_size_bytes(df: DataFrame) -> int:
    variable_width_types = ("string", "binary", "array", "struct", "map")
    size_exprs = [
        (
            f"8 + coalesce(octet_length(string({name})), 0)"
            if dtype.startswith(variable_width_types)
            else "8"
        )
        for name, dtype in df.dtypes
    ]
    return df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0


def _get_max_broadcast_bytes(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES, str(DEFAULT_MAX_BROADCAST_BYTES))
    )


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` are in ``lookup_df``, plus some false positives.

    Works like a Bloom filter ahead of an exact join; key types must match on both sides. ``df`` is not shuffled, and
    only a bitmap of bounded size is broadcast, regardless of the size of ``lookup_df``.
    """
    bit_index = f"pmod(xxhash64({', '.join(keys)}), {64 * BITMAP_WORDS})"
    word_index = F.expr(f"{bit_index} DIV 64")
    bit_mask = F.expr(f"shiftleft(1L, int({bit_index} % 64))")
    bitmap_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return df.join(F.broadcast(bitmap_df), is_set, "left_semi")


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the approximate ``row_count`` to bound partition size.

    Spark sizes partitions by compressed bytes and never exceeds the session's partition count, however large they get.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS, str(DEFAULT_TASK_ROWS)))
    )
    if num_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def column_names(
    names_df: DataFrame, instead: str, max_columns: float | None = None
) -> list[str]:
    """Collect the sorted distinct values of a single-column DataFrame for use as column names.

    The values are counted before being collected. If there are more than ``max_columns`` (default ``MAX_COLUMNS``),
    raises a ``ValueError`` that suggests ``instead`` as an alternative.
    """
    names_df = checkpoint(names_df.distinct())
    if (count := names_df.count()) > (
        MAX_COLUMNS if max_columns is None else max_columns
    ):
        raise ValueError(
            f"{count} columns are more than a table can have. Ask for fewer, or use {instead}."
        )
    return sorted(name for (name,) in names_df.collect())


class Running(NamedTuple):
    """A running aggregate of ``value`` whose partial results over two row ranges can be merged."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column | str) -> "Running":
        return cls(
            value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
        )

    @classmethod
    def min(cls, value: Column | str) -> "Running":
        return cls(value, F.min, F.least)

    @classmethod
    def max(cls, value: Column | str) -> "Running":
        return cls(value, F.max, F.greatest)

    @classmethod
    def count(cls) -> "Running":
        return cls.sum(F.lit(1))


@dataclass(frozen=True)
class Groups:
    """Rows grouped by non-null ``keys``. Chain methods to add window columns, then call ``rows`` for the result.

    ``size`` is the estimated total row count, if group sizes have been sampled.
    """

    keys: Sequence[str]
    ordinary: DataFrame | None
    oversized: DataFrame | None
    size: int = 0

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], sized_by: DataFrame | None = None
    ) -> "Groups":
        """Estimate group sizes and split off the oversized groups.

        To avoid computing ``df`` twice, pass as ``sized_by`` any cheaper DataFrame with at least as many rows per key.
        """
        groups = cls(
            keys, *_split_by_group_size(df, keys, df if sized_by is None else sized_by)
        )
        return groups._each(lambda part_df: part_df, checkpoint)

    @classmethod
    def of_distinct(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        deduplicate: Callable[[DataFrame], DataFrame] = DataFrame.distinct,
    ) -> "Groups":
        """Like ``of``, but deduplicates the rows. Ordinary groups reuse the window's shuffle to do so.

        ``deduplicate`` can be any aggregation that groups by ``keys`` and additional columns.
        """
        groups = cls(keys, *_split_by_group_size(df, keys, df))
        return groups._each(
            lambda part_df: deduplicate(
                repartition_by_row_count(part_df, keys, groups.size)
            ),
            lambda part_df: checkpoint(deduplicate(part_df)),
        )

    @classmethod
    def bounded(cls, df: DataFrame, keys: Sequence[str]) -> "Groups":
        """Skip size estimation for groups of bounded size, such as one driver's laps in one race."""
        return cls(keys, df, None)

    @classmethod
    def few(cls, df: DataFrame, keys: Sequence[str] = ()) -> "Groups":
        """Treat all groups as oversized, for low-cardinality keys such as season. No ``keys`` means a single group."""
        return cls(keys, None, df)

    def rows(self) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            [df for df in (self.ordinary, self.oversized) if df is not None],
        )

    def preceding(self, order: Order, **columns: Running) -> "Groups":
        """Add aggregates over each group's preceding rows, null for the first row. ``order`` must have no ties."""
        return self._each(
            lambda df: _aggregate_preceding(df, self.keys, order, columns),
            lambda df: _aggregate_preceding_in_slices(df, self.keys, order, columns),
        )

    def row_number(self, name: str, order: Order) -> "Groups":
        """Add a 1-based bigint row number within each group. ``order`` must have no ties."""

        def number_in_slices(df: DataFrame) -> DataFrame:
            counts_df = _aggregate_preceding_in_slices(
                df, self.keys, order, {name: Running.count()}
            )
            return counts_df.withColumn(name, null_to_zero(name) + 1)

        row_num = F.row_number().over(Window.partitionBy(*self.keys).orderBy(*order))
        return self._each(
            lambda df: df.withColumn(name, row_num.cast("bigint")), number_in_slices
        )

    def rank(
        self,
        name: str,
        order_by: Sequence[str],
        descending: bool = False,
        ties: str | None = None,
    ) -> "Groups":
        """Add a bigint rank within each group: 1 plus the number of rows that sort strictly earlier, nulls last.

        ``ties`` names an optional extra column holding the number of rows with the same rank.
        """
        order = [
            F.desc_nulls_last(column) if descending else F.asc_nulls_last(column)
            for column in order_by
        ]
        ties_col = ties or "_ties"

        def rank_with_window(df: DataFrame) -> DataFrame:
            window = Window.partitionBy(*self.keys).orderBy(*order)
            peers = window.rangeBetween(Window.currentRow, Window.currentRow)
            ranked_df = df.withColumns(
                {
                    name: F.rank().over(window).cast("bigint"),
                    ties_col: F.count("*").over(peers),
                }
            )
            return ranked_df.drop("_ties")

        def rank_by_value_counts(df: DataFrame) -> DataFrame:
            value_counts_df = df.groupBy(*self.keys, *order_by).agg(
                F.count("*").alias(ties_col)
            )
            ranks_df = _aggregate_preceding_in_slices(
                value_counts_df, self.keys, order, {name: Running.sum(ties_col)}
            )
            return join_lookup(
                df,
                ranks_df.withColumn(name, null_to_zero(name) + 1),
                [*self.keys, *order_by],
            ).drop("_ties")

        return self._each(rank_with_window, rank_by_value_counts)

    def overall(self, **columns: Column) -> "Groups":
        """Add aggregates over the whole group to each of its rows."""
        window = Window.partitionBy(*self.keys)
        agg_exprs = [aggregate.alias(name) for name, aggregate in columns.items()]
        return self._each(
            lambda df: df.withColumns(
                {name: aggregate.over(window) for name, aggregate in columns.items()}
            ),
            lambda df: join_lookup(
                df, df.groupBy(*self.keys).agg(*agg_exprs), self.keys
            ),
        )

    def _each(
        self,
        ordinary_fn: Callable[[DataFrame], DataFrame],
        oversized_fn: Callable[[DataFrame], DataFrame],
    ) -> "Groups":
        return Groups(
            self.keys,
            None if self.ordinary is None else ordinary_fn(self.ordinary),
            None if self.oversized is None else oversized_fn(self.oversized),
            self.size,
        )


def preceding_rows_window(keys: Sequence[str], order: Order) -> WindowSpec:
    """Return a window over a group's rows before the current row. Use it directly only for groups of bounded size."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _split_by_group_size(
    df: DataFrame, keys: Sequence[str], sized_by: DataFrame
) -> tuple[DataFrame | None, DataFrame | None, int]:
    """Return the rows of ordinary groups, the rows of oversized groups and the estimated total row count."""
    max_group_rows = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS))
    )
    fraction = min(PROBES_PER_FULL_GROUP / max_group_rows, 1.0)
    grouped_sample = (
        sized_by.select(*keys)
        .sample(fraction, seed=0)
        .groupingSets([list(keys), []], *keys)
    )
    counts_df = grouped_sample.agg(
        F.count("*").alias("count"), (F.grouping_id() > 0).alias("_total")
    )
    largest_df = counts_df.filter(
        F.col("_total") | (F.col("count") > max_group_rows * fraction)
    )
    largest_df = largest_df.orderBy(F.desc("_total"), F.desc("count")).limit(
        MAX_NAMED_GROUPS + 2
    )
    # Collect keys as strings, because Python would apply its local time zone to a timezone-naive timestamp.
    count_rows = largest_df.selectExpr(
        "count", *(f"string({key}) AS {key}" for key in keys)
    ).collect()
    estimated_rows = round(count_rows[0]["count"] / fraction) if count_rows else 0
    hot_groups = count_rows[1:]
    if not hot_groups:
        return df, None, estimated_rows
    if len(hot_groups) > MAX_NAMED_GROUPS:
        return None, df, estimated_rows

    def build_hot_key_filter(key: str) -> Column:
        values = {group[key] for group in hot_groups}
        in_values = F.col(key).isin(
            [
                F.lit(value).cast(df.schema[key].dataType)
                for value in sorted(values - {None})
            ]
        )
        return in_values | F.col(key).isNull() if None in values else in_values

    # One IN list per key column can be pushed down to the scan. It may match some ordinary groups, which is harmless.
    is_hot = reduce(and_, map(build_hot_key_filter, keys))
    return df.filter(~is_hot.eqNullSafe(True)), df.filter(is_hot), estimated_rows


def _aggregate_preceding(
    df: DataFrame, keys: Sequence[str], order: Order, columns: dict[str, Running]
) -> DataFrame:
    window = preceding_rows_window(keys, order)
    return df.withColumns(
        {name: agg.aggregate(agg.value).over(window) for name, agg in columns.items()}
    )


def _aggregate_preceding_in_slices(
    df: DataFrame, keys: Sequence[str], order: Order, columns: dict[str, Running]
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to ensure that both downstream branches see the same slices.
    partitioned_df = df.repartitionByRange(*keys, *order)
    sliced_df = checkpoint(
        partitioned_df.withColumns(
            {"_table": F.lit(0), "_slice": F.spark_partition_id()}
        )
    )
    group_keys = keys or ["_table"]
    slice_keys = [*group_keys, "_slice"]

    # One row per slice: this window is bounded by the number of shuffle partitions.
    totals_df = sliced_df.groupBy(*slice_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
    )
    preceding_slices = preceding_rows_window(group_keys, ["_slice"])
    carryover_df = totals_df.select(
        *slice_keys,
        *(
            agg.aggregate(name).over(preceding_slices).alias(f"_carried_{name}")
            for name, agg in columns.items()
        ),
    )

    merged_cols = {
        name: agg.merge(F.col(f"_carried_{name}"), F.col(name))
        for name, agg in columns.items()
    }
    within_slice_df = _aggregate_preceding(sliced_df, slice_keys, order, columns)
    return (
        within_slice_df.join(carryover_df, slice_keys)
        .withColumns(merged_cols)
        .select(*map(quoted, df.columns), *columns)
    )
