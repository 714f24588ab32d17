"""Near-duplicate detection using a meet-in-the-middle search over SimHash fingerprints.

Two fingerprints are within a Hamming radius if and only if some *variant* is within half that radius of both. Each
fingerprint therefore emits all its variants (2,081 for a radius of 4), and fingerprints that share one are linked.

Variants are partitioned into *cells* by their lowest bits. All variants of one fingerprint in one cell are shuffled
as a single row, a *bundle*, and expanded afterwards, which makes the shuffle tens of times smaller. Oversized cells
are split on additional bits, if necessary down to a single variant, which only fingerprints in its Hamming ball emit.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapcast.llm.arrays import run_start_mask
from lapcast.llm.components import find_connected_components
from lapcast.llm.frames import (
    document_key,
    join_source_rows,
    materialize,
    restore_passthrough_columns,
)
from lapcast.llm.simhash import (
    FINGERPRINT_BITS,
    bigint_array,
    bit_mask,
    distinct_fingerprints,
    simhash,
)
from lapcast.operators.skew import prepare_join_side, join_lookup

# Maximum number of variants that a task sorts at a time.
MAX_CELL_VARIANTS = 2**21
# Number of additional bits used to split an oversized cell.
_BITS_PER_SPLIT = 8


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's smallest id).

    Fingerprints are computed over all ``shingle``-word shingles of the full text, and are linked if they differ in at
    most ``radius`` bits. Null and empty texts have fingerprint 0, which is linked like any other. Duplicate rows
    produce one row; different texts with the same id produce one row each. Rows with a null id are linked too, but
    ``component_id`` is null only if the component has no other id. Other columns are ignored, and empty input
    produces empty output.
    """
    groups_df = _with_group_representative(docs, shingle, radius)
    return groups_df.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``, with all its columns.

    Ties on the id go to the smaller text hash, and null ids sort last.
    """
    representatives_df = (
        _with_group_representative(docs, shingle, radius)
        .filter("key = first")
        .select("key")
    )
    return restore_passthrough_columns(
        join_source_rows(representatives_df, docs, document_key("text"))
    )


def find_hamming_ball_edges(
    fingerprints_df: DataFrame, radius: int, max_cell_variants: int = MAX_CELL_VARIANTS
) -> DataFrame:
    """Return distinct edges ``left``, ``right`` between fingerprints that differ in at most ``radius`` bits.

    Some such pairs may be omitted, but the connected components are the same as for the full set of pairs.
    """
    if not 0 <= radius <= FINGERPRINT_BITS:
        raise ValueError(f"The radius must lie between 0 and {FINGERPRINT_BITS} bits.")
    half_radius = (radius + 1) // 2
    distinct_df = distinct_fingerprints(fingerprints_df)
    # Start with cells at most a quarter full on average, so that only heavily skewed cells need splitting.
    depth = min(
        (
            4
            * distinct_df.count()
            * _hamming_ball_size(FINGERPRINT_BITS, half_radius)
            // max_cell_variants
        ).bit_length(),
        FINGERPRINT_BITS,
    )
    bundles_df = _split_bundles(
        distinct_df.withColumn("variant", F.col("fingerprint")),
        range(depth),
        half_radius,
    )

    finalized_dfs = []
    while (
        depth < FINGERPRINT_BITS
        and not (
            oversized_df := _find_oversized_cells(
                bundles_df, depth, half_radius, max_cell_variants
            )
        ).isEmpty()
    ):
        finalized_dfs.append(bundles_df.join(oversized_df, "cell", "left_anti"))
        split_bits = range(depth, min(depth + _BITS_PER_SPLIT, FINGERPRINT_BITS))
        bundles_df = _split_bundles(
            bundles_df.join(oversized_df, "cell", "left_semi"), split_bits, half_radius
        )
        depth = split_bits.stop

    flip_masks = np.array(
        list(_generate_flip_masks(range(FINGERPRINT_BITS), half_radius)), np.int64
    ).view(np.uint64)
    cells = (
        reduce(DataFrame.unionByName, finalized_dfs, bundles_df)
        .drop("variant")
        .groupBy("depth", "cell")
    )
    return cells.applyInArrow(
        lambda cell: _find_cell_edges(cell, flip_masks, radius), "left long, right long"
    )


def _with_group_representative(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    fingerprints_df = materialize(simhash(docs, shingle, lambda _: F.lit(1)))
    components_df = find_connected_components(
        materialize(find_hamming_ball_edges(fingerprints_df, radius))
    ).withColumnRenamed("node", "fingerprint")
    with_root_df = fingerprints_df.join(
        components_df, "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    representative = F.min_by(
        "key", F.struct(F.col("key.doc_id").isNull(), "key")
    ).alias("first")
    return join_lookup(
        with_root_df, with_root_df.groupBy("root").agg(representative), ["root"]
    )


def _generate_flip_masks(bits: range, max_flips: int) -> Iterator[int]:
    """Generate every bit mask with at most ``max_flips`` of ``bits`` set."""
    return (
        bit_mask(positions)
        for count in range(max_flips + 1)
        for positions in combinations(bits, count)
    )


def _hamming_ball_size(num_bits: int, radius: int) -> int:
    return sum(comb(num_bits, count) for count in range(radius + 1))


def _flipped_bit_count() -> Column:
    return F.bit_count(F.expr("fingerprint ^ variant"))


def _split_bundles(bundles_df: DataFrame, bits: range, half_radius: int) -> DataFrame:
    """Split each bundle on every assignment of ``bits`` within its remaining flip budget. Higher bits stay free."""
    masks_by_flip_count = F.array(
        *(
            bigint_array(_generate_flip_masks(bits, half_radius - flip_count))
            for flip_count in range(half_radius + 1)
        )
    )
    exploded_df = bundles_df.select(
        "fingerprint",
        "variant",
        F.explode(masks_by_flip_count[_flipped_bit_count()]).alias("flips"),
    )
    split_df = exploded_df.selectExpr(
        "fingerprint", "variant ^ flips AS variant", f"{bits.stop} AS depth"
    )
    return split_df.withColumn(
        "cell", F.col("variant").bitwiseAND(bit_mask(range(bits.stop)))
    )


def _find_oversized_cells(
    bundles_df: DataFrame, depth: int, half_radius: int, max_cell_variants: int
) -> DataFrame:
    bundle_sizes = bigint_array(
        _hamming_ball_size(FINGERPRINT_BITS - depth, half_radius - flip_count)
        for flip_count in range(half_radius + 1)
    )
    cell_sizes_df = bundles_df.groupBy("cell").agg(
        F.sum(bundle_sizes[_flipped_bit_count()]).alias("variants")
    )
    return prepare_join_side(
        cell_sizes_df.filter(F.col("variants") > max_cell_variants).select("cell")
    )


def _find_cell_edges(cell: pa.Table, flip_masks: np.ndarray, radius: int) -> pa.Table:
    """Link fingerprints that collide on a variant to the one nearest that variant, rather than pairwise.

    A pair collides on several variants but is emitted for only one: the midpoint where the smaller fingerprint has
    the lower half of their differing bits flipped. Every edge of a minimum spanning forest is still emitted, because
    a third fingerprint nearer to such an edge's midpoint would give a path of shorter edges between its endpoints.
    """
    variants, fingerprints = _find_variant_collisions(
        cell, flip_masks, (radius + 1) // 2
    )
    nearest_first = np.lexsort(
        (fingerprints, np.bitwise_count(fingerprints ^ variants), variants)
    )
    variants = variants[nearest_first]
    fingerprints = fingerprints[nearest_first]
    nearest = fingerprints[
        np.maximum.accumulate(np.arange(len(fingerprints)) * run_start_mask(variants))
    ]

    left = np.minimum(nearest, fingerprints)
    right = np.maximum(nearest, fingerprints)
    left_flips = left ^ variants
    right_flips = right ^ variants
    distance = np.bitwise_count(left ^ right)
    at_midpoint = (np.bitwise_count(right_flips) == distance // 2) & (
        left_flips <= ((right_flips - np.uint64(1)) & ~right_flips)
    )
    is_edge = at_midpoint & (distance > 0) & (distance <= radius)
    return pa.table(
        {"left": left[is_edge].view(np.int64), "right": right[is_edge].view(np.int64)}
    )


def _find_variant_collisions(
    cell: pa.Table, flip_masks: np.ndarray, half_radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Spell out a cell's variants. Returns those emitted more than once, beside the fingerprints that emit them."""
    fingerprints = cell["fingerprint"].to_numpy().view(np.uint64)
    cell_mask = np.uint64(2 ** cell["depth"][0].as_py() - 1)
    flipped_bits = (fingerprints ^ cell["cell"].to_numpy().view(np.uint64)) & cell_mask
    high_bit_masks = flip_masks[flip_masks & cell_mask == 0]

    variants, source_fingerprints = [], []
    for flip_count in range(half_radius + 1):
        selected = np.bitwise_count(flipped_bits) == flip_count
        masks = high_bit_masks[
            np.bitwise_count(high_bit_masks) <= half_radius - flip_count
        ]
        variants.append(
            np.bitwise_xor.outer((fingerprints ^ flipped_bits)[selected], masks).ravel()
        )
        source_fingerprints.append(np.repeat(fingerprints[selected], len(masks)))
    variants = np.concatenate(variants)
    source_fingerprints = np.concatenate(source_fingerprints)

    order = np.argsort(variants)
    is_run_start = run_start_mask(variants[order])
    collision_indices = order[~(is_run_start & np.roll(is_run_start, -1))]
    return variants[collision_indices], source_fingerprints[collision_indices]
