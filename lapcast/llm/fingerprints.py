"""Document fingerprinting and near-duplicate search with permuted block tables (Manku, Jain and Das Sarma, 2007)."""

from functools import reduce
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapcast.llm.frames import materialize
from lapcast.llm.simhash import (
    FINGERPRINT_BITS,
    bigint_array,
    hamming_distance,
    bit_mask,
    distinct_fingerprints,
    simhash,
)
from lapcast.operators.skew import prepare_join_side

_BUCKET_KEY = ["mask", "bucket"]


def fingerprint_documents(docs: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Return each document's ``doc_id`` and 64-bit SimHash ``fingerprint`` over shingles of ``shingle_size`` words.

    Each shingle is weighted by its frequency times its length in bytes. Long words tend to be rare, so length is a
    proxy for inverse document frequency, and a fingerprint depends only on its own text, regardless of text length.

    Null and empty texts get fingerprint 0. Duplicate rows produce one row; different texts with the same id, or a null
    id, produce one row each. To join results back to the input even if ids are null or duplicated, use ``key``, which
    is ``frames.document_key("text")``. Other columns are ignored, and empty input produces empty output.
    """
    return simhash(docs, shingle_size, F.octet_length).select(
        "key.doc_id", "fingerprint", "key"
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def find_fingerprint_neighbours(
    fingerprints: DataFrame,
    radius: int = 3,
    key_blocks: int = 3,
    max_bucket_size: int = 1024,
) -> DataFrame:
    """Return each distinct ``fingerprint`` with matches within Hamming distance ``radius``, as sorted ``neighbours``.

    Bits are assigned round-robin to ``radius + key_blocks`` blocks. Neighbours match in at least ``key_blocks`` of
    them, so there is one table per combination of blocks, and only fingerprints in the same bucket are compared. Keying
    a table by masked blocks is equivalent to permuting those blocks to the front.

    Buckets larger than ``max_bucket_size`` are recursively split into further tables, keyed by the bits in which their
    members differ. No neighbours are missed. Null fingerprints are ignored, and duplicates count once.
    """
    if (
        radius < 0
        or key_blocks < 1
        or radius + key_blocks > FINGERPRINT_BITS
        or max_bucket_size < 2**radius
    ):
        raise ValueError(
            "Every block needs a bit, and a bucket needs room for 2 ** radius members."
        )
    blocks = [
        range(first_bit, FINGERPRINT_BITS, radius + key_blocks)
        for first_bit in range(radius + key_blocks)
    ]
    masks = bigint_array(
        bit_mask(chain(*combination))
        for combination in combinations(blocks, key_blocks)
    )
    entries = _assign_buckets(distinct_fingerprints(fingerprints), masks)

    small_bucket_dfs = []
    while not (
        oversized_buckets := _find_oversized_buckets(entries, max_bucket_size, radius)
    ).isEmpty():
        small_bucket_dfs.append(
            entries.join(oversized_buckets, _BUCKET_KEY, "left_anti")
        )
        entries = materialize(
            _assign_buckets(
                entries.join(oversized_buckets, _BUCKET_KEY), F.col("finer_masks")
            ).distinct()
        )

    members = F.collect_set("fingerprint").alias("members")
    buckets = (
        reduce(DataFrame.unionByName, small_bucket_dfs, entries)
        .groupBy(*_BUCKET_KEY)
        .agg(members)
    )

    def with_neighbours(member: Column) -> Column:
        bucket_neighbours = F.filter(
            "members", lambda other: hamming_distance(member, other).between(1, radius)
        )
        return F.struct(member.alias("fingerprint"), bucket_neighbours.alias("near"))

    matches_df = buckets.filter(F.size("members") > 1).select(
        F.inline(F.transform("members", with_neighbours))
    )
    neighbours = F.sort_array(F.array_distinct(F.flatten(F.collect_list("near"))))
    return (
        matches_df.filter(F.size("near") > 0)
        .groupBy("fingerprint")
        .agg(neighbours.alias("neighbours"))
    )


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    entries = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return entries.withColumn("bucket", F.expr("fingerprint & mask"))


def _find_oversized_buckets(
    entries: DataFrame, max_bucket_size: int, radius: int
) -> DataFrame:
    """Return the oversized buckets, each with ``radius + 1`` finer masks. Neighbours match under at least one mask."""
    varying_mask = F.expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying")
    bucket_stats = entries.groupBy(*_BUCKET_KEY).agg(
        F.count("*").alias("members"), varying_mask
    )
    all_bits = bigint_array(bit_mask([bit]) for bit in range(FINGERPRINT_BITS))
    varying_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(F.col("varying")) != 0)

    def extend_mask(block: Column) -> Column:
        block_bits = F.filter(varying_bits, lambda _, i: i % (radius + 1) == block)
        return F.aggregate(
            block_bits, F.col("mask"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    finer_masks = F.transform(F.sequence(F.lit(0), F.lit(radius)), extend_mask).alias(
        "finer_masks"
    )
    return prepare_join_side(
        materialize(
            bucket_stats.filter(F.col("members") > max_bucket_size).select(
                *_BUCKET_KEY, finer_masks
            )
        )
    )
