"""SimHash (Charikar, 2002): 64-bit fingerprints with a small Hamming distance for texts that share most terms."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapcast.llm.frames import evaluate_once, document_key, materialize
from lapcast.llm.text import ascii_lower, split_words

FINGERPRINT_BITS = 64


def simhash(
    docs: DataFrame, shingle_size: int, weight_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return the ``key`` and bigint ``fingerprint`` of each distinct (id, text) pair.

    Terms are ASCII-lowercased shingles of ``shingle_size`` words; a shorter text is a single term. Each occurrence
    of a term adds ``weight_fn(term)`` to the bits set in its XXH64 hash and subtracts it from the others. A
    fingerprint bit is 1 if its sum is positive, so a tie gives 0, as does a text without words.

    Weights are aggregated map-side, so only one row per document is shuffled.
    """
    if shingle_size < 1:
        raise ValueError("A shingle holds at least one word.")
    key_cols = ["doc_id", "text_hash"]
    tokenized = docs.select(document_key("text"), "text").select("key.*", "text")
    tokenized = tokenized.select(
        *key_cols, evaluate_once(words=split_words(ascii_lower("text")))
    )
    n_terms = F.greatest(F.size("words") - shingle_size + 1, F.lit(1))
    word_cols = [f"word_{i}" for i in range(shingle_size)]
    shingles = F.arrays_zip(
        *(F.slice("words", i + 1, n_terms) for i in range(shingle_size))
    )
    terms = tokenized.select(
        *key_cols, F.inline_outer(shingles).alias(*word_cols)
    ).withColumn("term", F.concat_ws(" ", *word_cols))

    term_weight = (
        F.when(F.col(word_cols[0]).isNotNull(), weight_fn(F.col("term")))
        .otherwise(0)
        .cast("bigint")
    )
    weighted_hashes = terms.select(
        *key_cols, F.xxhash64("term").alias("hash"), term_weight.alias("weight")
    )
    bit_sums = (
        F.expr(f"sum(weight * (shiftright(hash, {bit}) & 1)) AS for_{bit}")
        for bit in range(FINGERPRINT_BITS)
    )
    totals = weighted_hashes.groupBy(*key_cols).agg(
        F.sum("weight").alias("total"), *bit_sums
    )
    bits_sql = " | ".join(
        f"shiftleft(bigint(for_{bit} > total - for_{bit}), {bit})"
        for bit in range(FINGERPRINT_BITS)
    )
    return totals.select(
        F.struct(*key_cols).alias("key"), F.expr(bits_sql).alias("fingerprint")
    )


def distinct_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return distinct non-null fingerprints. Small partitions are not coalesced, as the rows fan out downstream."""
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct = fingerprints.select("fingerprint").dropna().distinct()
    return materialize(distinct.repartition(num_partitions, "fingerprint"))


def hamming_distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def bit_mask(bits: Iterable[int]) -> int:
    """Return the signed bigint with exactly the given ``bits`` set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def bigint_array(masks: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(f'{mask}L' for mask in masks)})")
