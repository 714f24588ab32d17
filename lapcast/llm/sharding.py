"""Stratified sharding: split a corpus into shards that each preserve its source proportions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapcast.llm.frames import (
    join_source_rows,
    materialize,
    row_key,
    seeded_sort_keys,
    restore_passthrough_columns,
)
from lapcast.operators.skew import Groups, prepare_join_side


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within that shard, both zero-based and contiguous.

    Rows are ranked within each source in a seeded random order, then sorted globally by rank divided by source size,
    which interleaves the sources evenly. The result is split into ``num_shards`` ranges whose row counts differ by at
    most one. Any contiguous range within a shard also preserves the source proportions. Only keys are ranked, so the
    texts are shuffled just once.

    Ties on relative rank are broken by source, and null is treated as a regular source. Every row gets a unique slot
    and keeps all its columns, even if it is a duplicate or its id or text is null, empty or very long. Existing
    columns with the output names are overwritten. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    key = row_key("text", "source")
    keys = materialize(docs.select(key, F.struct("source").alias("stratum")))
    total = max(keys.count(), 1)
    stratum_counts = prepare_join_side(keys.groupBy("stratum").count())

    ranked = (
        Groups.few(keys, ["stratum"]).row_number("rank", seeded_sort_keys(seed)).rows()
    )
    relative_rank = ((F.col("rank") - 0.5) / F.col("count")).alias("fraction")
    relative_ranks = materialize(
        ranked.join(stratum_counts, "stratum").select("key", "stratum", relative_rank)
    )
    interleaved = (
        Groups.few(relative_ranks).row_number("place", ["fraction", "stratum"]).rows()
    )

    sharded = interleaved.withColumn(
        "shard", F.expr(f"int((place - 1) * {num_shards} DIV {total})")
    )
    slots = sharded.selectExpr(
        "key",
        "shard",
        f"place - 1 - (shard * {total}L + {num_shards - 1}) DIV {num_shards} AS slot",
    )
    return restore_passthrough_columns(
        join_source_rows(materialize(slots), docs, key), "shard", "slot"
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` to a new ``output_dir``, partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in filename order yields its rows in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)
