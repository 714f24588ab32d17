from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from lapcast.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    make_documents,
    make_null_id_duplicates,
    edge_case_rows,
    preserves_input_columns,
)
from tests.support import assert_rows_equal

SOURCES = ["web"] * 10 + ["books"] * 4 + ["code", None]
ROWS = [
    (n, f"text {n}", "north", SOURCES[n * len(SOURCES) // 500]) for n in range(500)
] + edge_case_rows()


def collect_shard_assignments(sharded_df) -> dict:
    return {
        (row.shard, row.slot): (row.doc_id, row.text, row.lang, row.source)
        for row in sharded_df.collect()
    }


def test_shards_are_balanced_contiguous_and_stratified_by_source(spark, tmp_path):
    docs = make_documents(spark, ROWS)
    sharded_df = assign_shards(docs, 7)
    assignments = collect_shard_assignments(sharded_df)
    assert preserves_input_columns(sharded_df, docs)
    assert Counter(assignments.values()) == Counter(ROWS)

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(7):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        shard_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert len(shard_rows) in (72, 73)
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        for source, count in Counter(row[3] for row in ROWS).items():
            assert (
                abs(sum(row["source"] == source for row in shard_rows) - count / 7) < 2
            )


def test_order_depends_on_seed_not_partitioning(spark):
    docs = make_documents(spark, ROWS[::10])
    baseline = collect_shard_assignments(assign_shards(docs, 3))
    assert baseline == collect_shard_assignments(assign_shards(docs.repartition(4), 3))
    assert baseline == collect_shard_assignments(
        assign_shards(docs.withColumn("licence", F.col("doc_id") % 2), 3)
    )
    assert baseline != collect_shard_assignments(assign_shards(docs, 3, seed=1))


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    assert [
        slot
        for _, slot in collect_shard_assignments(
            assign_shards(make_documents(spark, ROWS[:3]), 40)
        )
    ] == [0, 0, 0]
    assert assign_shards(make_documents(spark, []), 40).collect() == []


def test_preserves_rows_that_differ_only_in_extra_columns(spark):
    docs = make_null_id_duplicates(spark)
    assert_rows_equal(assign_shards(docs, 2).drop("shard", "slot"), docs)


def test_nondeterministic_input_raises(spark):
    timestamped_df = make_documents(spark, ROWS[:3]).withColumn(
        "read_at", F.current_timestamp()
    )
    with pytest.raises(SparkRuntimeException, match="changed between two reads"):
        assign_shards(timestamped_df, 2).collect()
