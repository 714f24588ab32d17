"""Test that results are unchanged when every step loses its shuffle output, as it would on executor failure."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapcast.llm import recipe
from lapcast.llm.near_dedup import drop_near_duplicates
from lapcast.llm.packing import pack_pieces
from lapcast.llm.sharding import assign_shards
from lapcast.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import make_documents, edge_case_rows, text
from tests.support import assert_rows_equal, to_tuples

ROWS = [
    (n, text(n % 40, 30 + n), "north", ("web", "web", "books")[n % 3])
    for n in range(90)
] + edge_case_rows(300)
OPERATORS = {
    "sharding": lambda docs: assign_shards(docs, 4),
    "mixing": recipe.MIXTURE.apply,
    "packing": lambda docs: pack_pieces(
        docs.withColumn("length", F.pmod(F.xxhash64("text"), 20) + 1), 32
    ),
    "near_dedup": drop_near_duplicates,
    "substring_dedup": remove_repeated_passages,
}


def lose_shuffle_output(spark: SparkSession) -> None:
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_simulated_shuffle_loss_triggers_recomputation(spark):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda value: call_count.add(1) or value, "long")
    shuffled_df = spark.range(4).select(counting_udf("id")).distinct()
    shuffled_df.collect()
    shuffled_df.collect()
    assert call_count.value == 4
    lose_shuffle_output(spark)
    shuffled_df.collect()
    assert call_count.value == 8


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_shuffle_recomputation(spark, monkeypatch, name):
    docs = make_documents(spark, ROWS)
    expected = to_tuples(OPERATORS[name](docs))
    original_checkpoint = type(docs).checkpoint

    def checkpoint_with_shuffle_loss(df: DataFrame) -> DataFrame:
        # With AQE, a lazy checkpoint runs all of its shuffles immediately and defers only the final stage.
        checkpointed_df = original_checkpoint(df, eager=False)
        lose_shuffle_output(spark)
        checkpointed_df.write.format("noop").mode("append").save()
        lose_shuffle_output(spark)
        return checkpointed_df

    monkeypatch.setattr(type(docs), "checkpoint", checkpoint_with_shuffle_loss)
    assert_rows_equal(OPERATORS[name](docs), expected)
