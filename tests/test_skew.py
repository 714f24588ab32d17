import random
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lapcast.operators import skew
from lapcast.operators.skew import Groups, Running, prepare_join_side, join_lookup
from lapcast.runtime import (
    CHECKPOINT_DIR,
    scratch_folder,
    get_shared_folder,
    session_settings,
)
from tests.support import assert_rows_equal, executed_plan, table

SCHEMA = "team string, id int, score int"


def make_skewed_rows() -> list[tuple]:
    choice = random.Random(1).choice
    return [
        (
            choice(["hot"] * 4 + ["warm"] * 2 + list("abcdef")),
            n,
            choice([None, 0, 0, 0, 1, 2, n]),
        )
        for n in range(150)
    ]


def compute_expected_row(row: tuple, rows: list[tuple]) -> tuple:
    team, row_id, score = row
    group = [other for other in rows if other[0] == team]
    prior_scores = [
        other[2] for other in group if other[1] < row_id and other[2] is not None
    ]
    higher_ranked = [
        other
        for other in group
        if other[2] is not None and (score is None or other[2] > score)
    ]
    running_aggs = (
        (sum(prior_scores), min(prior_scores), max(prior_scores))
        if prior_scores
        else (None, None, None)
    )
    position = sum(other[1] <= row_id for other in group)
    return (
        *row,
        *running_aggs,
        position,
        len(higher_ranked) + 1,
        sum(other[2] == score for other in group),
        len(group),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("limit", "named", "parts"),
    [(1000, 64, (True, False)), (20, 64, (True, True)), (20, 1, (False, True))],
    ids=["no hot group", "two hot groups", "too many hot groups to name"],
)
def test_window_columns_match_brute_force(spark, monkeypatch, limit, named, parts):
    rows = make_skewed_rows()
    monkeypatch.setattr(skew, "MAX_NAMED_GROUPS", named)
    with session_settings(spark, {skew.MAX_GROUP_ROWS: str(limit)}):
        groups = Groups.of_distinct(table(spark, SCHEMA, rows + rows[:9]), ["team"])
    assert (groups.ordinary is not None, groups.oversized is not None) == parts

    windowed_df = (
        groups.preceding(
            ["id"],
            total=Running.sum("score"),
            low=Running.min("score"),
            high=Running.max("score"),
        )
        .row_number("position", ["id"])
        .rank("rank", ["score"], descending=True, ties="ties")
        .overall(size=F.count("*"))
        .rows()
        .select(
            "team",
            "id",
            "score",
            "total",
            "low",
            "high",
            "position",
            "rank",
            "ties",
            "size",
        )
    )
    assert_rows_equal(windowed_df, [compute_expected_row(row, rows) for row in rows])


@pytest.mark.usefixtures("as_if_large")
def test_detects_hot_groups_with_timestamp_ntz_and_null_keys(spark):
    day = datetime(2023, 3, 12, 2, 30)
    df = table(
        spark,
        "day timestamp_ntz, car string",
        [(day, None)] * 9 + [(day, "a"), (None, None), (None, None)],
    )
    groups = Groups.of_distinct(df, ["day", "car"])
    assert_rows_equal(groups.oversized, [(day, None)])
    assert_rows_equal(groups.ordinary, [(day, "a"), (None, None)])


@pytest.mark.usefixtures("as_if_large")
def test_global_row_number_avoids_single_partition(spark):
    numbered_df = (
        Groups.few(spark.range(100)).row_number("place", [F.desc("id")]).rows()
    )
    assert "SinglePartition" not in executed_plan(numbered_df)
    assert_rows_equal(numbered_df, [(n, 100 - n) for n in range(100)])
    assert Groups.few(spark.range(0)).row_number("place", ["id"]).rows().isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_join_lookup_allows_aqe_to_split_skewed_partitions(spark):
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 10 < 9, -1, id) AS key", "xxhash64(id) AS value"
    )
    thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, thresholds):
        assert "skew=true" in executed_plan(
            join_lookup(df, df.groupBy("key").count(), ["key"])
        )


def test_join_lookup_is_null_safe(spark):
    df = table(spark, "key int", [(None,), (0,), (1,)])
    labels_df = table(spark, "key int, label string", [(None, "x")])
    assert_rows_equal(
        join_lookup(df, labels_df, ["key"]), [(None, "x"), (0, None), (1, None)]
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("name_length", "broadcast"), [(10, True), (2000, False)])
def test_join_side_is_broadcast_only_within_size_limit(spark, name_length, broadcast):
    names_df = table(
        spark, "id bigint, name string", [(1, "x" * name_length), (2, None)]
    )
    with session_settings(spark, {skew.MAX_BROADCAST_BYTES: "1000"}):
        assert (
            "BroadcastHashJoin"
            in executed_plan(spark.range(9).join(prepare_join_side(names_df), "id"))
        ) == broadcast


@pytest.mark.parametrize("count", [20_000, 60_000])
def test_distinct_rows_per_partition_stay_bounded_as_table_grows(spark, count):
    df = spark.range(count).selectExpr("id DIV 10 AS team", "id DIV 2 AS id")
    with session_settings(spark, {skew.TASK_ROWS: "1000", skew.MAX_GROUP_ROWS: "5000"}):
        partition_counts_df = (
            Groups.of_distinct(df, ["team"])
            .rows()
            .groupBy(F.spark_partition_id())
            .count()
        )
        total_rows, max_partition_rows = partition_counts_df.agg(
            F.sum("count"), F.max("count")
        ).first()
    assert total_rows == count // 2
    assert max_partition_rows < 1000


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = skew.prefilter_by_keys(
        spark.range(100_000), spark.range(0, 100_000, 10), ["id"]
    )
    assert filtered_df.filter("id % 10 = 0").count() == 10_000
    assert filtered_df.count() < 10_100


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    assert (
        spark.conf.get(CHECKPOINT_DIR)
        in scratch_folder(spark, "trial")
        != scratch_folder(spark, "trial")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    fake_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_folder(fake_spark)
