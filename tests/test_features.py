import numpy as np
import pytest
from pyspark.sql import functions as F

from lapcast.functions.times import timestamp_literal
from lapcast.operators import quality
from lapcast.operators.features import FEATURES_SCHEMA, NUMERIC_INPUTS
from lapcast.operators.indicators import with_indicator_columns
from lapcast.plans.transform import update_features
from lapcast.runtime import checkpoint
from tests.support import NAN, assert_rows_equal, table, to_tuples


def test_feature_table_matches_declared_schema(messy):
    assert (len(FEATURES_SCHEMA), len(NUMERIC_INPUTS)) == (61, 43)
    assert messy.feature_rows().schema.simpleString() == FEATURES_SCHEMA.simpleString()


CATEGORY_ROWS = [
    ("St. Vale `GP`", "Red"),
    ("ST. VALE `GP`", "red"),
    ("St. Vale `GP`", None),
    ("Ring", "o'blue"),
]


def test_one_hot_encodes_categories_as_named_columns(spark):
    encoded_df = with_indicator_columns(
        table(spark, "eventname string, teamid string", CATEGORY_ROWS)
    )
    assert encoded_df.columns[2:] == [
        "event_ring",
        "event_st. vale `gp`",
        "team_o'blue",
        "team_red",
    ]
    expected_flags = [(False, True, False, True)] * 2 + [
        (False, True, False, False),
        (True, False, True, False),
    ]
    assert_rows_equal(
        encoded_df,
        [
            (*row, *flags)
            for row, flags in zip(CATEGORY_ROWS, expected_flags, strict=True)
        ],
    )


def test_high_cardinality_input_gets_one_column_per_category(spark):
    df = table(
        spark,
        "eventname string, teamid string",
        [(f"e{n:04d}", None) for n in range(4200)],
    )
    encoded_df = with_indicator_columns(df)
    assert encoded_df.columns[2:] == [f"event_e{n:04d}" for n in range(4200)]
    assert_rows_equal(encoded_df.where("event_e4199").select("eventname"), [("e4199",)])


def test_exceeding_max_columns_raises_unless_indicators_are_specified(
    spark, monkeypatch
):
    df = table(spark, "eventname string, teamid string", CATEGORY_ROWS)
    monkeypatch.setattr("lapcast.operators.skew.MAX_COLUMNS", 3)
    assert with_indicator_columns(df).columns[2:] == [
        "event_ring",
        "event_st. vale `gp`",
        "team_o'blue",
        "team_red",
    ]
    with pytest.raises(ValueError, match="4 columns"):
        with_indicator_columns(df, max_columns=3)
    encoded_df = with_indicator_columns(df, ["team_red", "team_green"]).drop(
        "eventname", "teamid"
    )
    assert_rows_equal(encoded_df, [(True, False)] * 2 + [(False, False)] * 2)


def test_wide_output_is_repartitioned_by_cell_count(spark, monkeypatch):
    df = checkpoint(
        table(spark, "eventname string, teamid string", CATEGORY_ROWS * 10).coalesce(1)
    )
    expected = to_tuples(with_indicator_columns(df))
    monkeypatch.setattr("lapcast.operators.indicators.CELLS_PER_TASK", 8)
    encoded_df = with_indicator_columns(df)
    assert (
        encoded_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 2
    )
    assert_rows_equal(encoded_df, expected)


def test_drop_sparse_columns_keeps_column_at_threshold(spark):
    df = table(
        spark,
        "`one.value` string, none double, full int",
        [("", NAN, 0)] + [(None, None, 0)] * 9,
    )
    assert quality.drop_sparse_columns(df).table.columns == ["one.value", "full"]
    assert quality.drop_sparse_columns(df, 89, always_keep=["none"]).table.columns == [
        "none",
        "full",
    ]


def test_feature_profile_matches_numpy_statistics(planted):
    columns = ["qtime_s", "startingposition", "p2_num_laps", "p3_speedst_max"]
    features_pdf = planted.toPandas()
    profile = to_tuples(quality.profile_features(planted, columns))
    assert len(profile) == 2 * len(columns)
    for season, feature, null_count, non_null_count, *statistics in profile:
        series = features_pdf.loc[features_pdf.seasonyear == season, feature]
        values = np.sort(series.dropna())
        assert (null_count, non_null_count) == (len(series) - len(values), len(values))
        if not non_null_count:
            assert statistics == [None] * 6
            continue
        assert statistics[:3] == pytest.approx([values[0], values.mean(), values[-1]])
        for quantile, value in zip((0.25, 0.5, 0.75), statistics[3:], strict=True):
            assert (
                np.abs(
                    np.flatnonzero(values == value) + 1 - quantile * non_null_count
                ).min()
                <= 0.01 * non_null_count + 1
            )
