from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from lapcast.functions import names, numbers, times
from tests.support import NAN, SECOND, assert_rows_equal, table


@pytest.mark.parametrize(
    ("text", "column", "folder"),
    [
        ("LapTime", "laptime", "laptime"),
        ("Top  Speed (kph)", "top_speed_kph", "top_speed_kph"),
        (" São\N{NO-BREAK SPACE}\tVale 湖.", "_so_vale_", "_são_vale_湖"),
        ("A - B", "a__b", "a__b"),
        ("!!!", "", ""),
    ],
)
def test_column_names_are_ascii_and_slugs_preserve_unicode_letters(
    spark, text, column, folder
):
    assert names.stored_name(text) == column
    assert_rows_equal(
        spark.range(1).select(
            names.normalize_column_name(F.lit(text)), names.slugify(F.lit(text))
        ),
        [(column, folder)],
    )


def test_display_and_short_names(spark):
    name_exprs = names.slug_to_display_name(
        F.lit("70th_são__ÉLAN")
    ), names.short_event_name(F.lit("São Vale GRAND PRIX"))
    assert_rows_equal(
        spark.range(1).select(*name_exprs), [("70th São  Élan", "são_vale")]
    )


def test_colliding_column_names_are_rejected(spark):
    assert names.normalize_columns(
        table(spark, "`A.B` int, `Lap Time` int", [])
    ).columns == ["ab", "lap_time"]
    with pytest.raises(ValueError, match="laptime"):
        names.normalize_columns(table(spark, "LapTime int, `Lap.Time` int", []))


def test_only_duration_columns_are_converted_to_seconds(spark):
    rows = [
        (-SECOND // 2, timedelta(days=1, microseconds=5), "soft"),
        (None, None, None),
    ]
    laps_df = table(
        spark, "nanos bigint, span interval day to second, tyre string", rows
    )
    converted_df = times.with_seconds_columns(
        laps_df, ["nanos", "span", "tyre", "absent"]
    )
    assert converted_df.columns == ["nanos", "span", "tyre", "nanos_s", "span_s"]
    assert_rows_equal(
        converted_df.select("nanos_s", "span_s"),
        [(-0.5, 86400.000005), (None, None)],
        tolerance=1e-15,
    )


@pytest.mark.usefixtures("as_if_large")
def test_utc_timestamps_are_unaffected_by_dst_gap(spark):
    new_york_dst_gap_time = datetime(2023, 3, 12, 2, 30, 15, 250000)
    timestamp_col = times.utc_ntz_to_timestamp(F.col("clock"))
    converted_df = table(
        spark, "clock timestamp_ntz", [(new_york_dst_gap_time,)]
    ).select(
        timestamp_col,
        times.format_run_timestamp(timestamp_col),
        timestamp_col == times.timestamp_literal(new_york_dst_gap_time),
    )
    assert_rows_equal(
        converted_df,
        [(new_york_dst_gap_time.replace(tzinfo=timezone.utc), "20230312_023015", True)],
    )


def test_ratios_round_ties_to_even(spark):
    ratios_df = table(spark, "a int, b int", [(5, 8), (25, 8), (3, 8), (1, 0)]).select(
        numbers.rounded_ratio("a", "b")
    )
    assert_rows_equal(ratios_df, [(0.62,), (3.12,), (0.38,), (None,)])


def test_significant_digits_and_nan(spark):
    values_df = numbers.nan_to_null(
        table(spark, "x double", [(123456.0,), (1.2345e-20,), (float("inf"),), (NAN,)]),
        ["x"],
    )
    rounded_df = values_df.dropna().select(numbers.round_to_significant_digits("x", 3))
    assert_rows_equal(
        rounded_df, [(123000.0,), (1.23e-20,), (float("inf"),)], tolerance=0
    )
