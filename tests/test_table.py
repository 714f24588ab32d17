from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapcast.plans.maintenance import compact
from lapcast.runtime import session_settings
from lapcast.sources.table import (
    BUCKET_BYTES,
    MAX_PARTS_PER_BUCKET,
    Part,
    Table,
    _select_parts_to_compact,
)
from tests.support import assert_rows_equal, executed_plan, table

SCHEMA = "seasonyear int, name string, value int"


@pytest.fixture
def stored(spark, tmp_path) -> Table:
    return Table(
        spark,
        str(tmp_path / "São Vale [laps] 100%"),
        StructType.fromDDL(SCHEMA),
        ["seasonyear", "name"],
    )


def test_missing_table_reads_as_empty_or_raises_when_required(stored):
    assert not stored.exists()
    assert stored.read().isEmpty()
    assert stored.read().schema == stored.schema
    with pytest.raises(FileNotFoundError):
        stored.read(required=True)


@pytest.mark.usefixtures("as_if_large")
def test_upsert_replaces_all_rows_for_matching_keys_and_reads_without_shuffle(
    spark, stored
):
    stored.append(
        table(
            spark,
            SCHEMA,
            [(2023, "a", 1), (2023, "a", 1), (2023, None, 2), (2024, "a", 3)],
        )
    )
    snapshot_df = stored.read()
    file_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(stored.path).rglob("*.parquet")
    }
    for _ in range(2):
        stored.upsert(
            table(spark, SCHEMA, [(2023, "a", 9), (2023, None, 8), (None, "new", 7)])
        )
    stored.append(table(spark, SCHEMA, [(2023, "a", 10)]))
    stored.upsert(table(spark, SCHEMA, []))

    assert_rows_equal(
        stored.read(),
        [
            (2023, "a", 9),
            (2023, "a", 10),
            (2023, None, 8),
            (None, "new", 7),
            (2024, "a", 3),
        ],
    )
    assert_rows_equal(stored.read([2024]), [(2024, "a", 3)])
    assert "Exchange" not in executed_plan(stored.read())
    assert snapshot_df.count() == 4
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in file_mtimes.items())


def test_single_key_upsert_reads_and_rewrites_only_its_bucket(spark, stored):
    stored = replace(stored, counted=True)
    stored.append(
        table(spark, SCHEMA, [(2023, f"n{n}", n) for n in range(200)]).coalesce(1)
    )
    updates_df = table(spark, SCHEMA, [(2023, "n7", -1), (2023, "n7", -2)])
    with session_settings(spark, {BUCKET_BYTES: "500"}):
        stored.compact()
        parts_before = set(stored.parts())
        assert len(parts_before) >= 4
        assert len(stored.read_around(updates_df).inputFiles()) == 1
        stored.upsert(updates_df)
    assert len(parts_before - set(stored.parts())) == 1
    assert_rows_equal(
        stored.row_counts(), [(2023, f"n{n}", 1 + (n == 7)) for n in range(200)]
    )
    assert_rows_equal(stored.read().filter("name = 'n7'"), updates_df)


@pytest.mark.parametrize("settled_by", ["compaction", "append", "upsert"])
def test_deferred_writes_merge_on_read_until_compaction_or_regular_write(
    spark, stored, settled_by
):
    stored = replace(stored, counted=True)
    stored.append(
        table(
            spark,
            SCHEMA,
            [(2023, "a", 1), (2023, None, 2), (2023, "b", 3), (2024, "a", 4)],
        )
    )
    stored.upsert(
        table(spark, SCHEMA, [(2023, "a", 5), (2023, None, 6), (None, "c", 7)]),
        defer=True,
    )
    stored.upsert(
        table(spark, SCHEMA, [(2023, "a", 8), (2023, "a", 8), (None, "c", 9)]),
        defer=True,
    )
    stored.append(table(spark, SCHEMA, [(2023, "a", 10)]), defer=True)
    expected = [
        *[(2023, "a", 8)] * 2,
        (2023, "a", 10),
        (2023, None, 6),
        (2023, "b", 3),
        (2024, "a", 4),
        (None, "c", 9),
    ]
    assert stored.obsolete_folders() == []
    assert_rows_equal(stored.read(), expected)
    assert_rows_equal(
        stored.row_counts([2023]), [(2023, "a", 3), (2023, None, 1), (2023, "b", 1)]
    )

    if settled_by == "compaction":
        stored.compact(max_loads=9)
    else:
        expected.append((2022, "d", 11))
        getattr(stored, settled_by)(table(spark, SCHEMA, expected[-1:]))
    assert_rows_equal(stored.read(), expected)
    assert "Join" not in executed_plan(stored.read())


def test_writes_auto_compact_small_parts(spark, stored):
    for n in range(MAX_PARTS_PER_BUCKET + 2):
        stored.append(table(spark, SCHEMA, [(2023, "a", n)]))
    assert len(stored.parts()) < MAX_PARTS_PER_BUCKET
    assert_rows_equal(
        stored.read().select("value"), [(n,) for n in range(MAX_PARTS_PER_BUCKET + 2)]
    )


def test_auto_compaction_bounds_part_count_over_a_day_of_batches_and_skips_large_part():
    large_part = Part("bulk", "", 2023, 0, 1, 1, 10**9)
    parts = [large_part]
    for batch in range(1440):
        if to_compact := _select_parts_to_compact(parts):
            merged = large_part._replace(
                load=f"fold {batch}", size=sum(part.size for part in to_compact)
            )
            parts = [part for part in parts if part not in to_compact] + [merged]
        parts.append(large_part._replace(load=f"batch {batch}", size=1000))
        assert len(parts) <= MAX_PARTS_PER_BUCKET
    assert large_part in parts


def test_compaction_deletes_only_loads_written_by_current_run(spark, stored):
    stored.append(table(spark, SCHEMA, [(2023, "a", 1), (2023, "b", 2)]))
    [first_part], later_run_table = stored.parts(), replace(stored)
    later_run_table.upsert(table(spark, "name string, seasonyear int", [("a", 2023)]))
    assert compact([later_run_table]) == [
        f"{stored.path}/{first_part.load}/{first_part.folder}"
    ]
    assert_rows_equal(stored.read(), [(2023, "a", None), (2023, "b", 2)])
    assert_rows_equal(stored.storage(), [(2023, 4, first_part.files + 1)])


def test_failed_and_uncommitted_writes_are_not_visible(spark, stored, monkeypatch):
    df = table(spark, SCHEMA, [(2023, "a", 1)])
    stored.append(df)
    with pytest.raises(PySparkException):
        stored.replace(
            df.repartition(2).withColumn("value", F.raise_error("name").cast("int"))
        )
    with monkeypatch.context() as skip_manifest_commit:
        skip_manifest_commit.setattr(Table, "_publish", lambda *_: None)
        stored.upsert(df.withColumn("value", F.lit(5)))
        stored.compact()
    assert_rows_equal(stored.read(), df)

    stored.append(df)
    assert stored.read().count() == 2


def test_schema_evolution_adds_columns_and_widens_types(spark, stored):
    stored = replace(stored, grows=True)
    stored.append(table(spark, SCHEMA, [(2022, "a", 1)]))
    stored.append(table(spark, "seasonyear int, wear bigint", [(2023, 4)]))
    stored.append(table(spark, "seasonyear int, wear double", [(2024, 0.5)]))
    assert_rows_equal(
        stored.read(),
        [(2022, "a", 1, None), (2023, None, None, 4.0), (2024, None, None, 0.5)],
    )


def test_duplicate_and_unknown_columns_are_rejected_before_writing(spark, stored):
    df = table(spark, SCHEMA, [(2023, "a", 1)])
    with pytest.raises(ValueError, match="more than once"):
        stored.append(df.selectExpr("*", "value AS VALUE"))
    with pytest.raises(ValueError, match="extra"):
        stored.append(df.selectExpr("*", "1 AS extra"))
    assert not Path(stored.path).exists()
