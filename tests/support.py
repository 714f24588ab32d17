"""Helpers for building small test tables and comparing DataFrames with expected rows or DuckDB results."""

import io
import math
import os
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapcast.runtime import create_summary_table
from lapcast.schemas import LANDED_TABLES

NAN = float("nan")
SECOND = 10**9


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict], **defaults
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling omitted columns from ``defaults``. Columns in neither are null."""
    return spark.createDataFrame(
        make_arrow_table(schema, (defaults | row for row in rows)), schema
    )


def table(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_summary_table(spark, rows, StructType.fromDDL(ddl))


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan, including adaptive query execution (AQE) changes."""
    df.collect()
    return physical_plan(df)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample data sets sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def run_sql(sql: str, folder: str, filters: dict[str, str] | None = None) -> pa.Table:
    """Run ``sql`` in DuckDB on the landing tables in ``folder``, applying any per-table predicates in ``filters``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in LANDED_TABLES:
            condition = (filters or {}).get(name, "true")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet' WHERE {condition}"
            )
        return connection.sql(sql).to_arrow_table()


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    data = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in data.columns), strict=True))


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [
        "" if value is None or isinstance(value, float) else repr(value)
        for value in row
    ]
    return non_float_key, [
        f"{value:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing doubles within ``tolerance``. NaN never compares equal."""
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(
        to_tuples(expected) if isinstance(expected, DataFrame) else expected,
        key=_sort_key,
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:10]}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            _is_close(*pair, tolerance) for pair in zip(row, expected_row, strict=True)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``actual`` has the same column names, column types and rows as the DuckDB result of ``sql``."""
    actual_table = actual.toArrow()
    expected_table = run_sql(sql, folder)
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected_table.schema
    ]
    assert_rows_equal(actual_table, to_tuples(expected_table), tolerance=1e-8)
