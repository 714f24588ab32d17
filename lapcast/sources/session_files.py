"""Readers for legacy lakes, which have one Parquet file per session and dataset, and years of schema drift."""

from pyspark.sql import DataFrame, SparkSession

from lapcast.operators.inventory import FILE_SUFFIXES
from lapcast.schemas import LAPS, SESSION_RESULTS
from lapcast.sources.files import read_parquet_tree


def read_lap_files(
    spark: SparkSession, root: str, required: bool = False, widened: str | None = None
) -> DataFrame:
    """Read all readable lap files under ``root``. See ``read_parquet_tree`` for details."""
    return read_parquet_tree(
        spark, root, FILE_SUFFIXES["laps"], LAPS, required, widened=widened
    )


def read_result_files(
    spark: SparkSession, root: str, required: bool = False
) -> DataFrame:
    """Read all readable results files under ``root``. Each session is assumed to be in a single file.

    These files encode finishing positions only through row order. ``result_order`` is therefore taken from the
    Parquet row index, which does not depend on how the file is split for reading.
    """
    return read_parquet_tree(
        spark,
        root,
        FILE_SUFFIXES["results"],
        SESSION_RESULTS,
        required,
        row_index="result_order",
    )
