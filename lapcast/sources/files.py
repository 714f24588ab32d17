"""Write and list directory trees, and read their Parquet files as one DataFrame, skipping unreadable files."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from py4j.protocol import Py4JJavaError

from lapcast.functions.names import normalize_columns, quoted, stored_name
from lapcast.runtime import (
    checkpoint,
    run_concurrently,
    scratch_folder,
    session_settings,
    create_summary_table,
)
from lapcast.schemas import LAKE_FILES, merge_schemas
from lapcast.sources.folder import Folder, escape_glob
from lapcast.sources.mounted import list_tree

# Flush the driver-side listing buffer to a checkpoint once it holds this many files.
_LISTING_BATCH_SIZE = 500_000
# Tasks fetch a whole file to inspect its schema. For files above this size, only the footer is read, file by file.
_MAX_FETCHED_BYTES = 64 * 2**20
# Spark's error conditions for a missing path and for a path with no readable files.
_NO_DATA_ERROR_CONDITIONS = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_WRITE_SETTINGS = {
    # A task falls back to sorting its remaining rows only after reaching this many output partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "100",
    # Spark's default timestamp type is the legacy INT96, which does not support predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def write_partitioned(
    df: DataFrame,
    root: str,
    partition_columns: Sequence[str],
    file_format: str = "parquet",
) -> None:
    """Write ``df`` to a new directory, partitioned by ``partition_columns``, which should have low cardinality.

    Each task keeps one file open per partition. By default, Spark would first buffer and sort all of the task's rows.
    """
    with session_settings(df.sparkSession, _WRITE_SETTINGS):
        df.write.save(root, file_format, partitionBy=list(partition_columns))


def list_files(
    spark: SparkSession, root: str, prefix: str = "", suffix: str = ""
) -> DataFrame:
    """List all files under ``root/prefix`` whose names end with ``suffix``, with paths relative to ``root``.

    Empty files and names starting with ``_`` or ``.`` are included. A missing directory yields an empty listing.
    Mounted file systems are listed by Spark tasks, and all others through the Hadoop client.
    """
    folder = Folder(spark, root)
    if mount := folder.mount:
        return list_tree(spark, mount, prefix).where(F.col("path").endswith(suffix))
    listing_dfs = [create_summary_table(spark, [], LAKE_FILES)]
    buffer = []

    def flush_buffer() -> None:
        listing_dfs.append(
            checkpoint(spark.createDataFrame(pa.concat_tables(buffer), LAKE_FILES))
        )
        buffer.clear()

    for batch in folder.walk(prefix):
        buffer.append(batch)
        if sum(map(len, buffer)) >= _LISTING_BATCH_SIZE:
            flush_buffer()
    if buffer:
        flush_buffer()
    return reduce(DataFrame.union, listing_dfs).where(F.col("path").endswith(suffix))


def read_parquet_tree(
    spark: SparkSession,
    root: str,
    suffix: str,
    schema: StructType,
    required: bool = False,
    row_index: str | None = None,
    widened: str | None = None,
) -> DataFrame:
    """Union all readable Parquet files under ``root`` that end with ``suffix``, by normalized column name.

    The columns of ``schema`` come first, cast to their declared types and null where missing from a file. Extra
    columns follow, widened to a type that fits all files. ``row_index`` names an optional column for each row's
    position in its file, and ``widened`` one listing the declared double columns that the file stored as integers.
    If no file is readable, return an empty DataFrame, or raise ``FileNotFoundError`` if ``required`` is set.

    The schema is not enforced on read, because Spark would skip files with mismatched types as if they were corrupt.
    """
    dfs = _read_grouped_by_schema(
        spark, dict(_list_readable_paths(spark, root, suffix))
    )
    if not dfs:
        if required:
            raise FileNotFoundError(
                f"No readable file ending in {suffix!r} under {root}"
            )
        dfs = [
            create_summary_table(spark, [], schema).withColumn(
                "_metadata", F.expr("named_struct('row_index', 0L)")
            )
        ]
    double_columns = {
        field.name for field in schema if isinstance(field.dataType, DoubleType)
    }

    def normalize_and_add_metadata(df: DataFrame) -> DataFrame:
        df = df.withColumn(row_index, F.col("_metadata.row_index")) if row_index else df
        df = normalize_columns(df.drop("_metadata"))
        widened_columns = [
            name
            for name, dtype in df.dtypes
            if name in double_columns and dtype in _INTEGER_TYPES
        ]
        return (
            df.withColumn(widened, F.lit(widened_columns).cast("array<string>"))
            if widened
            else df
        )

    dfs = [normalize_and_add_metadata(df) for df in dfs]
    merged_schema = merge_schemas(schema, *(df.schema for df in dfs))
    return reduce(DataFrame.union, [conform_to_schema(df, merged_schema) for df in dfs])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema``, cast to their declared types and null if missing, then any extra columns."""
    actual_types = {field.name: field.dataType for field in df.schema}

    def cast_to_declared_type(field: StructField) -> Column | str:
        name = quoted(field.name)
        if actual_types.get(field.name) == field.dataType:
            return name
        if (
            isinstance(field.dataType, TimestampType | TimestampNTZType)
            and actual_types.get(field.name) == LongType()
        ):
            # pandas writes nanosecond timestamps, which Spark can only read as bigint.
            timestamp_expr = f"timestamp_micros({name} DIV 1000)"
            timestamp_ntz_expr = f"timestampadd(MICROSECOND, {name} DIV 1000, TIMESTAMP_NTZ '1970-01-01')"
            return F.expr(
                timestamp_expr
                if field.dataType == TimestampType()
                else timestamp_ntz_expr
            ).alias(field.name)
        return (
            (F.col(name) if field.name in actual_types else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
        )

    return df.select(
        *map(cast_to_declared_type, schema),
        *(quoted(name) for name in actual_types if name not in schema.names),
    )


def _list_readable_paths(
    spark: SparkSession, root: str, suffix: str
) -> Iterator[tuple[str, int]]:
    """Yield the path and size of each non-empty file that ends with ``suffix``.

    Spark ignores files whose names start with ``_`` or ``.``, so those are copied to a scratch folder first.
    """
    folder = Folder(spark, root)
    for batch in folder.walk():
        for path, size in zip(
            batch["path"].to_pylist(), batch["size_bytes"].to_pylist(), strict=True
        ):
            if not (size and path.endswith(suffix)):
                continue
            if path.rpartition("/")[2].startswith(("_", ".")):
                staging_folder = Folder(spark, scratch_folder(spark, "unhidden"))
                folder.copy(path, staging_folder, "copy.parquet")
                yield f"{staging_folder.root}/copy.parquet", size
            else:
                yield f"{folder.root}/{path}", size


def _try_read_parquet(
    spark: SparkSession, paths: Iterable[str], merge: bool = False
) -> DataFrame | None:
    reader = spark.read.options(
        mergeSchema=merge, ignoreCorruptFiles=True, ignoreMissingFiles=True
    )
    try:
        return reader.parquet(*map(escape_glob, paths), recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() in _NO_DATA_ERROR_CONDITIONS:
            return None
        raise


def _read_grouped_by_schema(
    spark: SparkSession, file_sizes: dict[str, int]
) -> list[DataFrame]:
    """Read the files in one scan if their column names and types are compatible, otherwise in one scan per schema.

    Trying the single scan first avoids a second read when there is no schema drift. Spark logs a failed attempt
    as an error.
    """
    try:
        merged_df = (
            _try_read_parquet(spark, file_sizes, merge=True) if file_sizes else None
        )
        if merged_df is None:
            return []
        if len(set(map(stored_name, merged_df.columns))) == len(merged_df.columns):
            return [merged_df]
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    dfs = run_concurrently(
        spark,
        lambda paths: _try_read_parquet(spark, paths),
        _group_paths_by_schema(spark, file_sizes),
    )
    return [df for df in dfs if df is not None]


def _group_paths_by_schema(
    spark: SparkSession, file_sizes: dict[str, int]
) -> list[Sequence[str]]:
    small_paths = [
        escape_glob(path)
        for path, size in file_sizes.items()
        if size <= _MAX_FETCHED_BYTES
    ]
    large_paths = [
        path for path, size in file_sizes.items() if size > _MAX_FETCHED_BYTES
    ]
    paths_by_schema = {}
    if small_paths:
        # A Parquet file ends with its footer, the footer length (4 bytes, little-endian) and a 4-byte magic number.
        footer_length = "bigint(conv(hex(concat(substr(content, -5, 1), substr(content, -6, 1), substr(content, -7, 1), "
        footer_length += "substr(content, -8, 1))), 16, 10))"
        footer = F.expr(
            f"substr(content, -int(least({footer_length} + 8, length(content))))"
        )
        files_df = spark.read.load(
            small_paths, "binaryFile", ignoreMissingFiles=True, recursiveFileLookup=True
        )
        signatures_df = files_df.select(
            "path",
            F.arrow_udf(_extract_schema_signatures, "string")(footer).alias("shape"),
        )
        paths_by_schema = dict(
            signatures_df.groupBy("shape").agg(F.collect_list("path")).collect()
        )
        paths_by_schema.pop(None, None)
    for path, df in zip(
        large_paths,
        run_concurrently(
            spark, lambda path: _try_read_parquet(spark, [path]), large_paths
        ),
        strict=True,
    ):
        if df is not None:
            paths_by_schema.setdefault(df.schema.json(), []).append(path)
    return [paths_by_schema[signature] for signature in sorted(paths_by_schema)]


def _extract_schema_signatures(footers: pa.Array) -> pa.Array:
    def extract_signature(footer: bytes) -> str | None:
        try:
            schema = pq.read_metadata(pa.BufferReader(footer)).schema
        except (OSError, pa.ArrowException):
            return None
        return repr(
            [
                (column.path, column.physical_type, str(column.logical_type))
                for column in schema
            ]
        )

    return pa.array(map(extract_signature, footers.to_pylist()), pa.string())
