"""Distributed listing and writing of many small files on a file system mounted on all executors.

Python tasks can't use the Hadoop client, which may also spawn a process for each local file that it creates.
"""

import os
import stat
import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial, reduce
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from lapcast.functions.names import quoted
from lapcast.operators.skew import repartition_by_row_count
from lapcast.runtime import checkpoint, create_summary_table
from lapcast.schemas import BIGINT, STRING, build_schema

# Scan budget: a fixed number of visits per batch plus some per input entry. Unvisited entries are then repartitioned.
_VISITS_PER_BATCH, _VISITS_PER_ENTRY = 20_000, 20
# A null size marks an entry that has not been visited yet.
_ENTRY_SCHEMA = build_schema(path=BinaryType(), size_bytes=BIGINT, modified_ms=BIGINT)
_WRITE_RESULT_SCHEMA = build_schema(path=STRING, rows_stored=BIGINT, error=STRING)


def list_tree(spark: SparkSession, mount: str, prefix: str = "") -> DataFrame:
    """Recursively list the ``path``, ``size_bytes`` and ``modified_at`` of every file under ``mount/prefix``."""
    start_path = "/".join(
        segment for segment in prefix.split("/") if segment not in ("", ".")
    )
    pending_df = create_summary_table(
        spark, [(start_path.encode(), None, None)], _ENTRY_SCHEMA
    )
    file_dfs = []
    while not pending_df.isEmpty():
        paths_df = (
            pending_df.repartition(spark.sparkContext.defaultParallelism, "path")
            if file_dfs
            else pending_df
        )
        entries_df = checkpoint(
            paths_df.mapInArrow(
                partial(_scan_directories, mount.encode()), _ENTRY_SCHEMA
            )
        )
        file_dfs.append(entries_df.where("size_bytes IS NOT NULL"))
        pending_df = entries_df.where("size_bytes IS NULL")
    return reduce(DataFrame.union, file_dfs).selectExpr(
        "make_valid_utf8(string(path)) AS path",
        "size_bytes",
        "timestamp_millis(modified_ms) AS modified_at",
    )


def write_files(
    df: DataFrame, path_column: str, mount: str, staging: str, row_count: int
) -> DataFrame:
    """Write ``df``, which has at most ``row_count`` rows, to the Parquet files under ``mount`` in ``path_column``.

    Each file is written to the ``staging`` subfolder and then moved into place, overwriting any existing file. Returns
    one row per ``path``, with either the row count read back from the file (``rows_stored``) or the ``error``.
    """
    sorted_df = repartition_by_row_count(
        df, [quoted(path_column)], row_count
    ).sortWithinPartitions(quoted(path_column))
    return checkpoint(
        sorted_df.mapInArrow(
            partial(_write, path_column, Path(mount), staging), _WRITE_RESULT_SCHEMA
        )
    )


def _scan_directories(
    mount: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pending, files = deque(batch["path"].to_pylist()), []
        remaining_visits = _VISITS_PER_BATCH + _VISITS_PER_ENTRY * len(pending)
        while pending and remaining_visits:
            path, remaining_visits = pending.popleft(), remaining_visits - 1
            with suppress(FileNotFoundError, NotADirectoryError):
                stat_result = os.stat(full_path := os.path.join(mount, path))
                if stat.S_ISDIR(stat_result.st_mode):
                    pending.extend(
                        os.path.join(path, name) for name in os.listdir(full_path)
                    )
                else:
                    files.append(
                        (path, stat_result.st_size, stat_result.st_mtime_ns // 10**6)
                    )
        yield _to_record_batch(
            [*files, *((path, None, None) for path in pending)], _ENTRY_SCHEMA
        )


def _write(
    column: str, mount: Path, staging: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    results = []
    for path, chunks in groupby(
        _group_consecutive_rows(column, batches), key=itemgetter(0)
    ):
        staged_path = mount / staging / uuid.uuid4().hex
        target_path = mount / path
        _write_staged_file(staged_path, map(itemgetter(1), chunks))
        try:
            target_path.parent.mkdir(parents=True, exist_ok=True)
            staged_path.replace(target_path)
        except OSError as error:
            results.append((path, None, str(error)))
            continue
        with pq.ParquetFile(target_path) as parquet_file:
            results.append(
                (
                    path,
                    parquet_file.scan_contents(parquet_file.schema_arrow.names[:1]),
                    None,
                )
            )
    yield _to_record_batch(results, _WRITE_RESULT_SCHEMA)


def _group_consecutive_rows(
    column: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield ``(value, rows)`` for each run of equal ``column`` values in a batch, dropping ``column`` from the rows."""
    for batch in batches:
        data_columns = [name for name in batch.schema.names if name != column]
        runs = pc.run_end_encode(batch[column])
        rows = batch.select(data_columns)
        start = 0
        for value, end in zip(
            runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
        ):
            yield value, rows[start:end]
            start = end


def _write_staged_file(path: Path, batches: Iterator[pa.RecordBatch]) -> None:
    first_batch = next(batches)
    path.parent.mkdir(parents=True, exist_ok=True)
    with pq.ParquetWriter(path, first_batch.schema) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)


def _to_record_batch(rows: Iterable[tuple], schema: StructType) -> pa.RecordBatch:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.RecordBatch.from_pylist(records, to_arrow_schema(schema))
