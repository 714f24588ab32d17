"""Array-valued aggregation for matrices and histograms that would otherwise need thousands of SQL aggregates."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lapcast.operators.skew import MAX_PARTIAL_SUMMARIES

KeyedArrays = Iterable[tuple[int, np.ndarray]]

_KEYED_ARRAYS_SCHEMA = "key bigint, doubles binary"
_BYTES_PER_BATCH = 4 * 2**20


def aggregate_arrays_by_key(
    df: DataFrame,
    map_batch: Callable[[pa.RecordBatch], KeyedArrays],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
    finish: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> dict[int, np.ndarray]:
    """Reduce ``df`` to one flat array of doubles per key. The number of keys must not grow with the row count.

    Each task applies ``map_batch`` to its Arrow batches and merges the results. The partial arrays are then shuffled
    by key, merged incrementally and passed to ``finish``. Only the output of ``finish`` is collected to the driver.
    """

    def merge_by_key(arrays: KeyedArrays) -> KeyedArrays:
        totals: dict[int, np.ndarray] = {}
        for key, array in arrays:
            totals[key] = merge(totals[key], array) if key in totals else array
        return totals.items()

    def partial_aggregate(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _encode_batches(
            merge_by_key(
                (key, array.ravel())
                for batch in batches
                for key, array in map_batch(batch)
            )
        )

    def final_aggregate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_batches(
            (key, finish(total))
            for key, total in merge_by_key(_decode_batches(batches))
        )

    partial_df = df.coalesce(MAX_PARTIAL_SUMMARIES).mapInArrow(
        partial_aggregate, _KEYED_ARRAYS_SCHEMA
    )
    final_df = partial_df.repartition("key").mapInArrow(
        final_aggregate, _KEYED_ARRAYS_SCHEMA
    )
    return {key: np.frombuffer(doubles) for key, doubles in sorted(final_df.collect())}


def to_matrix(arrays: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def _encode_batches(arrays: KeyedArrays) -> Iterator[pa.RecordBatch]:
    keys, values, num_bytes = [], [], 0
    for key, array in arrays:
        keys.append(int(key))
        values.append(np.asarray(array, float).tobytes())
        if (num_bytes := num_bytes + len(values[-1])) >= _BYTES_PER_BATCH:
            yield pa.record_batch({"key": keys, "doubles": values})
            keys, values, num_bytes = [], [], 0
    if keys:
        yield pa.record_batch({"key": keys, "doubles": values})


def _decode_batches(batches: Iterable[pa.RecordBatch]) -> KeyedArrays:
    for batch in batches:
        yield from zip(
            batch["key"].to_pylist(),
            map(np.frombuffer, batch["doubles"].to_pylist()),
            strict=True,
        )
