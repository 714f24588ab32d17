"""Removing every long byte string that a corpus holds more than once, found with suffix arrays."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapcast.llm.arrays import flatten_to_bytes, expand_counts
from lapcast.llm.excerpts import (
    SHARD_BYTES,
    DuplicateWindowSearch,
    UnitSequence,
    map_uncovered_ranges,
    covered_length,
    merge_spans,
    build_spans_table,
)
from lapcast.llm.frames import restore_passthrough_columns
from lapcast.llm.suffix_array import build_lcp_array, build_suffix_array
from lapcast.llm.text import let, to_utf8_bytes


def remove_repeated_bytes(
    docs: DataFrame, length: int = 400, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every window of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never cross
    document boundaries. All input columns are preserved. Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal
    spans, as byte offsets) and ``kept_bytes``, which may be invalid UTF-8 if a span boundary splits a character.

    Ids are ignored, so they may be null or duplicated. A duplicate row counts as another occurrence of its text. A
    null or empty text has zero bytes, a text shorter than ``length`` is unchanged, and a very long text is split
    across shards. Existing columns with the output names are overwritten. Empty input produces empty output.
    """
    with_repeats = DuplicateWindowSearch(
        length, _split_byte_units, _search_shard, shard_bytes
    ).locate(docs)
    spans = F.col("removed_spans")

    def build_kept_bytes(data: Column) -> Column:
        segments = map_uncovered_ranges(
            spans, F.length(data), lambda start, count: F.substring(data, start, count)
        )
        # Casting between binary and string preserves the bytes, even if they are invalid UTF-8.
        return F.array_join(segments.cast("array<string>"), "").cast("binary")

    output_cols = {
        "n_bytes": F.length(to_utf8_bytes("text")).cast("bigint"),
        "n_removed": covered_length(spans),
        "kept_bytes": let(to_utf8_bytes("text"), build_kept_bytes),
    }
    merged = with_repeats.withColumn("removed_spans", merge_spans(F.col("repeats")))
    return restore_passthrough_columns(
        merged.withColumns(output_cols),
        "n_bytes",
        "n_removed",
        "removed_spans",
        "kept_bytes",
    )


def _split_byte_units(data: np.ndarray, offsets: np.ndarray) -> UnitSequence:
    return UnitSequence(data, offsets, lambda first, last: (first, last + 1))


def _search_shard(shard: pa.Table, length: int) -> pa.Table:
    data, offsets = flatten_to_bytes(shard["data"])
    excerpt, position = expand_counts(np.diff(offsets) - length + 1)
    window_starts = offsets[excerpt] + position
    # Suffixes whose first window crosses an excerpt boundary are still sorted, but have a count of zero.
    copies = np.zeros(len(data))
    copies[window_starts] = shard["copies"].to_numpy()[excerpt]

    suffixes = build_suffix_array(data)
    window_ids = np.empty(len(data), np.int64)
    window_ids[suffixes] = np.cumsum(build_lcp_array(data, suffixes) < length)
    is_duplicate = np.bincount(window_ids, copies)[window_ids[window_starts]] > 1

    continues_span = is_duplicate & np.roll(is_duplicate, 1) & (position > 0)
    is_first = is_duplicate & ~continues_span
    is_last = is_duplicate & ~np.roll(continues_span, -1)
    return build_spans_table(
        shard, excerpt[is_first], position[is_first], position[is_last] + length
    )
