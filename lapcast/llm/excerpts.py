"""Co-locate duplicate windows of a corpus in one task without shuffling a row per window.

A window is a fixed number of consecutive units (bytes or words) of one text. Its *anchor* is its minimizer, the
smallest hash among its shorter n-grams, so equal windows have equal anchors. Adjacent windows usually share an anchor,
and such a run is an *excerpt*. Every window belongs to exactly one excerpt and can only recur in excerpts with the same
anchor. Sharding by anchor and searching each shard independently therefore finds every duplicate in the corpus.

Excerpts whose anchor occurs once are never shuffled, and identical excerpts are shuffled once. If a skewed anchor still
has more text than fits in a shard, for example at the boundaries of a very common passage, its excerpts are split
recursively with longer anchors, down to single windows if needed. No data is dropped, and no task receives an
unbounded group.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapcast.llm.arrays import (
    RollingHash,
    blocks,
    run_start_mask,
    flatten_to_bytes,
    expand_counts,
)
from lapcast.llm.frames import (
    with_passthrough_columns,
    materialize,
    get_passthrough_column,
)
from lapcast.llm.text import let, to_utf8_bytes
from lapcast.operators.skew import join_lookup

# Target amount of text per shard, small enough to keep a shard's index in the CPU cache.
SHARD_BYTES = 2**19
# Number of units hashed at a time.
_CHUNK = 2**16
# Each recursive split reduces the number of windows in a skewed anchor's excerpts by this factor.
_REFINEMENT_FACTOR = 8

_EXCERPTS_SCHEMA = """key binary, copies long, first_doc long,
    anchor long, anchor_recurs boolean, digest binary, position int, offset int, size int"""
_SPANS_SCHEMA = "key binary, start int, end int, first_doc long"


class UnitSequence(NamedTuple):
    """Texts concatenated into a single sequence of units."""

    # One number per unit; equal units have equal values.
    values: np.ndarray
    # The index of each text's first unit, followed by the total number of units.
    bounds: np.ndarray
    # Maps first and last unit indices to the byte ranges they span.
    byte_range: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class DuplicateWindowSearch:
    """A corpus-wide search for windows of ``length`` units that occur more than once.

    ``split`` turns bytes and text offsets into ``Units``. ``search_shard`` receives distinct excerpts with their
    ``key``, ``data``, number of ``copies`` in the corpus and ``first_doc``, and returns ``spans_table``.
    """

    length: int
    split: Callable[[np.ndarray, np.ndarray], UnitSequence]
    search_shard: Callable[[pa.Table, int], pa.Table]
    shard_bytes: int = SHARD_BYTES

    def locate(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` as passthrough columns, plus its ``doc_id``, ``text`` and ``repeats``.

        ``repeats`` holds the ``[start, end)`` spans of units covered by duplicate windows, each with the smallest id
        of a document that contains them.
        """
        if self.length < 1:
            raise ValueError("A window holds at least one unit.")
        key = F.unhex(F.substring(F.sha2(to_utf8_bytes("text"), 256), 1, 32)).alias(
            "key"
        )
        first_doc = F.col("doc_id").cast("long").alias("first_doc")
        texts = docs.select(
            key,
            to_utf8_bytes("text").alias("data"),
            F.lit(1).cast("long").alias("copies"),
            first_doc,
        )
        spans_by_key = self._spans(texts, slack=2 * self.length // 3).groupBy("key")
        repeats = materialize(
            spans_by_key.agg(
                F.collect_list(F.struct("start", "end", "first_doc")).alias("repeats")
            )
        )
        joined_df = (
            with_passthrough_columns(docs, key)
            .join(repeats, "key", "left")
            .withColumn("repeats", F.coalesce("repeats", F.array()))
        )
        return joined_df.withColumns(
            {
                name: get_passthrough_column(joined_df, name)
                for name in ("doc_id", "text")
            }
        )

    def _spans(self, texts: DataFrame, slack: int) -> DataFrame:
        """Find the duplicate spans in ``texts``, using anchors that are ``slack`` units shorter than a window."""
        excerpt_index = materialize(
            texts.mapInArrow(
                partial(
                    _split_into_excerpts,
                    split=self.split,
                    length=self.length,
                    slack=slack,
                ),
                _EXCERPTS_SCHEMA,
            )
        )
        repeated_anchors = (
            excerpt_index.groupBy("anchor")
            .agg(F.expr("sum(copies + int(anchor_recurs)) AS uses"))
            .filter("uses > 1")
        )
        occurrences = join_lookup(
            excerpt_index, repeated_anchors, ["anchor"], "left_semi"
        )
        occurrences = materialize(
            occurrences.groupBy(
                "key", "position", "offset", "size", "anchor", "digest"
            ).agg(*_merge_aggregations())
        )

        representative = F.min(F.struct("key", "offset", "size")).alias("example")
        distinct_excerpts = (
            occurrences.groupBy("anchor", "digest")
            .agg(*_merge_aggregations(), representative)
            .select("*", "example.*")
            .drop("example")
        )
        is_skewed = (
            (F.sum("size") > self.shard_bytes) & (F.count("*") > 1) & F.lit(slack > 0)
        )
        skewed_anchors = (
            distinct_excerpts.groupBy("anchor")
            .agg(is_skewed.alias("crowded"))
            .filter("crowded")
        )
        excerpts = materialize(
            _fetch_excerpt_bytes(
                join_lookup(distinct_excerpts, skewed_anchors, ["anchor"]).fillna(
                    {"crowded": False}
                ),
                texts,
            )
        )

        bytes_by_skew_flag = dict(
            excerpts.groupBy("crowded").agg(F.sum(F.length("data"))).collect()
        )
        excerpt_spans = self._search(
            excerpts.filter("NOT crowded"),
            shards=bytes_by_skew_flag.get(False, 0) // self.shard_bytes + 1,
        )
        if True in bytes_by_skew_flag:
            skewed_excerpts = excerpts.filter("crowded").select(*texts.columns)
            excerpt_spans = excerpt_spans.unionByName(
                materialize(self._spans(skewed_excerpts, slack // _REFINEMENT_FACTOR))
            )

        occurrence_spans = occurrences.select("digest", "key", "position").join(
            excerpt_spans.withColumnRenamed("key", "digest"), "digest"
        )
        return occurrence_spans.selectExpr(
            "key", "position + start AS start", "position + end AS end", "first_doc"
        )

    def _search(self, excerpts: DataFrame, shards: int) -> DataFrame:
        search_shard = self.search_shard
        length = self.length
        sharded_df = excerpts.select(
            "key",
            "data",
            "copies",
            "first_doc",
            F.pmod("anchor", F.lit(shards)).alias("shard"),
        )
        return sharded_df.groupBy("shard").applyInArrow(
            lambda shard: search_shard(shard, length), _SPANS_SCHEMA
        )


def build_spans_table(
    shard: pa.Table,
    row_indices: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    first_doc: np.ndarray | None = None,
) -> pa.Table:
    """Build the result of a shard search: spans of units within the excerpts at ``row_indices``."""
    columns = {
        "key": shard["key"].take(pa.array(row_indices, pa.int64())),
        "start": pa.array(start, pa.int32()),
        "end": pa.array(end, pa.int32()),
        "first_doc": (
            pa.nulls(len(row_indices), pa.int64())
            if first_doc is None
            else pa.array(first_doc, pa.int64())
        ),
    }
    return pa.table(columns)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``spans`` into sorted, disjoint spans."""

    def merge_sorted(bounds: Column) -> Column:
        # With starts and ends sorted independently, there is a gap wherever an end precedes the next start.
        starts = F.filter(
            bounds.starts,
            lambda start, i: (i == 0) | (F.get(bounds.ends, i - 1) < start),
        )
        ends = F.filter(
            bounds.ends,
            lambda end, i: F.coalesce(end < F.get(bounds.starts, i + 1), F.lit(True)),
        )
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        F.struct(
            F.sort_array(spans["start"]).alias("starts"),
            F.sort_array(spans["end"]).alias("ends"),
        ),
        merge_sorted,
    )


def covered_length(spans: Column) -> Column:
    """Return the total number of units in disjoint ``spans``."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def map_uncovered_ranges(
    spans: Column, total_length: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(start, count)``, 1-based, to each range of ``total_length`` units not covered by ``spans``."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], total_length)
    return F.zip_with(starts, ends, lambda start, end: func(start + 1, end - start))


def _merge_aggregations() -> list[Column]:
    return [F.sum("copies").alias("copies"), F.min("first_doc").alias("first_doc")]


def _fetch_excerpt_bytes(distinct_excerpts: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each distinct excerpt's bytes from its representative text, using its digest as the new key."""
    metadata_cols = ["anchor", "copies", "first_doc", "crowded"]
    excerpts_by_text = distinct_excerpts.groupBy("key").agg(
        F.collect_list(F.struct("digest", "offset", "size", *metadata_cols)).alias(
            "wanted"
        )
    )

    def extract_excerpts(data: Column) -> Column:
        return F.transform(
            "wanted",
            lambda excerpt: excerpt.withField(
                "data", F.substring(data, excerpt["offset"] + 1, excerpt["size"])
            ),
        )

    source_texts = (
        texts.select("key", "data")
        .dropDuplicates(["key"])
        .join(excerpts_by_text, "key")
    )
    return source_texts.select(
        F.inline(let(F.col("data"), extract_excerpts))
    ).selectExpr("digest AS key", "data", *metadata_cols)


def _split_into_excerpts(
    batches: Iterator[pa.RecordBatch],
    split: Callable[[np.ndarray, np.ndarray], UnitSequence],
    length: int,
    slack: int,
) -> Iterator[pa.RecordBatch]:
    """Emit a row per excerpt: its location, 128-bit digest, anchor, and whether the anchor recurs within it."""
    rolling_hash = RollingHash(_CHUNK + length)
    for block in blocks(batches, "data", 2**20):
        data, offsets = flatten_to_bytes(block["data"])
        units = split(data, offsets)
        if len(units.values) < length:
            continue
        run_starts, anchors, recurrences = _find_anchor_runs(
            units.values, length, slack, rolling_hash
        )
        text_idx, first, last = _excerpt_ranges(run_starts, units.bounds, length, slack)
        start, end = units.byte_range(first, last)
        values, ranges = memoryview(units.values), zip(
            first.tolist(), last.tolist(), strict=True
        )
        digests = [xxhash.xxh3_128_digest(values[i : j + 1]) for i, j in ranges]
        columns = {
            name: block[name].take(text_idx) for name in ("key", "copies", "first_doc")
        } | {
            "anchor": anchors[np.searchsorted(run_starts, first, "right") - 1].view(
                np.int64
            ),
            "anchor_recurs": np.searchsorted(recurrences, first + 1)
            < np.searchsorted(recurrences, last - length + 2),
            "digest": pa.array(digests, pa.binary()),
            "position": (first - units.bounds[text_idx]).astype(np.int32),
            "offset": (start - offsets[text_idx]).astype(np.int32),
            "size": (end - start).astype(np.int32),
        }
        yield pa.record_batch(columns)


def _excerpt_ranges(
    run_starts: np.ndarray, bounds: np.ndarray, length: int, slack: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, first unit index and last unit index of each excerpt."""
    # Runs also end at a text's last window; windows that would cross into the next text are excluded.
    windows_end = np.maximum(bounds[1:] - length + 1, bounds[:-1])
    breakpoints = np.sort(np.concatenate([run_starts, bounds, windows_end]))
    breakpoints = breakpoints[run_start_mask(breakpoints)]
    text_idx = np.searchsorted(bounds, breakpoints[:-1], "right") - 1
    window_counts = np.where(
        breakpoints[:-1] < windows_end[text_idx], np.diff(breakpoints), 0
    )
    # Only repetitive text keeps one anchor for more than slack + 1 windows. Split such runs to bound excerpt size.
    run_idx, part_idx = expand_counts(-(-window_counts // (slack + 1)))
    first = breakpoints[run_idx] + part_idx * (slack + 1)
    return (
        text_idx[run_idx],
        first,
        np.minimum(first + slack, breakpoints[run_idx + 1] - 1) + length - 1,
    )


def _find_anchor_runs(
    values: np.ndarray, length: int, slack: int, rolling_hash: RollingHash
) -> tuple[np.ndarray, ...]:
    """Return the first window of each anchor run, the anchor of each run, and the windows where an anchor recurs.

    A recurring anchor means the text may be periodic, so duplicate windows may occur within a single excerpt.
    """
    starts, anchors, recurrences = [], [], []
    for chunk_start in range(0, len(values) - length + 1, _CHUNK):
        min_hashes = hashes = rolling_hash(
            values[chunk_start : chunk_start + _CHUNK + length], length - slack
        )
        width = 1
        while step := min(width, slack + 1 - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        # Chunks overlap by one window, which the previous chunk has already processed.
        change_points = np.flatnonzero(run_start_mask(min_hashes))[bool(chunk_start) :]
        starts.append(change_points + chunk_start)
        anchors.append(min_hashes[change_points])
        recurrences.append(
            np.flatnonzero(hashes[slack + 1 :] == min_hashes[:-1]) + chunk_start + 1
        )
    return np.concatenate(starts), np.concatenate(anchors), np.concatenate(recurrences)
