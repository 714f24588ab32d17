"""Substring deduplication: remove passages found in earlier documents, using sharded Aho-Corasick automata.

The set of duplicate passages grows with the corpus, so it does not fit on one executor, and scanning every document
against every shard would take quadratic time. Instead, documents are split into excerpts, and each excerpt is routed
to the single automaton that can contain its passages.
"""

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapcast.functions.numbers import null_to_zero
from lapcast.llm.arrays import (
    RollingHash,
    to_binary_array,
    uint64_prefixes,
    flatten_to_bytes,
    is_whitespace,
    mix_hash64,
    expand_counts,
    find_word_bounds,
)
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
from lapcast.llm.text import let, word_count

_NO_DOC_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every window of ``length`` consecutive words that also occurs in a document with a smaller id.

    Words are compared exactly, ignoring the whitespace between them. All input columns are preserved. Adds
    ``n_words``, ``n_removed``, ``removed_spans`` (maximal spans, as word offsets) and ``kept_text`` (the text without
    the removed words and their trailing whitespace).

    Rows with the same id, including duplicate rows, are not deduplicated against each other. A row with a null id is
    left unchanged and causes no removals in other rows. A null text has zero words and stays null, a text shorter
    than ``length`` is unchanged, and a very long text is split across shards. Existing columns with the output names
    are overwritten. Empty input produces empty output.
    """
    with_repeats = DuplicateWindowSearch(
        length, _split_word_units, _search_shard, shard_bytes
    ).locate(docs)
    seen_earlier = F.filter("repeats", lambda span: span["first_doc"] < F.col("doc_id"))
    spans = F.col("removed_spans")

    def build_kept_text(words_with_whitespace: Column) -> Column:
        keep_mask = _uncovered_mask(spans, F.size(words_with_whitespace))
        kept_words = let(
            keep_mask,
            lambda mask: F.filter(words_with_whitespace, lambda _, i: mask[i]),
        )
        return F.concat_ws("", F.regexp_extract("text", r"\A\s*", 0), kept_words)

    deduped_text = let(
        F.regexp_extract_all("text", F.lit(r"\S+\s*"), 0), build_kept_text
    )
    output_cols = {
        "n_words": word_count("text"),
        "n_removed": covered_length(spans),
        "kept_text": F.when(F.size(spans) > 0, deduped_text).otherwise(F.col("text")),
    }
    merged = with_repeats.withColumn("removed_spans", merge_spans(seen_earlier))
    return restore_passthrough_columns(
        merged.withColumns(output_cols),
        "n_words",
        "n_removed",
        "removed_spans",
        "kept_text",
    )


def _uncovered_mask(spans: Column, n_words: Column) -> Column:
    """Return a mask of the words outside all ``spans``. Slicing instead would copy the whole word array per span."""

    def append_span_mask(gap_mask: Column, span: Column) -> Column:
        return F.concat(
            gap_mask,
            F.array_repeat(F.lit(False), null_to_zero(span["end"] - span["start"])),
        )

    gap_masks = map_uncovered_ranges(
        spans, n_words, lambda _, count: F.array_repeat(F.lit(True), count)
    )
    return F.flatten(F.zip_with(gap_masks, spans, append_span_mask))


def _split_word_units(data: np.ndarray, offsets: np.ndarray) -> UnitSequence:
    """Hash words to 64 bits. The first and last 8 bytes cover nearly all words; longer ones are hashed individually."""
    starts, ends = find_word_bounds(data, offsets)
    sizes = ends - starts
    prefixes = uint64_prefixes(data)
    excess_bits = (8 * np.maximum(8 - sizes, 0)).astype(np.uint64)
    head = prefixes[starts] >> excess_bits
    tail = prefixes[np.maximum(ends - 8, starts)] >> excess_bits
    hashes = mix_hash64(mix_hash64(mix_hash64(head) + sizes.astype(np.uint64)) + tail)
    long_idx = np.flatnonzero(sizes > 16)
    hashes[long_idx] = [
        xxhash.xxh3_64_intdigest(data[i:j])
        for i, j in zip(starts[long_idx], ends[long_idx], strict=True)
    ]
    return UnitSequence(
        hashes,
        np.searchsorted(starts, offsets),
        lambda first, last: (starts[first], ends[last]),
    )


def _search_shard(shard: pa.Table, length: int) -> pa.Table:
    word_ids, bounds = _encode_word_ids(*flatten_to_bytes(shard["data"]))
    # Encoding each word as one character makes the automaton several times smaller and ensures whole-word matches.
    encoded_text = word_ids.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    starts, ends = _find_duplicate_passages(
        word_ids, bounds, shard["copies"].to_numpy(), length
    )

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage, (start, end) in enumerate(
        zip(starts.tolist(), ends.tolist(), strict=True)
    ):
        automaton.add_word(encoded_text[start:end], passage)
    automaton.make_automaton()
    matches = [
        (excerpt, last + 1, passage)
        for excerpt in range(len(shard) if len(automaton) else 0)
        for last, passage in automaton.iter(
            encoded_text[bounds[excerpt] : bounds[excerpt + 1]]
        )
    ]

    excerpt, end, passage = np.array(matches, np.int64).reshape(-1, 3).T
    first_doc = np.full(len(starts), _NO_DOC_ID)
    np.minimum.at(
        first_doc, passage, shard["first_doc"].fill_null(_NO_DOC_ID).to_numpy()[excerpt]
    )
    return build_spans_table(
        shard, excerpt, end - (ends - starts)[passage], end, first_doc[passage]
    )


def _encode_word_ids(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the words and return their ids and the index of each text's first word."""
    starts, ends = find_word_bounds(data, offsets)
    words = to_binary_array(
        data[~is_whitespace(data)], np.append(0, np.cumsum(ends - starts))
    )
    return words.dictionary_encode().indices.to_numpy().astype(
        np.uint64
    ), np.searchsorted(starts, offsets)


def _find_duplicate_passages(
    word_ids: np.ndarray, bounds: np.ndarray, copies: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """The word ranges of the passages that occur more than once, one range for each.

    A passage is a maximal chain of windows that never occur apart, so matching it finds every occurrence of each.
    """
    excerpt, position = expand_counts(np.diff(bounds) - length + 1)
    window_starts = bounds[excerpt] + position
    hashes = RollingHash(len(word_ids))(word_ids, length)[window_starts]
    _, first_seen, window_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )

    def has_constant_neighbour(neighbour_ids: np.ndarray) -> np.ndarray:
        differs = (neighbour_ids < 0) | (
            neighbour_ids != neighbour_ids[first_seen][window_ids]
        )
        return np.bincount(window_ids, differs)[window_ids] == 0

    prev_ids = np.where(position > 0, np.roll(window_ids, 1), -1)
    next_ids = np.roll(np.where(position > 0, window_ids, -1), -1)
    chained = has_constant_neighbour(prev_ids) & np.roll(
        has_constant_neighbour(next_ids), 1
    )
    selected = (np.bincount(window_ids, copies[excerpt])[window_ids] > 1) & (
        first_seen[window_ids] == np.arange(len(window_ids))
    )
    return (
        window_starts[selected & ~chained],
        window_starts[selected & ~np.roll(chained, -1)] + length,
    )
