"""Tests for suffix arrays and the byte-level and word-level substring deduplication operators."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapcast.llm import substring_dedup, suffix_dedup
from lapcast.llm.excerpts import DuplicateWindowSearch
from lapcast.llm.substring_dedup import remove_repeated_passages
from lapcast.llm.suffix_array import build_lcp_array, build_suffix_array
from lapcast.llm.suffix_dedup import remove_repeated_bytes
from lapcast.llm.text import split_words
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    preserves_input_columns,
    generate_words,
    text,
)
from tests.support import assert_rows_equal

_BYTE_FRAGMENTS = st.sampled_from(
    [b"\x00", b"\x00" * 9, b"a", b"ab", b"b" * 20, b"zyxwvutsrqp", b"\xff", b"banana"]
)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.binary(min_size=1)
    | st.lists(_BYTE_FRAGMENTS, min_size=1, max_size=40).map(b"".join)
)
def test_suffix_and_lcp_arrays_match_naive_sort(data):
    expected_suffixes = sorted(range(len(data)), key=lambda start: data[start:])
    expected_lcp = [
        len(os.path.commonprefix([data[i:], data[j:]]))
        for i, j in zip(expected_suffixes, expected_suffixes[1:], strict=False)
    ]
    suffixes = build_suffix_array(np.frombuffer(data, np.uint8))
    assert suffixes.tolist() == expected_suffixes
    assert build_lcp_array(np.frombuffer(data, np.uint8), suffixes).tolist() == [
        0,
        *expected_lcp,
    ]


def make_repeated_passage_rows(count: int, passage_words: int) -> list[tuple]:
    """Build rows that embed excerpts of a few shared passages with varying whitespace, plus some periodic texts."""
    rng = random.Random(1)
    passages = [generate_words(seed, 3 * passage_words, "south") for seed in range(3)]
    rows = [
        (-1, "ab " * 700),
        (-2, "x" * 900),
        (-3, "ñ" * 300 + "ab " * 60),
        (-4, " ".join(passages[0] * 2)),
    ]
    for doc_id in range(count):
        start = rng.choice([0, rng.randrange(passage_words)])
        excerpt = rng.choice(passages)[
            start : start + rng.randrange(passage_words - 2, 3 * passage_words)
        ]
        words = (
            generate_words(100 + doc_id, rng.randrange(30))
            + excerpt
            + generate_words(500 + doc_id, rng.randrange(30))
        )
        rows.append((doc_id, rng.choice([" ", " ", " ", "\n", " \t"]).join(words)))
    return [*rows, (count, rows[-1][1]), (None, rows[-2][1])]


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(400, 2**19), (40, 300)], ids=["roomy", "crowded"]
)
def test_remove_repeated_bytes_matches_brute_force(spark, length, shard_bytes):
    rows = make_repeated_passage_rows(60, length // 7) + edge_case_rows(25_000)
    docs = make_documents(spark, rows)
    deduped_df = remove_repeated_bytes(docs, length, shard_bytes)
    expected = brute_force.without_repeated_bytes([row[1] for row in rows], length)
    assert preserves_input_columns(deduped_df, docs)
    assert_rows_equal(
        deduped_df.select(
            "doc_id",
            "key",
            "n_bytes",
            "n_removed",
            F.size("removed_spans"),
            "kept_bytes",
        ),
        [
            (row[0], "key", len((row[1] or "").encode()), *result)
            for row, result in zip(rows, expected, strict=True)
        ],
    )


def test_detects_self_overlapping_repeats_in_unique_periodic_text(spark):
    periodic_texts = [
        (f"<{period}>" + text(period, 70))[:period] * 200 for period in range(5, 300, 7)
    ]
    rows = [
        (n, f"{text(n, 400)}{periodic_text[: 400 + 5 + 7 * n + n % 3 - 1]}|")
        for n, periodic_text in enumerate(periodic_texts)
    ]
    expected = brute_force.without_repeated_bytes([row[1] for row in rows], 400)
    assert {n_removed > 0 for n_removed, _, _ in expected} == {True, False}
    deduped_df = remove_repeated_bytes(make_documents(spark, rows).coalesce(1))
    assert_rows_equal(
        deduped_df.select("n_removed", F.size("removed_spans"), "kept_bytes"), expected
    )


def test_repeats_require_min_length_and_do_not_cross_document_boundaries(spark):
    rows = [
        (1, "..abcd"),
        (2, "ef__"),
        (3, "-abcdef-"),
        (4, "=12345="),
        (5, "+12345+"),
        (6, "aaaaaa"),
        (7, "bbbbb"),
    ]
    deduped_df = remove_repeated_bytes(make_documents(spark, rows), 5).filter(
        "n_removed > 0"
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "kept_bytes"), [(4, b"=="), (5, b"++"), (6, b"")]
    )


def test_repeat_length_is_measured_in_bytes_not_words(spark):
    # Synthetic passages: 60 words in 239 bytes, and 30 words in 449 bytes.
    short = " ".join(f"w{n:02}" for n in range(60))
    long = " ".join(f"longerwordno{n:02}" for n in range(30))
    rows = [(1, f"<{short}>"), (2, f"[{short}]"), (3, f"<{long}>"), (4, f"[{long}]")]
    deduped_df = remove_repeated_bytes(make_documents(spark, rows))
    assert_rows_equal(
        deduped_df.select("doc_id", "n_bytes", "n_removed"),
        [(1, 241, 0), (2, 241, 0), (3, 451, 449), (4, 451, 449)],
    )


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(50, 2**19), (14, 400)], ids=["roomy", "crowded"]
)
def test_remove_repeated_passages_matches_brute_force(spark, length, shard_bytes):
    rows = (
        make_repeated_passage_rows(80, length)
        + edge_case_rows()
        + [(999, " ".join(generate_words(903, 70_000)[65_000:]))]
    )
    docs = make_documents(spark, rows)
    deduped_df = remove_repeated_passages(docs, length, shard_bytes)
    word_counts = [len(brute_force.words(row[1])) for row in rows]
    expected = brute_force.without_earlier_passages(rows, length)
    assert preserves_input_columns(deduped_df, docs)
    assert_rows_equal(
        deduped_df.select("doc_id", "n_words", "n_removed", split_words("kept_text")),
        [
            (row[0], n_words, n_words - len(kept_words), kept_words)
            for row, n_words, kept_words in zip(
                rows, word_counts, expected, strict=True
            )
        ],
    )


def test_passage_dedup_preserves_whitespace_and_compares_long_words_in_full(spark):
    similar_texts = ["prefixed_one_suffixed b c", "prefixed_two_suffixed b c"]
    rows = [
        (1, "a b c"),
        (2, " x\n\na  b\tc y\n"),
        (3, "p q r p q r"),
        (4, None),
        (5, similar_texts[0]),
        (6, similar_texts[1]),
    ]
    deduped_df = remove_repeated_passages(make_documents(spark, rows), 3)
    assert_rows_equal(
        deduped_df.select("doc_id", "kept_text"), [rows[0], (2, " x\n\ny\n"), *rows[2:]]
    )


def test_passage_shared_by_all_documents_does_not_cause_shard_skew(spark):
    search_shard = suffix_dedup._search_shard

    def search_shard_with_size_limit(shard, length):
        if shard["data"].nbytes > 30_000:
            raise MemoryError(f"A shard of {shard['data'].nbytes} bytes")
        return search_shard(shard, length)

    passage = text(0, 20, "south")
    docs = make_documents(
        spark,
        [
            (n, f"{text(n, 15)} {passage} {text(-n, 15, 'east')}")
            for n in range(1, 2000)
        ],
    )
    repeats_df = DuplicateWindowSearch(
        100, suffix_dedup._split_byte_units, search_shard_with_size_limit, 8000
    ).locate(docs)
    assert repeats_df.filter(F.size("repeats") > 0).count() == 1999


def test_windows_that_always_co_occur_are_merged_into_passages():
    word_ids = np.array([1, 2, 3, 4, 5, 9, 1, 2, 3, 4, 5, 3, 4, 5, 8], np.uint64)
    starts, ends = substring_dedup._find_duplicate_passages(
        word_ids, np.array([0, 5, 11, 15]), np.ones(3), 2
    )
    assert [word_ids[i:j].tolist() for i, j in zip(starts, ends, strict=True)] == [
        [1, 2, 3],
        [3, 4, 5],
    ]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(make_documents(spark, [])).collect() == []
