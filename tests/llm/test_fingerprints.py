"""Tests for SimHash fingerprints, both Hamming neighbour searches, and near-duplicate grouping."""

import random

import pytest

from lapcast.llm.components import find_connected_components
from lapcast.llm.fingerprints import fingerprint_documents, find_fingerprint_neighbours
from lapcast.llm.frames import document_key
from lapcast.llm.near_dedup import (
    MAX_CELL_VARIANTS,
    find_hamming_ball_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpus import make_documents, edge_case_rows, generate_words, text
from tests.support import assert_rows_equal, executed_plan, table, to_tuples


def make_fingerprint_clusters(cluster_size: int) -> list[int]:
    """Generate fingerprints around random centres: sparse clusters over all 64 bits and dense ones within 12 bits."""
    rng = random.Random(2)
    fingerprints = [0, -1, -(2**63)]
    for bits, max_flips in (
        (range(64), 4),
        (range(64), 3),
        (range(52, 64), 7),
        (range(0, 60, 5), 6),
    ):
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(bits, rng.randint(1, max_flips))
            )
            fingerprints.append(brute_force.to_signed_int64(centre ^ flip_mask))
    return fingerprints


def make_near_duplicate_rows() -> list[tuple]:
    original_words = generate_words(1, 1500)
    edited_rows = [
        (
            20 - n,
            " ".join(
                [*original_words[: 100 * n], "edit", *original_words[100 * n + 1 :]]
            ),
        )
        for n in range(8)
    ]
    short_rows = [
        (30, "One two"),
        (31, "one\nTWO "),
        (32, "É one two three"),
        (33, "é ONE two three"),
        (34, "a b c d e"),
    ]
    return [
        *edited_rows,
        *short_rows,
        *((40 + n, text(40 + n, 80, "south")) for n in range(5)),
        *edge_case_rows(20_000),
    ]


def test_weighted_fingerprints_match_brute_force_without_python_udfs(spark):
    rows = make_near_duplicate_rows()
    fingerprints = fingerprint_documents(make_documents(spark, rows))
    assert_rows_equal(
        fingerprints.drop("key"),
        [(row[0], brute_force.simhash(row[1], 3, len)) for row in set(rows)],
    )
    joined = (
        make_documents(spark, rows)
        .select(document_key("text"), "text")
        .join(fingerprints, "key")
    )
    assert_rows_equal(
        joined.select("text", "fingerprint"),
        [(r[1], brute_force.simhash(r[1], 3, len)) for r in rows],
    )
    assert "Python" not in executed_plan(fingerprints)


@pytest.mark.parametrize(
    ("radius", "key_blocks", "max_bucket"),
    [(3, 3, 1024), (2, 1, 24)],
    ids=["roomy", "crowded"],
)
def test_block_index_finds_all_neighbours(spark, radius, key_blocks, max_bucket):
    values = make_fingerprint_clusters(70)
    pairs = brute_force.find_near_duplicate_pairs(values, radius)
    fingerprints = table(
        spark, "fingerprint long", [(value,) for value in [*values, None]]
    )
    expected = [
        (query, sorted(right for left, right in pairs if left == query))
        for query in {left for left, _ in pairs}
    ]
    assert_rows_equal(
        find_fingerprint_neighbours(fingerprints, radius, key_blocks, max_bucket),
        expected,
    )


@pytest.mark.parametrize(
    ("radius", "limit"),
    [(4, MAX_CELL_VARIANTS), (4, 60_000), (3, MAX_CELL_VARIANTS), (0, 99)],
)
def test_hamming_ball_edges_are_valid_distinct_and_preserve_components(
    spark, radius, limit
):
    values = make_fingerprint_clusters(70)
    edges = to_tuples(
        find_hamming_ball_edges(
            table(spark, "fingerprint long", [(value,) for value in values]),
            radius,
            limit,
        )
    )
    pairs = brute_force.find_near_duplicate_pairs(values, radius)
    assert set(edges) <= set(pairs)
    assert len(set(map(frozenset, edges))) == len(edges) <= len(pairs) / 3
    assert brute_force.connected_components(
        values, edges
    ) == brute_force.connected_components(values, pairs)


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((200, n) for n in range(100, 150)),
        (7, 7),
        (300, 301),
        (301, 300),
    ]
    roots = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = find_connected_components(table(spark, "left long, right long", edges))
    assert_rows_equal(
        actual, [(node, root) for node, root in roots.items() if node != root]
    )


def test_near_duplicate_groups_match_brute_force(spark):
    rows = make_near_duplicate_rows()
    fingerprints = [(row[0], brute_force.simhash(row[1], 4)) for row in set(rows)]
    values = [value for _, value in fingerprints]
    roots = brute_force.connected_components(
        values, brute_force.find_near_duplicate_pairs(values, 4)
    )

    def min_id_in_group(value: int) -> int | None:
        return min(
            (
                i
                for i, other in fingerprints
                if i is not None and roots[other] == roots[value]
            ),
            default=None,
        )

    assert (
        len({value for doc_id, value in fingerprints if min_id_in_group(value) == 13})
        > 1
    )
    assert_rows_equal(
        find_near_duplicate_groups(make_documents(spark, rows)),
        [(i, value, min_id_in_group(value)) for i, value in fingerprints],
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs = make_documents(spark, [*make_near_duplicate_rows(), (None, "one two")])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_ids = [
        13,
        30,
        32,
        33,
        34,
        40,
        41,
        42,
        43,
        44,
        900,
        903,
        None,
        None,
        906,
        906,
    ]
    assert_rows_equal(
        deduplicated.select("doc_id", "row"),
        [(doc_id, "row") for doc_id in expected_ids],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []
    assert (
        find_fingerprint_neighbours(
            fingerprint_documents(make_documents(spark, []))
        ).collect()
        == []
    )
