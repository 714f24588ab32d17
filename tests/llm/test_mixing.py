import math
from collections import Counter

import pytest

from lapcast.llm.mixing import Mixture, named_weights, round_robin_weights
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents,
    make_null_id_duplicates,
    edge_case_rows,
    text,
)
from tests.support import assert_rows_equal

SOURCES = ["web"] * 12 + ["Books"] * 2 + ["code"] * 5 + ["éditions", None]
ROWS = [
    (n, text(n, 1 + n * 37 % 90), "north", SOURCES[n % len(SOURCES)])
    for n in range(400)
]
ROWS += [*edge_case_rows(3000), (950, "", "north", "blank")]


def redistribute_targets(
    sizes: dict, weights: dict, total: float, max_repeats: int
) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: (total - sum(capped.values())) * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            name: max_repeats * sizes[name]
            for name in shares
            if shares[name] > max_repeats * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_sources_reach_redistributed_targets(spark):
    sizes = Counter()
    for _, content, _, source in ROWS:
        sizes[source] += len(brute_force.words(content))
    weights = {"Books": 5, "blank": 2, "code": 1, "web": 5, "éditions": 2, None: 1}
    targets = redistribute_targets(sizes, weights, 1.5 * sizes.total(), 2)

    plan = (
        Mixture(round_robin_weights([5, 2, 1]), scale=1.5)
        .plan(make_documents(spark, ROWS))
        .collect()
    )
    assert Counter(row.doc_id for row in plan) == Counter(row[0] for row in ROWS)
    for source, target in targets.items():
        source_rows, rate = [row for row in plan if row.source == source], target / max(
            sizes[source], 1
        )
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_output_matches_plan_regardless_of_partitioning(spark, as_if_large):
    mixture = Mixture(named_weights({"web": 1, "Books": 3, None: 1}), max_repeats=4)
    docs = make_documents(spark, ROWS)
    planned_copies = Counter()
    for row in mixture.plan(docs).collect():
        planned_copies[row.doc_id, row.source] += row.copies
    mixed = mixture.apply(docs.repartition(5))
    assert mixed.columns == docs.columns
    assert (
        Counter((row.doc_id, row.source) for row in mixed.collect()) == planned_copies
    )
    extremes = {
        (source, copies)
        for (_, source), copies in planned_copies.items()
        if source in ("Books", "code")
    }
    assert extremes == {("Books", 4), ("code", 0)}


def test_rows_differing_only_in_extra_columns_are_replicated_separately(spark):
    docs = make_null_id_duplicates(spark)
    assert_rows_equal(
        Mixture(round_robin_weights([1]), scale=2).apply(docs), docs.union(docs)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        Mixture(round_robin_weights([1])).apply(make_documents(spark, [])).collect()
        == []
    )
