"""Test the predefined queries on the sample corpus against reference implementations and ground-truth labels."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from lapcast.llm import queries
from lapcast.llm.statements import REMAINING_WORDS_SQL
from tests.llm import brute_force
from tests.support import assert_rows_equal, data_folder, to_tuples


@pytest.fixture(scope="module")
def folder() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="module")
def docs(folder) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


def test_suffix_array_dedup(spark, folder, docs):
    reference_results = brute_force.without_repeated_bytes(
        [doc["text"] for doc in docs.values()], 400
    )
    expected = [
        (
            doc_id,
            n_removed + len(kept_bytes),
            n_removed,
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (n_removed, n_spans, kept_bytes) in zip(
            docs, reference_results, strict=True
        )
    ]
    assert any(n_removed for n_removed, _, _ in reference_results)
    assert_rows_equal(queries.suffix_array_dedup(spark, folder), expected)


def test_substring_dedup(spark, folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(REMAINING_WORDS_SQL).to_arrow_table()
    actual_df = queries.substring_dedup(spark, folder)
    assert actual_df.columns == expected.column_names
    assert_rows_equal(actual_df, to_tuples(expected))


def test_simhash_near_dedup(spark, folder, docs):
    fingerprints = {
        doc_id: brute_force.simhash(doc["text"], 4) for doc_id, doc in docs.items()
    }
    edges = [
        (i, j)
        for i in docs
        for j in docs
        if brute_force.hamming_distance(fingerprints[i], fingerprints[j]) <= 4
    ]
    expected = [
        (i, f"{fingerprints[i] % 2**64:016x}", component_id)
        for i, component_id in brute_force.connected_components(docs, edges).items()
    ]
    assert_rows_equal(queries.simhash_near_dedup(spark, folder), expected)


def test_quality_rules_match_labels(spark, folder):
    labelled_df = queries.quality_rules(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    )
    verdicts_df = labelled_df.filter("NOT base_failed").selectExpr(
        "quality = 1", "kept"
    )
    assert_rows_equal(verdicts_df.distinct(), [(True, True), (False, False)])


def test_language_id_accuracy_on_held_out_documents(spark, folder, docs):
    held_out = queries.language_id(spark, folder).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        i for i in docs if zlib.crc32(str(i).encode()) % 5 == 0
    }
    assert sum(
        row.lang_pred == docs[row.doc_id]["lang"] for row in held_out
    ) >= 0.95 * len(held_out)


def test_sharding(spark, folder, docs):
    rows = queries.sharding(spark, folder).collect()
    encoded = {i: doc["text"].encode() for i, doc in docs.items()}
    expected = [(i, len(data) + 16, zlib.crc32(data)) for i, data in encoded.items()]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert Counter(row.shard for row in rows) == dict.fromkeys(
        range(40), len(docs) // 40
    )
