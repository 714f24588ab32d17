from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import make_documents, edge_case_rows, text

PASSAGE = text(500, 70)
ROWS = [
    *((n, text(n, 100), "north", ("books", "web")[n % 2]) for n in range(30)),
    (40, text(3, 100).replace(" ", "  ")),
    # Synthetic text, deliberately corrupted to fail the quality filter.
    (41, text(41, 100).upper().replace(" ", "!! ")),
    (42, f"{text(42, 90)} {PASSAGE}"),
    (43, f"{PASSAGE} {text(43, 90)}"),
    (44, PASSAGE),
    *edge_case_rows(5000),
]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    docs = make_documents(spark, ROWS).withColumn("n_chars", F.length("text"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "scratch_folder", lambda *_: str(tmp_path))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_outputs)
    filtered, deduplicated, trimmed, mixed = (df.collect() for df in stage_outputs)

    def count_ids(rows) -> Counter:
        return Counter(row.doc_id for row in rows)

    assert Counter(row[0] for row in ROWS) - count_ids(filtered) == Counter(
        [41, 900, 901, 902]
    )
    assert count_ids(filtered) - count_ids(deduplicated) == Counter([40, 906])
    assert count_ids(deduplicated) - count_ids(trimmed) == Counter([44])
    changed = [
        (row.doc_id, row.text, row.n_chars)
        for row in trimmed
        if row not in deduplicated
    ]
    assert changed == [(43, text(43, 90), len(text(43, 90)))]
    assert {
        copies
        for doc_id, copies in count_ids(mixed).items()
        if doc_id in range(0, 30, 2)
    } == {2}
    assert count_ids(piece for piece in pieces if piece.start == 0) == count_ids(mixed)


@pytest.mark.parametrize(
    "stage", [pytest.param(stage, id=name) for name, stage in corpus_pipeline.STAGES]
)
def test_empty_input_returns_no_rows(spark, stage):
    assert stage(spark, make_documents(spark, []), "").collect() == []


def test_passage_deduplication_leaves_edge_case_rows_unchanged(spark):
    trimmed = corpus_pipeline.cut_repeated_passages(
        spark, make_documents(spark, edge_case_rows()), ""
    )
    assert Counter(row[:4] for row in trimmed.collect()) == Counter(edge_case_rows())
