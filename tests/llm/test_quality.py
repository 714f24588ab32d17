import math

import pytest
from pyspark.sql import functions as F

from lapcast.llm.quality import (
    COUNT_COLUMNS,
    LanguageReferences,
    QualityRules,
    fit_language_references,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    edge_case_rows,
    preserves_input_columns,
    generate_words,
    text,
)
from tests.support import assert_rows_equal, executed_plan, table

CLEAN_ROWS = [
    (n, text(n, 60 + 20 * (n % 15), lang), lang)
    for n, lang in enumerate(["north", "south"] * 30)
]
# Synthetic texts, deliberately corrupted to fail the quality filter.
JUNK_ROWS = [
    (100, "!! ".join(generate_words(100, 200)).upper()),
    (101, "$$$ ".join(generate_words(101, 200))),
    (102, " ".join(word for word in generate_words(102, 600) if len(word) > 4)),
    (103, " ".join(str(n * 7919) for n in range(200))),
    (104, "spam " * 50_000),
    (105, text(105, 49)),
]


@pytest.fixture(scope="module")
def references(spark):
    return fit_language_references(
        make_documents(spark, CLEAN_ROWS + JUNK_ROWS + edge_case_rows(500)),
        QualityRules(common_words=8),
    )


def test_references_are_robust_to_junk_documents(references):
    by_lang = {
        row.lang: row
        for row in references.word_lists.join(references.shares, "lang").collect()
    }
    assert set(by_lang) == {"north", "south"}
    assert all(
        set(row.common_words) == set(SYLLABLES[lang]) for lang, row in by_lang.items()
    )
    assert by_lang["north"].word_shares[-1] == pytest.approx(2 / 3, abs=0.07)


def test_references_save_load_round_trip(spark, references, tmp_path):
    references.save(str(tmp_path))
    loaded = LanguageReferences.load(spark, str(tmp_path))
    assert_rows_equal(loaded.word_lists, references.word_lists)
    assert_rows_equal(loaded.shares, references.shares)
    assert loaded.overall_class_shares == references.overall_class_shares


def test_rejects_junk_and_keeps_clean_documents(spark, references):
    unknown_lang_rows = [
        (200, text(200, 90), None),
        (201, text(201, 90, "east"), "east"),
        (202, JUNK_ROWS[0][1], None),
    ]
    evaluated = evaluate_quality(
        make_documents(spark, CLEAN_ROWS + JUNK_ROWS + unknown_lang_rows), references
    )
    rejected = evaluated.filter("NOT kept").select("doc_id", "base_failed")
    assert_rows_equal(
        rejected,
        [(n, False) for n in (100, 101, 102, 103, 202)] + [(104, True), (105, True)],
    )
    assert "Python" not in executed_plan(rejected)


def test_counts_match_brute_force(spark, references):
    texts = [
        "a b c a b c",
        "a a a a",
        "a b",
        "x\n\nx\n \n \nx\r\nx",
        "<é> 😀\u00a0#\x0bz\x1f|",
        "a b c d b c d a b c",
    ]
    half_repeated = " ".join([*map(str, range(30)), *generate_words(1, 15) * 2])
    rows = [
        *enumerate([*texts, half_repeated, half_repeated[2:], text(1, 50)]),
        *edge_case_rows(),
    ]
    docs = make_documents(spark, rows)
    evaluated = evaluate_quality(docs, references)
    expected_counts = [brute_force.quality_counts(row[1]) for row in rows]
    assert preserves_input_columns(evaluated, docs)
    assert_rows_equal(
        evaluated.select("doc_id", *COUNT_COLUMNS, "base_failed"),
        [
            (row[0], *n, n[0] < 50 or 2 * n[4] > n[0])
            for row, n in zip(rows, expected_counts, strict=True)
        ],
    )


def test_word_distance_uses_common_words_and_is_null_for_short_texts(spark, references):
    reference = (
        references.word_lists.join(references.shares, "lang")
        .filter("lang = 'north'")
        .first()
    )
    doc_words = generate_words(7, 70)
    histogram = [doc_words.count(word) for word in reference.common_words]
    reference_shares = [
        share / sum(reference.word_shares) for share in reference.word_shares
    ]
    share_pairs = zip(
        [n / 70 for n in [*histogram, 70 - sum(histogram)]],
        reference_shares,
        strict=True,
    )
    divergence = sum(
        x * math.log2(2 * x / (p + q)) / 2 for p, q in share_pairs for x in (p, q) if x
    )
    evaluated = evaluate_quality(
        make_documents(spark, [(1, " ".join(doc_words)), (2, "too short")]), references
    )
    distances = evaluated.select(
        "doc_id", "word_distance", F.col("class_distance").isNull()
    )
    assert_rows_equal(distances, [(1, math.sqrt(divergence), False), (2, None, True)])


def test_jensen_shannon_distance(spark):
    pairs = [
        ([1, 1], [3, 3]),
        ([1, 0], [0, 5]),
        ([1, 0], [1, 1]),
        ([0, 0], [1, 1]),
        (None, [1, 1]),
    ]
    histograms = table(spark, "p array<long>, q array<long>", pairs)
    distances = [
        row[0]
        for row in histograms.select(
            jensen_shannon_distance(F.col("p"), F.col("q"))
        ).collect()
    ]
    assert distances == [
        0.0,
        1.0,
        pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))),
        None,
        None,
    ]


def test_empty_references_apply_only_count_rules(spark):
    empty_references = fit_language_references(make_documents(spark, []))
    assert evaluate_quality(make_documents(spark, [])).collect() == []
    assert_rows_equal(
        evaluate_quality(
            make_documents(spark, JUNK_ROWS[-3:]), empty_references
        ).select("kept"),
        [(True,), (False,), (False,)],
    )
