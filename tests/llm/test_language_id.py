import numpy as np
import pytest

from lapcast.llm import language_id
from lapcast.llm.language_id import (
    LanguageModel,
    TrainingSettings,
    identify_language,
    train_language_model,
)
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    edge_case_rows,
    preserves_input_columns,
    text,
)
from tests.support import assert_rows_equal

LABELLED_ROWS = [
    (n, text(n, 40, lang), lang)
    for n, lang in enumerate(["north"] * 200 + ["south"] * 40 + ["east"] * 15)
]
SETTINGS = TrainingSettings(max_documents=150, bucket_bits=14)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_documents(
            spark, [*LABELLED_ROWS, *edge_case_rows(), (1, "123", "digits")]
        ),
        SETTINGS,
    )


def test_classifies_unseen_texts_in_every_language(model):
    assert model.languages == ("east", "north", "south")
    predictions = [
        (lang, *model.predict(text(1000 + n, 3 + n, lang).upper()))
        for lang in SYLLABLES
        for n in range(60)
    ]
    assert all(
        lang == predicted and 0.5 < score <= 1 for lang, predicted, score in predictions
    )


def test_unknown_script_scores_below_threshold(model):
    assert model.predict("αυτό είναι ένα επινοημένο κείμενο")[1] < model.min_score


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    np.testing.assert_equal(
        vars(LanguageModel.load(spark, f"{tmp_path}/model")), vars(model)
    )


def test_identify_language_handles_edge_case_rows(spark, model):
    docs = make_documents(spark, [*edge_case_rows(), (1, "12 + 34 = 46 😀")])
    result = identify_language(docs, model)
    assert preserves_input_columns(result, docs)
    expected = [(n, "und", False) for n in (1, 900, 901, 902)]
    expected += [(n, "north", True) for n in (903, None, None, 906, 906, 906)]
    assert_rows_equal(result.select("doc_id", "lang_pred", "accepted"), expected)


def test_ngram_features_are_independent_of_chunk_size(monkeypatch):
    expected = language_id._bag_of_ngrams(text(1, 300, "south"), 14)
    monkeypatch.setattr(language_id, "_CHUNK", 97)
    np.testing.assert_array_equal(
        language_id._bag_of_ngrams(text(1, 300, "south"), 14), expected
    )


def test_training_sample_is_bounded_balanced_and_ignores_duplicates(spark):
    sample = language_id._sample_training_data(
        make_documents(spark, LABELLED_ROWS + LABELLED_ROWS[:1] * 500), SETTINGS
    )
    counts = dict(sample.groupBy("lang").count().collect())
    assert (counts["east"], counts["south"]) == (15, 40)
    assert 30 <= counts["north"] <= 70


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train_language_model(make_documents(spark, []), SETTINGS)
    assert empty_model.predict("some words") == ("und", 0.0)
    assert identify_language(make_documents(spark, []), empty_model).collect() == []
