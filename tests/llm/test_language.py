import numpy as np
import pytest

from foldwise.llm.language import fit_language_model
from foldwise.runtime import local_table
from tests.llm.samples import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, generate_text

# Synthetic languages. "sr" uses two scripts, Cyrillic and Latin.
SYLLABLES = {
    "en": [("th", "er", "on", "an", "ing", "ly", "st", "ea")],
    "de": [("sch", "ung", "ein", "ü", "keit", "zu", "ge", "ß")],
    "sr": [("ко", "ја", "ни", "ће", "ри"), ("ko", "ja", "ni", "će", "ri")],
}


def make_labelled_rows(seeds, n_words):
    return [
        (
            seed,
            generate_text(f"{lang}{seed}", n_words, scripts[seed % len(scripts)]),
            lang,
            None,
        )
        for lang, scripts in SYLLABLES.items()
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def training(spark):
    return local_table(
        spark, make_labelled_rows(range(60), 120) + EDGE_CASE_ROWS, DOCUMENT_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, max_texts_per_language=25)


@pytest.mark.parametrize("n_words", [4, 2000])
def test_identifies_and_accepts_short_and_long_unseen_texts(model, table, n_words):
    predictions = model.identify(
        table(make_labelled_rows(range(100, 120), n_words), DOCUMENT_SCHEMA)
    ).collect()
    assert all(row.lang_pred == row.lang and not row.rejected for row in predictions)
    assert all(0 < row.score <= 1 for row in predictions)


def test_each_script_of_a_language_gets_its_own_centroid(model, table):
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-4)
    predictions = model.identify(
        table(make_labelled_rows([200, 201], 300), DOCUMENT_SCHEMA)
    ).filter("lang = 'sr'")
    assert min(row.score for row in predictions.collect()) > 0.9


def test_unknown_language_is_rejected_but_still_gets_a_prediction(model, table):
    df = table(
        [(1, generate_text(0, 200, ("κα", "λο", "μη", "ψυ")), "en", None)],
        DOCUMENT_SCHEMA,
    )
    (prediction,) = model.identify(df).collect()
    assert prediction.rejected and prediction.lang_pred in SYLLABLES
    assert model.drop_rejected(df).count() == 0


def test_long_text_is_not_truncated(model, table):
    text = "1234 " * 200_000 + generate_text(0, 50, SYLLABLES["de"][0])
    assert (
        model.identify(table([(1, text, "en", "en")], DOCUMENT_SCHEMA))
        .first()
        .lang_pred
        == "de"
    )


def test_identify_preserves_all_edge_case_rows(model, odd_documents):
    predictions = model.identify(odd_documents).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter
        assert has_letter or (row.score, row.distance, row.rejected) == (0, 1, True)
        assert row["a.b"] == row.verdict == "mine"
    accepted_df = model.drop_rejected(odd_documents)
    assert accepted_df.columns == odd_documents.columns
    assert accepted_df.count() == sum(not row.rejected for row in predictions)


def test_partitioning_and_duplicates_do_not_affect_model(model, training):
    refit_model = fit_language_model(
        training.union(training).repartition(5), max_texts_per_language=25
    )
    assert refit_model.languages == model.languages
    assert np.array_equal(refit_model.centroids, model.centroids)


def test_empty_tables(model, no_documents, table):
    assert model.identify(no_documents).count() == 0
    (prediction,) = (
        fit_language_model(no_documents)
        .identify(table(EDGE_CASE_ROWS[:1], DOCUMENT_SCHEMA))
        .collect()
    )
    assert (prediction.lang_pred, prediction.score, prediction.rejected) == (
        "und",
        0,
        False,
    )
