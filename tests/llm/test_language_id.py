"""Tests for language ID codewords, decoding and held-out accuracy. The toy languages are synthetic."""

import zlib
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.building import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from wayclock.llm import language_id, queries

SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    f"l{n}": " ".join(a + b for a in ascii_lowercase[3 * n : 3 * n + 4] for b in "aeo")
    for n in range(7)
}
SYLLABLES["han"] = "漢 字 文 書 言"


@pytest.fixture(scope="module")
def model(spark) -> language_id.LanguageIdModel:
    languages = ["l0"] * 1500 + list(SYLLABLES) * 25
    rows = [
        (n, generate_text(40, n, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    return language_id.fit_language_classifier(
        make_documents_df(spark, [*rows, (0, None, "l1"), (1, "ta", None)], SCHEMA), 400
    )


@pytest.mark.parametrize("n_languages", [4, 5, 12, 60])
def test_decoding_corrects_single_bit_errors(n_languages):
    codewords = language_id.make_codewords(n_languages)
    decoder = language_id.LanguageIdModel(
        [], codewords, np.ones_like(codewords), np.zeros(0)
    )
    for flip_mask in 1 - 2 * np.eye(codewords.shape[1]):
        assert decoder.probabilities(3 * codewords * flip_mask).argmax(
            axis=1
        ).tolist() == list(range(n_languages))


def test_predicts_rare_languages_and_uses_full_text(spark, model):
    texts = [
        generate_text(25, 9000, syllables).upper() for syllables in SYLLABLES.values()
    ]
    texts.append(
        f"{generate_text(9000, 1, SYLLABLES['l0'])} {generate_text(40_000, 2, SYLLABLES['l5'])}"
    )
    predictions = collect_sorted_tuples(
        language_id.predict_languages(
            make_documents_df(spark, list(enumerate(texts))), model
        ),
        "doc_id",
        "lang_pred",
    )
    assert predictions == list(enumerate([*SYLLABLES, "l5"]))


def test_filter_drops_ambiguous_undetermined_and_excluded_languages(spark, model):
    texts = [
        generate_text(30, 1, SYLLABLES["l2"]),
        generate_text(30, 2, SYLLABLES["l3"]),
        "ещё один язык",
        "123 !!",
        None,
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    assert [
        is_ambiguous
        for _, is_ambiguous in collect_sorted_tuples(
            language_id.predict_languages(docs, model), "doc_id", "ambiguous"
        )
    ] == [0, 0, 1, 0, 0]
    assert collect_sorted_tuples(
        language_id.filter_by_language(docs, model)
    ) == collect_sorted_tuples(docs.filter("doc_id < 2"))
    assert collect_sorted_tuples(
        language_id.filter_by_language(docs, model, ["l3"]), "doc_id"
    ) == [(1,)]


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = language_id.predict_languages(
        make_documents_df(spark, EDGE_CASE_ROWS), model
    ).collect()
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        0,
        1,
        2,
        4,
        None,
    }
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        (0 < row.score <= 1) != (row.lang_pred == "und") for row in predictions
    )


@pytest.mark.parametrize("lang, expected", [(None, ("und", 0.0)), ("xx", ("xx", 1.0))])
def test_handles_zero_or_one_training_language(spark, lang, expected):
    docs = make_documents_df(spark, [(1, "some text")]).withColumn(
        "lang", lit(lang).cast("string")
    )
    model = language_id.fit_language_classifier(docs)
    assert collect_sorted_tuples(
        language_id.predict_languages(docs, model), "lang_pred", "score"
    ) == [expected]
    assert collect_sorted_tuples(
        language_id.filter_by_language(
            make_documents_df(spark, [(1, "more"), (2, "42")]), model
        ),
        "doc_id",
    ) == [(1,)]


def test_held_out_accuracy_on_corpus(spark, medium_dataset):
    true_labels = dict(read_table_rows(medium_dataset, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, medium_dataset).collect()
    assert [row.held_out for row in predictions] == [
        zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in predictions
    ]
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_empty_input_returns_no_predictions(spark):
    docs = make_documents_df(spark, [], SCHEMA)
    assert (
        language_id.predict_languages(
            docs, language_id.fit_language_classifier(docs)
        ).collect()
        == []
    )
