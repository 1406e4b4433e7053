"""Tests for language identification accuracy on held-out texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scoreline.llm import language, queries
from scoreline.llm.corpus import read_table
from scoreline.llm.language import fit_language_model, identify_languages
from tests.llm.support import documents, numbered, random_text
from tests.support import assert_rows

# Alphabets for synthetic languages. Languages in the same family differ by one letter.
LETTERS = {
    "es": "aeiolmnñ",
    "pt": "aeiolmnã",
    "ru": "абвгдеоы",
    "uk": "абвгдеоі",
    "xx": "qwxyzkjv",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (100 * n + i, random_text(i, 60, LETTERS[code]), code)
        for n, code in enumerate(LETTERS)
        for i in range(30)
    ]
    unusable_rows = [(900, None, "de"), (901, "123", "fr"), (902, "abc", None)]
    return fit_language_model(documents(spark, rows + rows[:3] + unusable_rows))


def test_distinguishes_languages_within_a_family(spark, model):
    assert {
        family: classifier.classes for family, classifier in model.within_family.items()
    } == {
        "romance": ["es", "pt"],
        "slavic": ["ru", "uk"],
        "other": ["xx"],
    }
    held_out_docs = numbered(
        spark, [random_text(77, 40, alphabet).upper() for alphabet in LETTERS.values()]
    )
    expected = zip(
        range(5), LETTERS, ["romance", "romance", "slavic", "slavic", "other"]
    )
    assert_rows(
        identify_languages(held_out_docs, model).filter("score > 0.8").drop("score"),
        expected,
    )


def test_classifies_each_edge_case_row_using_full_text(spark, model):
    russian_with_spanish_prefix = random_text(1, 2_000, LETTERS["es"]) + random_text(
        2, 100_000, LETTERS["ru"]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! €"),
        (None, "qwx zyk", "es"),
        (4, russian_with_spanish_prefix),
        (4, russian_with_spanish_prefix),
    ]
    predictions = identify_languages(documents(spark, rows), model).selectExpr(
        "doc_id", "lang_pred", "score > 0"
    )
    undetermined = [(doc_id, "und", False) for doc_id in (1, 2, 3)]
    assert_rows(
        predictions,
        [*undetermined, (None, "xx", True), (4, "ru", True), (4, "ru", True)],
    )


def test_predicts_undetermined_without_training_labels(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert_rows(
        identify_languages(numbered(spark, ["hello"]), empty_model),
        [(0, "und", 0.0, None)],
    )
    assert_rows(identify_languages(documents(spark, []), empty_model), [])


def test_small_training_sample_includes_rare_language(spark):
    rows = [
        (i, random_text(i, 20, LETTERS[code]), code)
        for i, code in enumerate(["es"] * 500 + ["pt"] * 3)
    ]
    assert fit_language_model(documents(spark, rows), max_texts=30).within_family[
        "romance"
    ].classes == ["es", "pt"]


def test_raises_when_model_exceeds_size_limit(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MACHINES", 5)
    with pytest.raises(ValueError, match="Too many languages"):
        fit_language_model(
            documents(spark, [(i, "text", f"label {i}") for i in range(4)])
        )


def test_query_is_accurate_on_held_out_documents(spark, sample_archive):
    predictions = queries.document_languages(spark, sample_archive).filter("held_out")
    labeled_predictions = predictions.join(
        read_table(spark, sample_archive, "documents"), "doc_id"
    )
    metrics = labeled_predictions.agg(
        F.count("*"),
        F.expr("avg(int(lang = lang_pred))"),
        F.min("score"),
        F.max("score"),
    )
    n_docs, accuracy, min_score, max_score = metrics.first()
    assert n_docs > 150 and accuracy > 0.97 and 0 <= min_score <= max_score <= 1
