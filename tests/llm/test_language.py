"""Tests for language identification."""

import math
from collections import Counter

import pytest

from farehouse.llm import language, queries
from farehouse.llm.language import fit_language_model, identify_languages
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, get_overwritten_columns

TRAINING_SAMPLES = [
    ("the cat", "en"),
    ("that hat", "en"),
    ("die katze", "de"),
    ("кошка", "ru"),
]


def ngrams(text):
    padded = f" {text.lower()} "
    return [padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)]


def brute_force_language(text):
    scores = {}
    for lang, doc_count in Counter(lang for _, lang in TRAINING_SAMPLES).items():
        counts = Counter(
            gram
            for train_text, label in TRAINING_SAMPLES
            if label == lang
            for gram in ngrams(train_text)
        )
        likelihoods = [
            0.99 * counts[gram] / counts.total() + 0.01 / 2**20 for gram in ngrams(text)
        ]
        scores[lang] = doc_count * math.prod(likelihoods)
    return max(scores, key=scores.get), pytest.approx(
        max(scores.values()) / sum(scores.values()), 1e-4
    )


def test_predictions_match_naive_bayes_without_hashing(spark):
    model = fit_language_model(
        make_documents(spark, [(0, *pair) for pair in TRAINING_SAMPLES]), bucket_bits=20
    )
    texts = ["a", "E", "at", "tz", "ei", "Кот", "ß"]
    predictions_df = identify_languages(make_documents(spark, enumerate(texts)), model)
    expected = [
        (doc_id, *brute_force_language(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score") == expected
    )


def test_scores_full_text_and_breaks_ties_alphabetically(spark):
    model = fit_language_model(
        make_documents(spark, [(0, "aa", "x"), (0, "aa", "w"), (0, "bb", "y")])
    )
    docs = make_documents(spark, [(1, "aa"), (2, "aa " * 50_000 + "bb " * 60_000)])
    assert collect_sorted_rows(
        identify_languages(docs, model), "doc_id", "lang_pred"
    ) == [(1, "w"), (2, "y")]


def test_predicts_language_for_all_edge_case_rows(odd_docs):
    predictions_df = identify_languages(odd_docs, fit_language_model(odd_docs))
    rows = collect_sorted_rows(predictions_df, "text", "lang_pred", "score")
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, lang, score in rows:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            lang in ("en", "de") and score >= 0.5
            if has_letter
            else (lang, score) == ("und", 0)
        )
    assert get_overwritten_columns(predictions_df) == {"lang_pred", "score"}


def test_handles_empty_training_set_and_empty_input(odd_docs, no_docs):
    predictions_df = identify_languages(odd_docs, fit_language_model(no_docs))
    assert set(collect_sorted_rows(predictions_df, "lang_pred", "score")) == {
        ("und", 0.0)
    }
    assert identify_languages(no_docs, fit_language_model(odd_docs)).isEmpty()


def test_rejects_model_too_large_to_broadcast(odd_docs, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_CELLS", 2**16)
    with pytest.raises(ValueError, match="languages only"):
        fit_language_model(odd_docs)


def test_held_out_accuracy_meets_threshold(spark, sample, corpus):
    corpus.register("found", queries.document_languages(spark, sample).toArrow())
    (accuracy,) = corpus.sql("""SELECT avg((lang_pred = lang)::INT)
        FROM found JOIN documents USING (doc_id) WHERE held_out""").fetchall()[0]
    assert accuracy >= 0.99
