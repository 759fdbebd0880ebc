"""Tests for document quality ranking."""

import pyarrow as pa
import pytest

from farehouse.llm import queries
from farehouse.llm.quality_ranker import (
    fit_ranker,
    preferences_from_labels,
    rank_quality,
    extract_text_features,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    prose,
    get_overwritten_columns,
)


def make_corrupted_prose(seed, corrupt_fraction):
    """Generate prose with the last `corrupt_fraction` of its words corrupted."""
    words = prose(seed).split()
    num_clean = round(len(words) * (1 - corrupt_fraction))
    return " ".join(
        words[:num_clean] + [f"{word.upper()}$$" for word in words[num_clean:]]
    )


@pytest.fixture(scope="module")
def ranker(spark):
    docs_df = make_documents(
        spark,
        [(doc_id, make_corrupted_prose(doc_id, doc_id / 60)) for doc_id in range(60)],
    )
    pairs = [
        (winner_id, winner_id + gap) for winner_id in range(60) for gap in (5, 20, 40)
    ]
    return fit_ranker(
        docs_df, spark.createDataFrame([*pairs, (None, 1)], "winner long, loser long")
    )


def test_pairwise_ranker_orders_unseen_texts_and_applies_quantile_cutoff(spark, ranker):
    docs_df = make_documents(
        spark,
        [
            (doc_id, make_corrupted_prose(100 + doc_id, doc_id / 8))
            for doc_id in range(8)
        ],
    )
    ranked_rows = collect_sorted_rows(
        rank_quality(docs_df, ranker, quantile=0.25), "doc_id", "kept", "score"
    )
    _, kept_flags, scores = zip(*ranked_rows)
    assert list(scores) == sorted(scores, reverse=True)
    assert kept_flags == (True,) * 6 + (False,) * 2


def test_keeps_ties_at_quantile_and_clean_documents_by_default(spark, ranker):
    tied_df = make_documents(spark, [(doc_id, prose(0)) for doc_id in range(4)])
    for quantile, expected_kept in ((None, True), (0.5, True), (1, False)):
        assert (
            collect_sorted_rows(rank_quality(tied_df, ranker, quantile), "kept")
            == [(expected_kept,)] * 4
        )


def test_text_features_are_independent_of_batching():
    texts = ["a b a", "a b a b a", "", "a", "a\nb\na"]
    unbatched_features = [
        extract_text_features(pa.array([text]))[0].tolist() for text in texts
    ]
    assert extract_text_features(pa.array(texts)).tolist() == unbatched_features


def test_scores_all_edge_case_rows(odd_docs, no_docs, ranker):
    ranked_df = rank_quality(odd_docs, ranker)
    scored_rows = collect_sorted_rows(ranked_df, "text", "score")
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and len(set(scored_rows)) == len(
        dict(scored_rows)
    )
    assert all(
        0 < score <= 1 if text and text.strip() else score == 0
        for text, score in scored_rows
    )
    assert get_overwritten_columns(ranked_df) == {"strength", "score", "kept"}
    assert rank_quality(no_docs, ranker).isEmpty()


def test_ignores_null_and_conflicting_labels(spark, odd_docs):
    labels = [(1, 1), (1, 1), (2, 0), (2, 1), (None, 0), (8, None)]
    preferences_df = preferences_from_labels(
        spark.createDataFrame(labels, "doc_id long, label int")
    )
    assert preferences_df.isEmpty()
    ranked_df = rank_quality(odd_docs, fit_ranker(odd_docs, preferences_df))
    for text, is_kept in collect_sorted_rows(ranked_df, "text", "kept"):
        assert is_kept == bool(text and text.strip())


def test_held_out_accuracy_meets_threshold(spark, sample, corpus):
    corpus.register("scores", queries.quality_scores(spark, sample).toArrow())
    accuracy, predictions_match_scores = corpus.sql(
        """SELECT avg((predicted = quality)::INT), bool_and(predicted = (score >= 0.3)::INT)
        FROM scores JOIN labels USING (doc_id) WHERE held_out"""
    ).fetchall()[0]
    assert accuracy >= 0.97 and predictions_match_scores
