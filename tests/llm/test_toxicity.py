"""Tests for toxicity scoring. The insults and their obfuscated spellings are synthetic test data."""

import pytest

from farehouse.llm import queries
from farehouse.llm.folding import normalise_texts
from farehouse.llm.lexicon_training import learn_lexicon
from farehouse.llm.toxicity import COMMON_INSULTS, Lexicon, score_toxicity
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    prose,
    get_overwritten_columns,
)

LEXICON = Lexicon(
    {"idiot": 1.0, "idiot*": 0.5, "loser": 1.0, "trash": 0.5, "go away": 0.2}
)


def score_texts(spark, texts, column, lexicon=LEXICON):
    scored_df = score_toxicity(make_documents(spark, enumerate(texts)), lexicon)
    return [value for _, value in collect_sorted_rows(scored_df, "doc_id", column)]


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_obfuscated_spellings_normalise_to_same_text():
    invisible = "lo\N{ZERO WIDTH SPACE}se\N{COMBINING LONG STROKE OVERLAY}r"
    cyrillic = "l\N{CYRILLIC SMALL LETTER O}s\N{CYRILLIC SMALL LETTER IE}r"
    obfuscated = [
        "L0S3R",
        "1oser",
        "lo$er!",
        "loser$$$",
        "ｌｏｓｅｒ",
        "𝐥𝐨𝐬𝐞𝐫",
        invisible,
        cyrillic,
    ]
    assert set(normalise_texts(obfuscated)) == set(normalise_texts(["loser"]))
    assert normalise_texts(["", "a\n\nb", "455 año"]) == [" ", " a b ", " 455 año "]


def test_terms_match_whole_words_outside_exception_phrases(spark):
    expected = {
        "1d10t, ID1OT idiot": 3,
        "idiotic": 1,
        "a closer look": 0,
        "GO\n  away": 1,
        "an idiot-proof trash can": 0,
        "the tr4sh bins, you trash": 1,
    }
    assert score_texts(spark, expected, "hits") == list(expected.values())


def test_score_sums_weights_and_normalises_by_length(spark):
    def pad_with_prose(insults, num_words):
        return f"{prose(1, num_words - len(insults.split()))} {insults}"

    texts = [
        pad_with_prose("idiot", 300),
        pad_with_prose("trash trash", 300),
        pad_with_prose("idiot", 1500),
    ]
    assert score_texts(spark, texts, "score") == pytest.approx([1 / 2, 1 / 2, 1 / 3])
    assert score_texts(spark, [f"{LONG_TEXT} loser"], "hits") == [1]


def test_learned_stems_generalise_without_overfitting_to_duplicates(spark):
    suffixes = ["ist", "ery", "ing", "ful", "ous", "ard"]
    toxic = [f"{prose(seed)} Blorg{suffixes[seed % 6]} zwack" for seed in range(12)]
    near_duplicates = [f"{toxic[0]} {seed}" for seed in range(70)]
    texts = [*toxic, *near_duplicates, *map(prose, range(100, 220))]
    labels = [
        (doc_id, int(doc_id < len(toxic) + len(near_duplicates)))
        for doc_id in range(len(texts))
    ]
    lexicon = learn_lexicon(
        make_documents(spark, enumerate(texts)), make_labels(spark, labels)
    )
    unseen = [
        f"{prose(-2)} bl0rgish",
        f"ZWACK {prose(-3)}",
        *map(prose, [0, *range(301, 330)]),
    ]
    flagged = [score >= 0.5 for score in score_texts(spark, unseen, "score", lexicon)]
    assert flagged == [True] * 2 + [False] * 30


def test_known_terms_need_no_examples_but_are_downweighted_by_clean_documents(spark):
    toxic = [f"{prose(seed)} zwack" for seed in range(12)]
    clean = [prose(seed) + " Blorgs" * (seed < 106) for seed in range(100, 160)]
    docs_df = make_documents(spark, enumerate([*toxic, *clean]))
    labels_df = make_labels(
        spark,
        [
            (doc_id, int(doc_id < len(toxic)))
            for doc_id in range(len(toxic) + len(clean))
        ],
    )
    seed_lexicon = Lexicon(
        {"Loser": 0.9, "blorg*": 1.0, "zwack": 0.1, "go away": 0.8}, ("sore loser",)
    )
    lexicon = learn_lexicon(docs_df, labels_df, max_candidates=5, known=seed_lexicon)
    expected = {
        "l0ser": True,
        "blorgs": False,
        "zwack": True,
        "go away": True,
        "sore loser": False,
    }
    flagged = [score >= 0.5 for score in score_texts(spark, expected, "score", lexicon)]
    assert flagged == list(expected.values())


def test_detects_common_insults_without_labels(spark, odd_docs):
    lexicon = learn_lexicon(
        odd_docs, make_labels(spark, []), known=Lexicon(COMMON_INSULTS)
    )
    texts = [
        "You stup1d m0rons!",
        "A knee-jerk fix for the garbage collector.",
        prose(1),
    ]
    assert score_texts(spark, texts, "hits", lexicon) == [2, 0, 0]


def test_scores_all_edge_case_rows(odd_docs, no_docs):
    scored_df = score_toxicity(odd_docs, LEXICON)
    assert collect_sorted_rows(scored_df, "hits", "score") == [(0, 0.0)] * len(
        EDGE_CASE_ROWS
    )
    assert get_overwritten_columns(scored_df) == {"hits", "score"}
    assert score_toxicity(no_docs, LEXICON).isEmpty()


def test_edge_case_labels_and_empty_input_produce_empty_lexicon(
    spark, odd_docs, no_docs
):
    labels_df = make_labels(
        spark, [(1, 0), (1, 0), (2, 0), (2, 1), (None, 1), (5, 1), (6, None), (8, 1)]
    )
    assert not learn_lexicon(odd_docs, labels_df).weights
    assert not learn_lexicon(no_docs, labels_df).weights
    assert score_texts(spark, ["idiot"], "score", Lexicon({}, exceptions=())) == [0.0]


def test_held_out_precision_and_recall_meet_thresholds(spark, sample, corpus):
    corpus.register("scores", queries.toxicity_scores(spark, sample).toArrow())
    precision, recall = corpus.sql(
        """SELECT avg(toxic) FILTER (predicted = 1), avg(predicted) FILTER (toxic = 1)
        FROM scores JOIN labels USING (doc_id) WHERE held_out"""
    ).fetchall()[0]
    assert precision >= 0.8 and recall >= 0.8
