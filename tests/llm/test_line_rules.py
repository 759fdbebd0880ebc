"""Tests for line-level document cleaning."""

import random
from collections import Counter

from farehouse.llm import queries
from farehouse.llm.line_rules import LineRules, clean_lines
from tests.comparing import assert_same_rows, physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    prose,
    get_overwritten_columns,
    split_words,
)

STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def assert_statistics(cleaned_df, rows):
    expected = [(doc_id, *brute_force_statistics(text)) for doc_id, text, *_ in rows]
    assert_same_rows(cleaned_df.select("doc_id", *STATISTICS), expected)


def test_statistics_match_brute_force_on_repetitive_texts(spark):
    rng, fragments = random.Random(2), [
        "a",
        "b",
        "🚕#",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\xa0",
    ]
    rows = [(size, "".join(rng.choices(fragments, k=size))) for size in range(300)]
    rows += [(-size, " ".join(["a"] * size)) for size in (2, 3, 4, 100_000)]
    assert_statistics(clean_lines(make_documents(spark, rows)), rows)


def test_rules_remove_matching_lines_and_preserve_prose(spark):
    rule_by_line = {
        "Home | News | About us.": "navigation",
        "» Read more.": "navigation",
        "© 2023 Example. All Rights Reserved.": "boilerplate",
        "This site uses cookies.": "boilerplate",
        "a heading about version 1.5 without an end": "punctuation",
        "BUY!!! NOW!!! $$$": "punctuation",
        "": None,
        'She said: "People read more than they did."': None,
        "A sentence that is long enough ends here. 42": None,
        "这是一个句子。还有": None,
    }
    row = clean_lines(make_documents(spark, [(1, "\n".join(rule_by_line))])).first()
    assert row.clean_text.split("\n") == [
        line for line, rule in rule_by_line.items() if rule is None
    ]
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 2, 2)


def test_rejects_document_exceeding_max_lost_share(spark):
    valid_line = prose(1, 60).replace("\n", " ")
    docs = make_documents(
        spark,
        [
            (extra_chars, f"{valid_line}\n{'x' * (len(valid_line) + extra_chars)}")
            for extra_chars in (0, 1)
        ],
    )
    assert collect_sorted_rows(clean_lines(docs), "doc_id", "kept") == [
        (0, True),
        (1, False),
    ]
    assert (
        collect_sorted_rows(clean_lines(docs, LineRules(max_lost_share=0.6)), "kept")
        == [(True,)] * 2
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    cleaned_df = clean_lines(odd_docs)
    assert_statistics(cleaned_df, EDGE_CASE_ROWS)
    assert cleaned_df.filter("kept").count() == 6
    assert get_overwritten_columns(cleaned_df) == {"n_words", "kept"}
    assert clean_lines(no_docs).isEmpty()


def test_cleans_sample_without_shuffles_or_python_udfs(spark, sample, corpus):
    cleaned_df = queries.line_cleaning(spark, sample)
    assert not [
        name
        for name in ("Exchange", "Python", "Arrow")
        if name in physical_plan(cleaned_df)
    ]
    assert_statistics(
        cleaned_df, corpus.sql("SELECT doc_id, text FROM documents").fetchall()
    )
    quality_labels = dict(corpus.sql("SELECT doc_id, quality FROM labels").fetchall())
    actual = collect_sorted_rows(cleaned_df.filter("NOT base_failed"), "doc_id", "kept")
    assert all(
        is_kept == quality_labels[doc_id]
        for doc_id, is_kept in actual
        if doc_id in quality_labels
    )
