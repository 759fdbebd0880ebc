"""Tests for near-duplicate clustering, HyperMinHash sketches and connected components."""

import random
import string
from itertools import combinations, pairwise

import numpy as np
import pytest

from farehouse.llm import hyperminhash, queries
from farehouse.llm.components import connected_components
from farehouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from farehouse.llm.similarity import SimilarityConfig
from farehouse.operators import frames
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    make_documents,
    prose,
    get_overwritten_columns,
    split_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = split_words(text.translate(ASCII_LOWERCASE_TABLE))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_clusters(texts, threshold_percent):
    shingle_sets, labels = list(map(shingles, texts)), list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(rng, text, n_edits, vocab_size):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = str(rng.randrange(vocab_size))
    return " ".join(words)


@pytest.mark.parametrize(("percent", "tile_rows"), [(85, 8), (80, 512)])
def test_clusters_match_brute_force(spark, percent, tile_rows):
    rng = random.Random(percent)
    edit_chain = [prose(0)]
    for _ in range(60):
        edit_chain.append(
            apply_random_edits(rng, edit_chain[-1], rng.choice([1, 1, 2, 3]), 10**9)
        )
    variants = [
        apply_random_edits(rng, prose(1), rng.randint(0, 4), 2) for _ in range(200)
    ]
    shared_prefix_texts = [
        f"{prose(2)} {prose(seed, rng.randint(5, 30))}" for seed in range(3, 90)
    ]
    boundary_texts = [
        " ".join(map(str, range(size + 4))) for size in (16, 17, 20, 84, 100)
    ]
    short_texts = [
        "One two",
        "one  TWO\n",
        "one two three",
        "É",
        "é",
        "",
        " ",
        "a " * 5,
        "a " * 6,
    ]
    texts = [
        *edit_chain,
        *variants,
        *shared_prefix_texts,
        *boundary_texts,
        *short_texts,
    ]
    rng.shuffle(texts)
    docs = make_documents(spark, enumerate(texts))
    clusters_df = find_near_duplicates(docs, SimilarityConfig(percent / 100), tile_rows)
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(texts, percent)


def test_clusters_all_edge_case_rows(odd_docs):
    n_shingles = len(shingles(prose(1)))
    assert collect_sorted_rows(find_near_duplicates(odd_docs)) == [
        (None, 0, None, True),
        (None, n_shingles, None, True),
        (-9, 1, -9, True),
        (1, n_shingles, 1, True),
        (1, n_shingles, 1, True),
        (2, n_shingles, 1, False),
        (2, n_shingles, 2, True),
        *[(doc_id, 0, doc_id, True) for doc_id in (5, 6, 7)],
        (8, 1, 8, True),
        (2**63 - 1, len(shingles(LONG_TEXT)), 2**63 - 1, True),
    ]


@pytest.mark.parametrize("broadcast_rows", [frames.MAX_BROADCAST_ROWS, 0])
def test_deduplication_keeps_one_row_per_cluster(odd_docs, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    deduplicated_df = drop_near_duplicates(odd_docs)
    ids = [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")]
    assert ids == [None, None, -9, 1, 2, 5, 6, 7, 8, 2**63 - 1]
    assert deduplicated_df.columns == odd_docs.columns and not get_overwritten_columns(
        deduplicated_df
    )


def test_empty_input_returns_no_clusters(no_docs):
    assert find_near_duplicates(no_docs).isEmpty()


def test_sample_clusters_match_reference_sql(spark, sample, corpus):
    query = queries.near_duplicate_groups
    assert_matches_sql(query(spark, sample), query, corpus)


@pytest.mark.parametrize(
    ("size", "common"), [(9, 6), (300, 200), (3000, 2000), (3000, 0)]
)
def test_corrected_jaccard_estimate_is_unbiased(size, common):
    n_pairs, union_size = 600, 2 * size - common
    hashes = np.random.default_rng(size).integers(
        2**64, size=(n_pairs, union_size), dtype=np.uint64
    )
    registers = hyperminhash.compute_sketches(
        [*np.sort(hashes[:, :size]), *np.sort(hashes[:, -size:])]
    )
    probabilities = hyperminhash.leading_zero_probabilities(np.full(2 * n_pairs, size))
    estimates = [
        hyperminhash.estimate_similarity(
            registers, probabilities, i, np.array([i + n_pairs])
        )[0]
        for i in range(n_pairs)
    ]
    assert np.mean(estimates) == pytest.approx(
        common / union_size, abs=0.01 if common else 1e-4
    )
    match_rate = np.mean(registers[:n_pairs] == registers[n_pairs:])
    assert match_rate == pytest.approx(common / union_size, abs=0.01)


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(20_000), 20_000)
    star = range(30_000, 40_000)
    edges = [*pairwise(path), *[(star[-1], leaf) for leaf in star], (-1, -1)]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "node long, other long")
    )
    expected = [(node, 0) for node in sorted(path)[1:]] + [
        (node, star[0]) for node in star[1:]
    ]
    assert collect_sorted_rows(components_df) == expected
