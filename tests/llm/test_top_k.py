"""Tests for exact top-k inner-product search."""

import math
import random

import pytest
from pyspark.sql.functions import col

from farehouse.llm import queries
from farehouse.llm.top_k import quantize, top_k
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import with_colliding_columns


def make_vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


def brute_force_top_k(query_rows, candidate_rows, k):
    hits = []
    for query_id, query in {(query_id, tuple(query)) for query_id, query in query_rows}:
        scores = [
            (-sum(map(math.prod, zip(query, vector))), candidate_id)
            for candidate_id, vector in candidate_rows
        ]
        top_matches = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        hits += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(top_matches, start=1)
        ]
    return sorted(hits)


@pytest.mark.parametrize(("lists", "largest"), [(1, 2), (2, 100), (5, 2), (3, 2**28)])
def test_matches_brute_force_across_multiple_blocks(spark, lists, largest):
    rng = random.Random(lists)
    vectors = [[rng.randint(-largest, largest) for _ in range(8)] for _ in range(150)]
    rows = list(enumerate([*vectors, *[vectors[0]] * 75, *[[0] * 8] * 5]))
    result_df = top_k(
        make_vectors(spark, rows[::3]),
        make_vectors(spark, rows),
        5,
        lists,
        block_rows=40,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(rows[::3], rows, 5)


def test_handles_query_with_all_negative_scores(spark):
    query_rows = [(0, [-1, -3, -2])]
    candidate_rows = [(i, [i % 7 + 1, i % 5, i % 3]) for i in range(60)]
    result_df = top_k(
        make_vectors(spark, query_rows),
        make_vectors(spark, candidate_rows),
        4,
        lists=3,
        block_rows=16,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        query_rows, candidate_rows, 4
    )


def test_finds_best_match_not_ranked_first_in_any_list(spark):
    unbalanced_rows = [(i, [9, -1] if i % 2 else [-1, 9]) for i in range(1, 200)]
    query_rows = [(0, [1, 1])]
    candidate_rows = [*unbalanced_rows, (200, [5, 5]), (-1, [4, 4])]
    result_df = top_k(
        make_vectors(spark, query_rows),
        make_vectors(spark, candidate_rows),
        2,
        block_rows=50,
    )
    assert collect_sorted_rows(result_df) == [(0, 1, 200, 10), (0, 2, -1, 8)]


def test_self_matches_do_not_displace_candidates(spark):
    query_rows = [(0, [9, 9])]
    candidate_rows = [*query_rows * 100, *[(i, [i, 1]) for i in range(1, 8)]]
    result_df = top_k(
        make_vectors(spark, query_rows),
        make_vectors(spark, candidate_rows),
        3,
        block_rows=50,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        query_rows, candidate_rows, 3
    )


def test_accepts_duplicate_and_ragged_vectors_and_skips_nulls(spark):
    valid_rows = [(1, [1, 2]), (1, [1, 2]), (2, [3]), (2, [0, 5, 7]), (3, [])]
    vectors_df = with_colliding_columns(
        make_vectors(spark, [*valid_rows, (None, [9]), (4, None), (5, [9, None])])
    )
    assert collect_sorted_rows(top_k(vectors_df, vectors_df, 5)) == brute_force_top_k(
        valid_rows, valid_rows, 5
    )


def test_empty_input_or_self_match_only_returns_no_rows(spark):
    empty_df = make_vectors(spark, [])
    single_df = make_vectors(spark, [(1, [1])])
    assert all(
        top_k(*inputs, 5).isEmpty()
        for inputs in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    )


def test_quantize_rounds_down_and_nulls_non_finite_values(spark):
    df = spark.createDataFrame(
        [([0.5, -0.001, math.nan, -math.inf, None],)], "x array<float>"
    )
    assert df.select(quantize(col("x"), 256)).first()[0] == [128, -1, None, None, None]


def test_sample_nearest_neighbours_match_reference_sql(spark, sample, corpus):
    query = queries.nearest_embeddings
    assert_matches_sql(query(spark, sample), query, corpus)
