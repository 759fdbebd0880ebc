"""Tests for document shuffling and sharding."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import create_map

from farehouse.llm import queries, sharding
from farehouse.llm.sharding import Permutation, assign_shards, write_shards
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, get_overwritten_columns


def positions(sharded_df, num_shards):
    return sorted(
        slot * num_shards + shard
        for shard, slot in collect_sorted_rows(sharded_df, "shard", "slot")
    )


@settings(deadline=None)
@given(st.integers(0, 3000), st.integers(-(2**63), 2**63))
def test_permutation_is_bijective_and_invertible(size, seed):
    permutation = Permutation(size, seed)
    indices = np.arange(size)
    assert np.array_equal(np.sort(permutation.positions(indices)), indices)
    assert np.array_equal(permutation.numbers(permutation.positions(indices)), indices)


def test_consecutive_indices_spread_uniformly_over_large_range():
    size = 3 * 10**12
    permuted = Permutation(size).positions(np.arange(10_000))
    assert np.bincount(permuted * 10 // size) == pytest.approx([1000] * 10, rel=0.15)
    with pytest.raises(ValueError):
        Permutation(size).positions(np.array([size]))


def test_shuffle_depends_on_seed_not_partitioning(spark):
    rows = [(doc_id, f"text {doc_id % 7}") for doc_id in range(200)]
    baseline_rows = collect_sorted_rows(assign_shards(make_documents(spark, rows), 7))
    assert (
        collect_sorted_rows(
            assign_shards(make_documents(spark, rows[::-1]).repartition(5), 7)
        )
        == baseline_rows
    )
    assert (
        collect_sorted_rows(assign_shards(make_documents(spark, rows), 7, seed=1))
        != baseline_rows
    )


def test_skew_handling_does_not_change_shard_assignment(spark, monkeypatch):
    docs_df = make_documents(
        spark, [(None, "hot")] * 2500 + [(doc_id, "cold") for doc_id in range(500)]
    )
    docs_df = docs_df.withColumn("tags", create_map("text", "doc_id"))
    sharded_df = assign_shards(docs_df, 7)
    assert positions(sharded_df, 7) == list(range(3000))
    monkeypatch.setattr(sharding, "_CROWD", 10**6)
    assert collect_sorted_rows(
        assign_shards(docs_df, 7).drop("tags")
    ) == collect_sorted_rows(sharded_df.drop("tags"))


def test_edge_case_rows_round_trip_through_shard_files(spark, odd_docs, tmp_path):
    sharded_df = assign_shards(odd_docs, 2)
    assert get_overwritten_columns(sharded_df) == {"shard"}
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=4)
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert positions(stored_df, 2) == list(range(len(EDGE_CASE_ROWS)))
    assert collect_sorted_rows(stored_df, "doc_id", "text") == collect_sorted_rows(
        odd_docs, "doc_id", "text"
    )
    files = sorted(tmp_path.glob("shards/shard=1/*/*.parquet"))
    slots = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
    assert slots == [[0, 1, 2, 3], [4, 5]]


def test_empty_input_produces_no_shard_assignments(no_docs):
    assert assign_shards(no_docs, 3).isEmpty()


def test_sample_is_sharded_evenly_with_correct_checksums(spark, sample, corpus):
    sharded_df = queries.shuffled_shards(spark, sample)
    texts = corpus.sql(
        "SELECT doc_id, encode(text) FROM documents ORDER BY doc_id"
    ).fetchall()
    assert positions(sharded_df, 40) == list(range(len(texts)))
    expected = [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts]
    assert collect_sorted_rows(sharded_df, "doc_id", "size", "text_crc32") == expected
