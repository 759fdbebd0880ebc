"""Tests for document tokenization, chunking and sequence packing."""

import os
import random
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farehouse.llm import packing, queries
from farehouse.llm.genetic import UNASSIGNED, Island
from farehouse.llm.packing import EvolutionConfig, assemble_sequences, pack_chunks
from farehouse.llm.tokens import Encoder
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    get_overwritten_columns,
    with_colliding_columns,
)

FRAGMENTS = [*"  \n\t\x1c\x85\xa0 　'é…🚕1.", "'s", "the", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
    "".join
)


def tokenizer_file(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name)


def get_sequence_lengths(packed_df):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    return list(map(sum, sequences.values()))


def make_lengths_df(spark, lengths):
    return spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = tokenizer_file(request.param).read_text("utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=200)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, end_offsets = encoder.encode(pa.array(["sliced off", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, end_offsets[:-1])
    ] == expected


@settings(deadline=None)
@given(st.lists(st.integers(1, 21), min_size=1, max_size=40), st.sampled_from([21, 22]))
def test_evolution_preserves_items_and_is_no_worse_than_best_fit(lengths, capacity):
    island = Island(np.array(lengths), capacity, np.random.default_rng(0))
    initial_population = [island.founder(noise) for noise in (0, 0.5)]
    child = island.best_fit(island.mutate(island.inject(*initial_population)), 0)
    survivors = island.evolve(initial_population, size=3, children=10)
    for solution in (child, *survivors):
        bin_loads = island.fills(solution)
        assert (
            bin_loads.sum() == sum(lengths)
            and 0 < bin_loads.min() <= bin_loads.max() <= capacity
        )
        assert len(bin_loads) >= island.fewest_bins() >= sum(lengths) / capacity
    assert island.cost(survivors[0]) <= island.cost(initial_population[0])


def test_crossover_injects_full_bin_and_unassigns_displaced_items():
    island = Island(np.array([6, 4, 3, 5, 2]), 10, np.random.default_rng(0))
    child = island.inject(
        host=np.array([0, 1, 0, 1, 2]), donor=np.array([0, 0, 1, 2, 3])
    )
    assert (
        child[0] == child[1] != UNASSIGNED and child[2] == UNASSIGNED and child[4] == 2
    )


def test_best_solution_migrates_to_next_island():
    initial_state = {
        "pool": [0],
        "island": [2],
        "length": [[6, 4, 3]],
        "bin": [[0, 1, 2]],
    }
    *survivors, migrant = packing._make_epoch_kernel(10, EvolutionConfig(islands=3), 0)(
        pa.table(initial_state)
    ).to_pylist()
    assert (migrant["island"], migrant["bin"]) == (0, survivors[0]["bin"])


def test_evolution_outperforms_best_fit_decreasing_on_hard_instance(spark):
    rng = random.Random(5)
    lengths = [rng.randint(20, 50) for _ in range(150)]
    island = Island(np.array(lengths), 100, np.random.default_rng(0))
    packed_df = pack_chunks(
        make_lengths_df(spark, lengths), 100, EvolutionConfig(children=200)
    )
    seq_lengths = get_sequence_lengths(packed_df)
    assert sum(seq_lengths) == sum(lengths) and max(seq_lengths) <= 100
    assert (
        len(seq_lengths) <= island.fewest_bins() + 1 < island.cost(island.founder(0))[0]
    )


def test_packs_all_chunks_across_pools_with_skewed_lengths(spark):
    lengths = [3] * 400 + [7] * 400 + [10] * 50
    seq_lengths = get_sequence_lengths(
        pack_chunks(make_lengths_df(spark, lengths), 10, EvolutionConfig(pool_size=40))
    )
    assert (
        sum(seq_lengths) == sum(lengths)
        and max(seq_lengths) == 10
        and len(seq_lengths) <= 1.05 * 450
    )


def test_invalid_lengths_get_null_offsets(spark):
    packed_df = pack_chunks(
        with_colliding_columns(make_lengths_df(spark, [4, 10, None, 0, -1, 11])), 10
    )
    assert collect_sorted_rows(packed_df, "doc_id", "offset") == list(
        enumerate([0, 0, None, None, None, None])
    )
    assert not get_overwritten_columns(packed_df)


def test_edge_case_rows_round_trip_through_packing(odd_docs):
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    expected = []
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        chunks = np.split(
            token_ids, range((len(token_ids) - 1) % 1024 + 1, len(token_ids), 1024)
        )
        starts = accumulate(map(len, chunks), initial=0)
        for chunk_index, (chunk, start) in enumerate(zip(chunks, starts)):
            expected.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))

    packed_df = pack_chunks(queries.build_production_chunks(odd_docs), 1024)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    unpacked = [
        chunk.tobytes()
        for row in assemble_sequences(packed_df).collect()
        for chunk in np.split(np.frombuffer(row.token_ids, "<u4"), row.offsets[1:])
    ]
    assert sorted(unpacked) == sorted(chunk[-1] for chunk in expected)


def test_empty_input_produces_no_sequences(no_docs):
    assert pack_chunks(queries.build_production_chunks(no_docs), 1024).isEmpty()


def test_sample_packs_with_high_utilization(spark, sample):
    seq_lengths = get_sequence_lengths(queries.packed_sequences(spark, sample))
    assert max(seq_lengths) == 1024 and sum(seq_lengths) >= 0.995 * 1024 * len(
        seq_lengths
    )
