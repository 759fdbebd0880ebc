"""Tests for mixing sources according to target weights."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from farehouse.llm import mixing, queries
from tests.comparing import physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    get_overwritten_columns,
    split_words,
)


def group_by_source(mix_df):
    groups = defaultdict(list)
    for row in mix_df.drop("text").collect():
        groups[row.source].append(row)
    return groups


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 40, "c": 100, "d": 100, "unweighted": 50}
    weights = {"a": 3, "b": 3, "c": 1, "d": 3, "absent": 9}
    targets = mixing.allocate_source_targets(sizes, weights, total=260, max_copies=2)
    assert targets == {"a": 20, "b": 80, "c": 40, "d": 120, "unweighted": 0}


def test_rates_are_exponentially_tilted_and_copies_meet_targets(spark):
    rng = random.Random(1)
    sources = ["hot"] * 10 + [
        "raised",
        "capped",
        "lowered",
        "lowered",
        "unweighted",
        None,
    ]
    rows = [
        (doc_id, None, None, rng.choice(sources), int(rng.lognormvariate(5, 1.3)) + 1)
        for doc_id in range(3000)
    ]
    weights = {"hot": 8, "raised": 1.6, "capped": 9, "lowered": 0.1, None: 1}

    def build_mix(docs):
        return mixing.mix_sources(docs, weights, epochs=0.8, size=col("n_chars"))

    mix_df = build_mix(make_documents(spark, rows))
    groups = group_by_source(mix_df)
    assert sum(group[0].target for group in groups.values()) == pytest.approx(
        0.8 * sum(row[4] for row in rows)
    )
    assert {row.copies for row in groups["capped"]} == {2}
    assert {row.copies for row in groups["unweighted"]} == {0}
    for group in groups.values():
        target = group[0].target
        max_size = max(row.size for row in group)
        assert sum(row.rate * row.size for row in group) == pytest.approx(
            target, rel=1e-4
        )
        assert (
            abs(sum(row.copies * row.size for row in group) - target)
            <= max_size / 2 + 1
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) for row in group
        )
        tilts = [
            math.log(row.rate) / row.size for row in group if 1e-300 < row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))

    reordered_df = build_mix(make_documents(spark, rows[::-1]).repartition(5))
    assert collect_sorted_rows(reordered_df, "doc_id", "copies") == collect_sorted_rows(
        mix_df, "doc_id", "copies"
    )


def test_mix_includes_all_edge_case_rows(odd_docs):
    assert mixing.get_sorted_sources(odd_docs) == ["", "a", "b", "empty", None]
    mix_df = queries.build_production_mix(odd_docs)
    groups = group_by_source(mix_df)
    for source, group in groups.items():
        sizes = sorted(
            len(split_words(row[1])) for row in EDGE_CASE_ROWS if row[3] == source
        )
        assert sorted(row.size for row in group) == sizes
        assert all(
            row.source_size == sum(sizes) and (row.size or not row.copies)
            for row in group
        )
    assert len({row.copies for row in groups["a"] if row.doc_id == 1}) == 1
    exploded_df = mixing.explode_copies(mix_df)
    assert exploded_df.count() == sum(
        row.copies for group in groups.values() for row in group
    )
    assert get_overwritten_columns(exploded_df) == {"size", "target", "rate", "copies"}
    assert "hashpartitioning" not in physical_plan(exploded_df)


def test_empty_input_returns_empty_mix(no_docs):
    assert queries.build_production_mix(no_docs).isEmpty()


def test_rejects_too_many_sources(odd_docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="sources at most"):
        mixing.get_sorted_sources(odd_docs)


def test_sample_mix_totals_one_and_a_half_epochs(spark, sample, corpus):
    corpus.register("mix", queries.source_mix(spark, sample).toArrow())
    totals = corpus.sql("""SELECT sum(size), max(target), sum(taken), max(taken / size)
        FROM mix JOIN documents USING (doc_id) GROUP BY source""").fetchall()
    sizes, targets, sampled_sizes, max_copies = zip(*totals)
    assert sum(targets) == pytest.approx(1.5 * sum(sizes))
    assert sampled_sizes == pytest.approx(targets, rel=0.05)
    assert max(max_copies) == 2
