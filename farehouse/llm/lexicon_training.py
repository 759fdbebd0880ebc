"""Language-agnostic training of a toxicity lexicon from labelled documents."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    concat,
    explode,
    greatest,
    left,
    lit,
    log,
    size,
    when,
)

from farehouse.llm.folding import normalise_texts
from farehouse.llm.samples import sample_labels, with_texts, drop_sample_near_duplicates
from farehouse.llm.tasks import apply_text_kernel
from farehouse.llm.toxicity import Lexicon
from farehouse.session import checkpoint_dataframe

_STEM_LENGTHS = range(4, 11)

# Prior: about one term in a thousand is toxic.
_PRIOR_LOG_ODDS = -7.0
# Log-odds penalty for each clean document that contains the term.
_CLEAN_LOG_ODDS = -4.0
# Cost of flagging a clean text, relative to missing one match in a toxic text.
_FALSE_POSITIVE_COST = 4
# Multiplier applied to a document's evidence each time a selected term covers it.
_COVERAGE_DISCOUNT = 0.7
_MIN_WEIGHT = 0.2


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_candidates: int = 2_000,
    known: Lexicon = Lexicon({}),
) -> Lexicon:
    """Learn the words and stems that distinguish toxic (``label`` 1) from clean (0) documents.

    Samples up to ``max_examples`` documents per label and drops near-duplicates. All words and
    stems are counted in Spark; only the ``max_candidates`` most discriminative are collected to
    the driver, along with the examples they occur in. A term's weight is the probability that it
    is toxic, discounted for its occurrences in clean documents.

    ``known`` is a seed lexicon that covers what a small labelled set would miss. Its exceptions are
    preserved and its terms need no evidence, but clean occurrences lower their weights too.

    Null and conflicting labels are ignored. Returns ``known`` unchanged if either class is missing.
    """
    examples_df = checkpoint_dataframe(_sample_examples(docs, labels, max_examples))
    num_words = size("words")
    label_stats = (
        examples_df.groupBy("label")
        .agg(F.sum(num_words), avg(num_words))
        .orderBy("label")
        .collect()
    )
    if len(label_stats) < 2 or not all(
        total_words for _, total_words, _ in label_stats
    ):
        return known
    (_, num_clean_words, _), (_, num_toxic_words, avg_toxic_words) = label_stats
    surprisal = math.log(1 + num_clean_words / num_toxic_words)
    known_weights = {
        _normalise_term(term): weight for term, weight in known.weights.items()
    }
    is_known = col("term").isin(list(known_weights))
    candidates_df = checkpoint_dataframe(
        _select_candidate_terms(
            examples_df, is_known, surprisal, max_candidates + len(known_weights)
        )
    )
    for term, toxic_count, clean_count in candidates_df.filter(is_known).collect():
        known_weights[term] *= _weighted_precision(1 + toxic_count, clean_count)

    # An occurrence in a short toxic text is stronger evidence than one in a long text.
    evidence = greatest(
        surprisal - log(num_words / avg_toxic_words) / 2, lit(surprisal / 4)
    )
    occurrences_df = (
        examples_df.filter("label = 1")
        .select("doc_id", evidence.alias("evidence"), explode("words").alias("word"))
        .withColumn("term", _explode_terms(col("word")))
        .join(broadcast(candidates_df.filter(_is_discriminative())), "term")
        .groupBy("term", "doc_id", "clean", "evidence")
        .count()
    )
    learned_weights = _choose_terms(occurrences_df.toArrow())
    updated_weights = {
        term: max(weight, known_weights.get(term, 0))
        for term, weight in learned_weights.items()
    }
    return replace(known, weights=known_weights | updated_weights)


def _normalise_term(term: str) -> str:
    return normalise_texts([term])[0].strip() + "*" * term.endswith("*")


def _weighted_precision(
    toxic_count: float | np.ndarray, clean_count: float | np.ndarray
) -> float | np.ndarray:
    return toxic_count / (toxic_count + _FALSE_POSITIVE_COST * clean_count)


def _is_discriminative() -> Column:
    return col("toxic") > 1 + _FALSE_POSITIVE_COST * col("clean")


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample documents and return their ``doc_id``, ``label`` and distinct normalised ``words``."""

    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        word_sets = [
            set(normalised.split()) for normalised in normalise_texts(texts.to_pylist())
        ]
        return pa.array(word_sets, pa.list_(pa.string()))

    words = apply_text_kernel(
        docs.sparkSession, extract_distinct_words, "array<string>"
    )
    sample_df = drop_sample_near_duplicates(
        with_texts(sample_labels(labels, limit), docs)
    )
    return sample_df.select("doc_id", "label", words.alias("words"))


def _explode_terms(word: Column) -> Column:
    """Explode a word into one row for the word itself and one for each of its stems."""
    stems = [
        when(F.length(word) >= length, concat(left(word, lit(length)), lit("*")))
        for length in _STEM_LENGTHS
    ]
    return explode(array(word, *stems))


def _select_candidate_terms(
    examples_df: DataFrame, is_known: Column, surprisal: float, limit: int
) -> DataFrame:
    """Return ``toxic`` and ``clean`` counts for known terms, then the top others by log odds."""
    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    log_odds = col("toxic") * surprisal + col("clean") * _CLEAN_LOG_ODDS
    return (
        examples_df.selectExpr(
            "label AS toxic", "1 - label AS clean", "explode(words) AS word"
        )
        .groupBy("word")
        .agg(*sum_exprs)
        .withColumn("term", _explode_terms(col("word")))
        .filter(col("term").isNotNull())
        .groupBy("term")
        .agg(*sum_exprs)
        .filter(is_known | _is_discriminative())
        .orderBy(is_known.desc(), log_odds.desc(), "term")
        .limit(limit)
    )


def _choose_terms(occurrences: pa.Table) -> dict[str, float]:
    """Greedily select terms by log odds, discounting the documents each selected term covers.

    The discount excludes harmless words that only co-occur with a toxic term.
    Ties prefer whole words to stems, and longer stems to shorter ones.
    """
    occurrences = occurrences.sort_by("doc_id")
    terms = occurrences["term"].unique().to_pylist()
    terms.sort(key=lambda term: (term.endswith("*"), -len(term), term))
    term_ids = pc.index_in(occurrences["term"], pa.array(terms, pa.string())).to_numpy()
    doc_ids = occurrences["doc_id"].to_numpy()
    evidence = occurrences["evidence"].to_numpy() * occurrences["count"].to_numpy()
    toxic_counts = np.bincount(term_ids, occurrences["count"].to_numpy())
    clean_counts = np.zeros(len(terms))
    clean_counts[term_ids] = occurrences["clean"].to_numpy()
    precision = _weighted_precision(toxic_counts, clean_counts)
    prior = _PRIOR_LOG_ODDS + clean_counts * _CLEAN_LOG_ODDS
    prefixes = [term[:-1] if term.endswith("*") else f"{term} " for term in terms]

    weights = {}
    for _ in terms:
        log_odds = prior + np.bincount(term_ids, evidence)
        best_id = log_odds.argmax()
        weight = float(
            precision[best_id] * np.exp(-np.logaddexp(0, -log_odds[best_id]))
        )
        if weight < _MIN_WEIGHT:
            break
        weights[terms[best_id]], best_prefix = weight, prefixes[best_id]
        evidence[np.isin(doc_ids, doc_ids[term_ids == best_id])] *= _COVERAGE_DISCOUNT
        prior[
            [
                best_prefix.startswith(prefix) or prefix.startswith(best_prefix)
                for prefix in prefixes
            ]
        ] = -np.inf
    return weights
