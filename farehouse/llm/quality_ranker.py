"""A document quality classifier trained on pairwise preferences.

In the Bradley-Terry model each document has a *strength*, here a weighted sum of text features. The
probability that one document is preferred to another is the logistic function of their strength
difference. Strengths are only relative, so the filtering threshold is a quantile of the corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, struct, when

from farehouse.llm.arrays import (
    TextSegments,
    to_binary_array,
    splitmix64_hash,
    split_lines,
    split_words,
    from_binary_array,
    is_run_start,
)
from farehouse.llm.columns import with_struct_fields
from farehouse.llm.samples import bounded_sample, sample_labels, with_texts
from farehouse.llm.tasks import apply_text_kernel

# The fraction of a text's words that match each pattern is a feature.
_WORD_PATTERNS = {
    "shouted": r"^[^a-z]*[A-Z]{2}[^a-z]*$",
    "capitalised": r"^[A-Z]",
    "with a digit": r"[0-9]",
    "with a symbol": r"[#$%&*<=>@\[\\\]^_{|}~]",
    "only punctuation": r"^[[:punct:]]+$",
    "heaped punctuation": r"[[:punct:]]{2}",
    "ending a sentence": r"[.?…。]$",
    "short": r"^.{1,3}$",
    "overlong": r"^.{25}",
}
_NUM_FEATURES = 2 * (len(_WORD_PATTERNS) + 4) + 1

# Each ratio yields two features: raw, and clipped to the range where low quality becomes apparent.
_RATIO_THRESHOLDS = (0.05, 0.3)

# Added to the word count in ratio denominators, so that short texts don't get extreme values.
_SMOOTHING_WORDS = 8

# Strengths are clipped and quantized, which bounds the size of their exact histogram.
_MAX_STRENGTH = 64
_GRID = 1024

_MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Ranker:
    """Feature weights, and an offset that puts the winner/loser decision boundary at strength 0."""

    weights: tuple[float, ...]
    offset: float

    def strengths(self, texts: pa.Array) -> pa.Array:
        """Return the strength of each text. Texts without words get the minimum strength."""
        features = extract_text_features(texts)
        linear = (features * self.weights).sum(axis=1) + self.offset
        strength = np.where(features[:, -1], linear, -np.inf)
        return pa.array(
            np.round(strength.clip(-_MAX_STRENGTH, _MAX_STRENGTH) * _GRID) / _GRID
        )


def preferences_from_labels(
    labels: DataFrame, max_examples: int = 10_000, min_pairs_per_doc: int = 4
) -> DataFrame:
    """Build ``doc_id`` pairs of a ``winner`` with ``label`` 1 and a ``loser`` with label 0.

    Samples up to ``max_examples`` documents per label, each used in at least ``min_pairs_per_doc``
    pairs. Null and conflicting labels are ignored. Returns no pairs if only one class is present.
    """
    sample = sample_labels(labels, max_examples).toArrow().sort_by("doc_id")
    ids = sample["doc_id"].to_numpy()
    label = sample["label"].to_numpy()
    ids_by_class = {"winner": ids[label == 1], "loser": ids[label == 0]}
    sizes = [len(class_ids) for class_ids in ids_by_class.values()]
    n_pairs = min_pairs_per_doc * max(sizes) * all(sizes)
    rng = np.random.default_rng(0)
    pairs = {
        name: rng.permutation(np.resize(class_ids, n_pairs))
        for name, class_ids in ids_by_class.items()
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = 50_000, ridge: float = 1.0
) -> Ranker:
    """Fit a ranker on up to ``max_pairs`` distinct pairs of ``winner`` and ``loser`` ids.

    Features are computed on executors and collected only for the sampled pairs. Pairs with a null
    or unknown id are ignored. If there are no pairs, all texts with words get the same strength.
    """
    pairs = bounded_sample(
        preferences.select("winner", "loser").dropna(), max_pairs
    ).toArrow()
    ids = np.column_stack([column.to_numpy() for column in pairs.columns]).astype(
        np.int64
    )
    spark = docs.sparkSession
    feature_table = (
        with_texts(spark.createDataFrame(pa.table({"doc_id": np.unique(ids)})), docs)
        .select(
            "doc_id",
            apply_text_kernel(
                spark,
                lambda texts: to_binary_array(extract_text_features(texts)),
                "binary",
            ),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    known_ids = feature_table[0].to_numpy()
    features = from_binary_array(feature_table[1], "f8", _NUM_FEATURES)
    winners, losers = np.searchsorted(
        known_ids, ids[np.isin(ids, known_ids).all(axis=1)]
    ).T
    if not len(winners):
        return Ranker((0.0,) * _NUM_FEATURES, 0.0)

    scale = np.maximum(features.std(axis=0), 0.1)
    weights = (
        _fit_logistic_regression((features[winners] - features[losers]) / scale, ridge)
        / scale
    )
    strength = features @ weights
    midpoint = (strength[winners].mean() + strength[losers].mean()) / 2
    design_matrix = np.column_stack([strength - midpoint, np.ones(len(strength))])
    slope, intercept = _fit_logistic_regression(
        np.vstack([design_matrix[winners], -design_matrix[losers]]), ridge
    )
    shift = intercept / slope if slope > 0 else 0.0
    return Ranker(tuple(weights.tolist()), float(shift - midpoint))


def rank_quality(
    docs: DataFrame,
    ranker: Ranker,
    quantile: float | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Score each full text against a threshold set at a quantile of all documents' strengths.

    Adds ``strength``, ``score`` (the probability of being preferred to a document at the threshold)
    and ``kept`` (``score >= min_score``). ``quantile`` defaults to the fraction of documents that
    resemble the losers more than the winners, so nothing is rejected from a clean corpus. The
    quantile is exact and requires an extra scan, but no text is shuffled or persisted.

    A null or empty text scores 0. Tied strengths get the same result, and are kept if the quantile
    falls within the tie. Duplicate rows each count. Only ``text`` is read; other columns pass
    through unchanged unless an added column overwrites them. Empty input produces empty output.
    """
    if quantile is not None and not 0 <= quantile <= 1:
        raise ValueError("The quantile must lie between 0 and 1.")
    strength = apply_text_kernel(docs.sparkSession, ranker.strengths, "double")
    threshold = _compute_quantile_threshold(docs, strength, quantile)
    doc_strength = col("strength")
    score = when(
        doc_strength > -_MAX_STRENGTH, 1 / (1 + exp(threshold - doc_strength))
    ).otherwise(0.0)
    return with_struct_fields(docs, struct(strength.alias("strength"))).withColumns(
        {"score": score, "kept": score >= min_score}
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a row of lexicon-free features per text. The last indicates whether it has any words."""
    words = split_words(texts)
    lines = split_lines(texts)

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return np.bincount(words.rows[mask], minlength=len(texts)) / (
            words.counts + _SMOOTHING_WORDS
        )

    pattern_masks = [
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in _WORD_PATTERNS.values()
    ]
    ratios = np.column_stack(
        [
            *[
                word_ratio(mask.to_numpy(zero_copy_only=False).take(words.ids))
                for mask in pattern_masks
            ],
            word_ratio(~is_run_start(words.ids) & ~is_run_start(words.rows)),
            _repeated_ngram_ratio(words, 1),
            _repeated_ngram_ratio(words, 3),
            _repeated_ngram_ratio(lines, 1),
        ]
    )
    return np.column_stack([ratios, ratios.clip(*_RATIO_THRESHOLDS), words.counts > 0])


def _repeated_ngram_ratio(segments: TextSegments, width: int) -> np.ndarray:
    """Return each text's ratio of repeated n-grams of ``width`` segments to its segment count."""
    ids = segments.ids.astype(np.uint64)
    rows = segments.rows.astype(np.uint64)
    n_ngrams = max(len(ids) - width + 1, 0)
    hashes = np.ones(n_ngrams, np.uint64)
    for offset in range(width):
        hashes = splitmix64_hash(hashes + ids[offset : offset + n_ngrams])
    keys = np.sort(
        (rows[:n_ngrams] << 44 | hashes >> 20)[rows[:n_ngrams] == rows[width - 1 :]]
    )
    repeating_rows = (keys[~is_run_start(keys)] >> 44).astype(np.int64)
    return np.bincount(repeating_rows, minlength=len(segments.counts)) / np.maximum(
        segments.counts, 1
    )


def _fit_logistic_regression(margins: np.ndarray, ridge: float) -> np.ndarray:
    """Minimise ``sum(log(1 + exp(-margins @ w))) + ridge * |w|^2 / 2`` by Newton's method."""
    weights = np.zeros(margins.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, margins @ weights))
        hessian = (
            margins.T * (error_prob * (1 - error_prob))
        ) @ margins + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, margins.T @ error_prob - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _compute_quantile_threshold(
    docs: DataFrame, strength: Column, quantile: float | None
) -> float:
    """Return the midpoint between the highest strength below the quantile and the next strength."""
    histogram = (
        docs.select(strength.alias("strength")).groupBy("strength").count().toArrow()
    )
    values, counts = (
        column.to_numpy() for column in histogram.sort_by("strength").columns
    )
    n_rejected = (
        counts[values < 0].sum() if quantile is None else quantile * counts.sum()
    )
    cutoff_index = np.searchsorted(np.cumsum(counts), round(n_rejected), side="right")
    padded_values = np.concatenate([[-_MAX_STRENGTH], values, [2 * _MAX_STRENGTH]])
    return float(padded_values[cutoff_index : cutoff_index + 2].mean())
