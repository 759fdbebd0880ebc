"""Score toxicity by matching a weighted lexicon against normalised text with Aho-Corasick."""

import math
from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farehouse.llm.columns import with_struct_fields
from farehouse.llm.folding import normalise_texts
from farehouse.llm.tasks import apply_text_kernel

# Common English insults. Terms that also have a benign meaning get lower weights.
COMMON_INSULTS = {
    "asshole*": 1.0,
    "bastard": 0.7,
    "bitch*": 1.0,
    "clown": 0.4,
    "cretin*": 1.0,
    "dickhead*": 1.0,
    "dimwit*": 1.0,
    "dumb": 0.5,
    "dumbass*": 1.0,
    "fuck*": 1.0,
    "garbage": 0.4,
    "idiot*": 1.0,
    "imbecile*": 1.0,
    "jackass*": 1.0,
    "jerk": 0.7,
    "loser": 0.7,
    "moron*": 1.0,
    "pathetic": 0.7,
    "scum": 1.0,
    "scumbag*": 1.0,
    "stupid": 0.7,
    "trash": 0.4,
    "worthless": 0.7,
}

# Allowlist of benign phrases that contain an otherwise insulting term.
COMMON_EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "dumb waiter",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)

# Added to every word count so that very short texts don't get extreme scores.
_SMOOTHING_WORDS = 100

_SLICE_BYTES = 2**18


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus exception phrases that suppress any matches inside them.

    Terms and phrases match whole words after normalisation. A trailing ``*`` matches any suffix.
    A weight of 1 marks a term as unambiguously offensive.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = COMMON_EXCEPTIONS


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, words_per_hit: int = 300
) -> DataFrame:
    """Add each text's number of ``hits`` and a ``score`` between 0 and 1, without a shuffle.

    Hit weights are summed and divided by the square root of the text length, so longer texts need
    more hits but don't dilute them entirely. One hit of weight 1 in ``words_per_hit`` words scores
    0.5. If several terms start at the same word, only the highest weight counts.

    The score is 0 if the text is null or empty, or the lexicon is empty. Only ``text`` is read, so
    duplicate rows get the same score. Other columns, including nulls, are preserved unless an added
    column overwrites them. Empty input returns an empty DataFrame.
    """
    if min(lexicon.weights.values(), default=1) <= 0:
        raise ValueError("Weights must be positive.")
    spark = docs.sparkSession
    entries = [
        *lexicon.weights.items(),
        *[(phrase, None) for phrase in lexicon.exceptions],
    ]
    automaton_broadcast = spark.sparkContext.broadcast(_build_automaton(entries))

    def score_texts(texts: pa.Array) -> pa.Array:
        normalised_texts = normalise_texts(texts.to_pylist())
        hit_weights = [
            _find_hit_weights(automaton_broadcast.value, text)
            for text in normalised_texts
        ]
        word_counts = np.array([text.count(" ") - 1 for text in normalised_texts])
        length_norm = np.sqrt(
            (word_counts + _SMOOTHING_WORDS) / (words_per_hit + _SMOOTHING_WORDS)
        )
        total_weight = np.array([sum(weights) for weights in hit_weights], np.float64)
        fields = {
            "hits": pa.array(map(len, hit_weights), pa.int64()),
            "score": total_weight / (total_weight + length_norm),
        }
        return pa.record_batch(fields).to_struct_array()

    return with_struct_fields(
        docs,
        apply_text_kernel(
            spark, score_texts, "hits bigint, score double", _SLICE_BYTES
        ),
    )


def _build_automaton(
    entries: Iterable[tuple[str, float | None]],
) -> ahocorasick.Automaton | None:
    """Map each normalised entry to ``(length, weight)``, with a weight of None for exceptions."""
    automaton = ahocorasick.Automaton()
    for entry, weight in sorted(entries, key=lambda pair: pair[1] or math.inf):
        (key,) = normalise_texts([entry])
        if key.strip():
            key = key.rstrip() if entry.endswith("*") else key
            automaton.add_word(key, (len(key), weight))
    automaton.make_automaton()
    return automaton if len(automaton) else None


def _find_hit_weights(
    automaton: ahocorasick.Automaton | None, normalised_text: str
) -> list[float]:
    """Return the highest hit weight per start offset, ignoring hits inside exception phrases."""
    hits, exception_spans = [], [(-1, -1)]
    for last_index, (length, weight) in (
        automaton.iter(normalised_text) if automaton else ()
    ):
        start = last_index + 1 - length
        end = normalised_text.index(" ", last_index)
        if weight is None:
            exception_spans.append((start, end))
        else:
            hits.append((start, end, weight))
    exception_starts, exception_ends = zip(*sorted(exception_spans))
    running_max_ends = list(accumulate(exception_ends, max))
    max_weight_by_start: dict[int, float] = {}
    for start, end, weight in hits:
        if end > running_max_ends[bisect_right(exception_starts, start) - 1]:
            max_weight_by_start[start] = max(weight, max_weight_by_start.get(start, 0))
    return list(max_weight_by_start.values())
