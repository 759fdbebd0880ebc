"""Near-duplicate criteria and pairwise document comparison within a single task."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from farehouse.llm import hyperminhash
from farehouse.llm.arrays import from_binary_array

# Skip the exact comparison if a pair's estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 5.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for detecting near duplicates by the overlap of their ``width``-word shingle sets.

    ``threshold`` is the minimum Jaccard similarity. ``miss_rate`` is the allowed probability that a
    pair exactly at the threshold shares no LSH band; more similar pairs are missed far less often.
    """

    threshold: float = 0.8
    width: int = 5
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and the width be positive."
            )

    @cached_property
    def band_width(self) -> int:
        """The number of registers per LSH band."""
        return hyperminhash.band_width(self.threshold, self.miss_rate)

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        return hyperminhash.NUM_BUCKETS // self.band_width

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def reached(
        self, overlap: np.ndarray | Column, total: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return whether ``overlap / total`` is at least the threshold, using exact arithmetic."""
        return overlap * self._ratio.denominator >= total * self._ratio.numerator

    def merged_labels(self, tile: pa.Table) -> np.ndarray:
        """Return each row's ``label``, merged across connected components of near duplicates.

        Pairs are filtered by set size, shared LSH bands, similarity estimated from ``registers``
        and exact Jaccard similarity of ``shingles``, in that order. Pairs that already share a
        label are skipped. The first row keeps its label.
        """
        labels = tile["label"].to_numpy().copy()
        shingle_sets = tile["shingles"].combine_chunks()
        sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
        probabilities = hyperminhash.leading_zero_probabilities(sizes)
        registers = from_binary_array(
            tile["registers"], "<u2", hyperminhash.NUM_BUCKETS
        )
        bands = registers[:, : self.bands * self.band_width].reshape(
            len(tile), self.bands, -1
        )
        bands = bands.transpose(0, 2, 1).copy()
        error_margin = _STANDARD_ERRORS * np.sqrt(self.threshold * (1 - self.threshold))

        encoded = shingle_sets.flatten().dictionary_encode()
        shingle_ids = np.split(encoded.indices.to_numpy(), np.cumsum(sizes[:-1]))
        last_row_by_shingle = np.full(len(encoded.dictionary), -1, np.int32)
        for row in range(len(tile) - 1):
            size_mask = self.reached(
                np.minimum(sizes, sizes[row]), np.maximum(sizes, sizes[row])
            )
            candidates = row + np.flatnonzero(
                (size_mask & (labels != labels[row]))[row:]
            )
            candidates = candidates[
                (bands[candidates] == bands[row]).all(axis=1).any(axis=1)
            ]
            estimate, filled_buckets = hyperminhash.estimate_similarity(
                registers, probabilities, row, candidates
            )
            candidates = candidates[
                estimate + error_margin / np.sqrt(filled_buckets) >= self.threshold
            ]
            if len(candidates):
                last_row_by_shingle[shingle_ids[row]] = row
                is_shared = (
                    last_row_by_shingle.take(
                        np.concatenate([shingle_ids[other] for other in candidates])
                    )
                    == row
                )
                overlap = np.add.reduceat(
                    is_shared,
                    np.cumsum(sizes[candidates]) - sizes[candidates],
                    dtype=int,
                )
                matches = candidates[
                    self.reached(overlap, sizes[row] + sizes[candidates] - overlap)
                ]
                in_component = np.isin(labels, labels[[row, *matches]])
                labels[in_component] = labels[in_component.argmax()]
        return labels
