"""HyperMinHash sketches (Yu and Weber, 2020) over word shingles.

Each shingle is hashed into one of 256 buckets. A bucket stores only its minimum hash, compressed to
a 16-bit *register*: five bits for the leading-zero count and ten for the bits after the leading 1.
The top bit flags an empty bucket that was filled from another bucket's register. This densification
(Shrivastava, 2017) lets LSH banding work on short texts as well as long ones.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from farehouse.llm.arrays import splitmix64_hash, split_words, is_run_start

NUM_BUCKETS = 256
REGISTER_BYTES = 2

_BUCKET_BITS = 8
_MAX_ZEROS = 31
_MANTISSAS = 2**10
_DENSIFIED_FLAG = 2**15

# Column b is the probe sequence used to fill bucket b when it is empty. All texts share it.
_DENSIFICATION_ORDER = (
    splitmix64_hash(np.arange(1, NUM_BUCKETS**2 + 1, dtype=np.uint64))
    .reshape(NUM_BUCKETS, -1)
    .argsort(0)
)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's word shingles, ignoring ASCII case.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    With 64-bit hashes, two sets of a million shingles have a collision probability of about 1e-7.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )

    padding = shingle_size - 1
    num_positions = len(words.ids) + padding * len(texts)
    padded_hashes = np.zeros(num_positions + padding, np.uint64)
    padded_hashes[np.arange(len(words.ids)) + padding * words.rows] = word_hashes.take(
        words.ids
    )
    hashes = np.zeros(num_positions, np.uint64)
    for offset in range(shingle_size):
        hashes = splitmix64_hash(
            hashes + padded_hashes[offset : offset + num_positions]
        )

    starts = np.cumsum(words.counts + padding) - words.counts - padding
    stops = starts + np.maximum(words.counts - padding, words.counts > 0)
    sorted_hashes = (np.sort(hashes[start:stop]) for start, stop in zip(starts, stops))
    return [shingles[is_run_start(shingles)] for shingles in sorted_hashes]


def compute_sketches(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of registers for each sorted set of shingle hashes."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    hashes = np.concatenate(shingle_sets)
    buckets = (hashes >> (64 - _BUCKET_BITS)).astype(np.int64)
    flat_idx = np.repeat(np.arange(len(shingle_sets)) * NUM_BUCKETS, sizes) + buckets
    is_min = is_run_start(flat_idx)
    fraction, exponent = np.frexp((hashes[is_min] << _BUCKET_BITS >> 22 | 1) / 2.0**42)
    raw_registers = np.full((len(shingle_sets), NUM_BUCKETS), _DENSIFIED_FLAG, "<u2")
    raw_registers.flat[flat_idx[is_min]] = (
        np.minimum(-exponent, _MAX_ZEROS) + 2 * fraction - 1
    ) * _MANTISSAS

    registers = raw_registers.copy()
    rows, empty_buckets = np.nonzero(
        (raw_registers == _DENSIFIED_FLAG) & (sizes > 0)[:, None]
    )
    for probe_buckets in _DENSIFICATION_ORDER:
        probed = raw_registers[rows, probe_buckets[empty_buckets]]
        registers[rows, empty_buckets] = probed | _DENSIFIED_FLAG
        rows = rows[probed == _DENSIFIED_FLAG]
        empty_buckets = empty_buckets[probed == _DENSIFIED_FLAG]
    return registers


def leading_zero_probabilities(set_sizes: np.ndarray) -> np.ndarray:
    """Return, for each set size, the probability of each leading-zero count in a bucket."""
    bounds = 0.5 ** np.arange(_MAX_ZEROS + 2)
    return np.diff(np.exp(np.outer(set_sizes, np.log1p(-bounds / NUM_BUCKETS))))


def estimate_similarity(
    registers: np.ndarray,
    zero_probs: np.ndarray,
    query_idx: int,
    candidate_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity and non-empty bucket count per query-candidate pair.

    Compressed registers can collide by chance. The estimate subtracts the collisions expected for
    unrelated sets of the same sizes, using ``zero_probs`` from ``leading_zero_probabilities``.
    """
    query = registers[query_idx]
    candidates = registers[candidate_idx]
    matches = ((query == candidates) & (query < _DENSIFIED_FLAG)).sum(axis=1)
    num_non_empty = (np.minimum(query, candidates) < _DENSIFIED_FLAG).sum(axis=1)
    expected_collisions = (
        NUM_BUCKETS * (zero_probs[candidate_idx] @ zero_probs[query_idx]) / _MANTISSAS
    )
    return (matches - expected_collisions) / (
        num_non_empty - expected_collisions
    ), num_non_empty


def band_width(threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band width that meets ``miss_rate`` for pairs at ``threshold``."""
    widths = range(1, NUM_BUCKETS + 1)
    valid_widths = [
        width
        for width in widths
        if (1 - threshold**width) ** (NUM_BUCKETS // width) <= miss_rate
    ]
    if not valid_widths:
        raise ValueError(
            f"{NUM_BUCKETS} registers are too few for a threshold of {threshold}."
        )
    return max(valid_widths)
