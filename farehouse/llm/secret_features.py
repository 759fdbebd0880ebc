"""Alphanumeric tokenization and feature extraction for the secret tagger."""

from dataclasses import dataclass

import numpy as np

from farehouse.llm.arrays import code_points, map_characters, is_run_start

ACTIVE_FEATURES = 13

_HASH_BITS = 13
FEATURE_COUNT = ACTIVE_FEATURES << _HASH_BITS

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PADDING = "\n" * 4
_LENGTH_BUCKETS = np.digitize(
    np.arange(65), [2, 3, 4, 5, 8, 12, 16, 20, 28, 40, 64]
).astype("u4")

# One bit flag per character class. A token's classes are the bitwise OR of its characters' flags.
DIGIT, _HEX_LOWER, _LOWER, _UPPER, _OTHER_LETTER = (2**bit for bit in range(5))


@dataclass(frozen=True)
class Tokens:
    """Tokens of a batch of texts: row indices, code point ranges, character classes and features."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    classes: np.ndarray
    features: np.ndarray


def tokenize(texts: list[str]) -> Tokens:
    """Tokenize texts and compute hashed shape, context and document features for each token."""
    codes = code_points(_PADDING.join(["", *texts, ""]))
    text_offsets = np.cumsum(
        [len(_PADDING), *[len(text) + len(_PADDING) for text in texts]]
    )
    char_classes = map_characters(codes, _character_class).astype(np.uint8)
    starts, ends = (
        (np.flatnonzero(np.diff(char_classes > 0)) + 1).reshape(-1, 2).T.copy()
    )
    counts = np.diff(np.searchsorted(starts, text_offsets))
    rows = np.repeat(np.arange(len(texts)), counts)
    is_first = is_run_start(rows)

    def lag(values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1) * ~is_first

    def lead(values: np.ndarray) -> np.ndarray:
        return np.roll(values * ~is_first, -1)

    def bucketize_doc_ratio(mask: np.ndarray) -> np.ndarray:
        ratio = np.bincount(rows[mask], minlength=len(texts)) / np.maximum(counts, 1)
        return np.repeat(np.digitize(ratio, [0.02, 0.1, 0.3]).astype(np.uint32), counts)

    lengths = ends - starts
    classes = np.bitwise_or.reduceat(char_classes, starts).astype(np.uint32)
    shape = classes << 4 | _LENGTH_BUCKETS.take(lengths, mode="clip")
    # Random strings often transition to digits or uppercase letters; words do so at most once.
    digit_or_upper = char_classes & (DIGIT | _UPPER)
    transition_tokens = (
        starts.searchsorted(
            np.flatnonzero(is_run_start(digit_or_upper) & (digit_or_upper > 0)), "right"
        )
        - 1
    )
    n_transitions = (
        np.bincount(transition_tokens, minlength=len(starts))
        .clip(max=8)
        .astype(np.uint32)
    )
    # A config key's suffix indicates what it holds, e.g. "db_password" or "authToken".
    suffix = np.zeros(len(starts), np.uint32)
    for offset in range(1, 5):
        suffix = suffix * _HASH_MULTIPLIER + (codes.take(ends - offset) | 0x20) * (
            lengths >= offset
        )
    separators = codes * (char_classes == 0)
    sep_before = separators.take(starts - 2) << 16 ^ separators.take(starts - 1)
    sep_after = separators.take(ends) << 16 ^ separators.take(ends + 1)
    is_assignment = (sep_after >> 16 == ord("=")) | (sep_after >> 16 == ord(":"))

    token_features = [
        classes,
        shape,
        n_transitions,
        sep_before,
        sep_after,
        sep_before * _HASH_MULTIPLIER + classes,
    ]
    prev_suffix = lag(suffix)
    context_features = [
        prev_suffix,
        lag(prev_suffix),
        lead(suffix),
        lag(shape),
        lead(shape),
    ]
    doc_features = [
        bucketize_doc_ratio(classes & DIGIT > 0),
        bucketize_doc_ratio(is_assignment),
    ]
    features = np.stack([*token_features, *context_features, *doc_features])
    features *= _HASH_MULTIPLIER
    features >>= 32 - _HASH_BITS
    features |= np.arange(ACTIVE_FEATURES, dtype=np.uint32)[:, None] << _HASH_BITS
    base_offsets = text_offsets.take(rows)
    return Tokens(rows, starts - base_offsets, ends - base_offsets, classes, features)


def _character_class(character: str) -> int:
    if not character.isalnum():
        return 0
    if not character.isascii():
        return _OTHER_LETTER
    if character.islower():
        return _HEX_LOWER if character <= "f" else _LOWER
    return DIGIT if character.isdigit() else _UPPER
