"""Helpers for representing batches of texts as flat NumPy arrays of words or characters."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class TextSegments:
    """Dictionary-encoded non-empty words or lines from a batch of texts, in their original order.

    Segment ``i`` is ``vocabulary[ids[i]]`` and belongs to text ``rows[i]``. Text ``r`` has
    ``counts[r]`` segments.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TextSegments:
    """Split texts on ASCII whitespace."""
    return _encode_segments(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> TextSegments:
    """Split texts on line feeds."""
    return _encode_segments(pc.split_pattern(texts, "\n"))


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def map_characters(codes: np.ndarray, map_fn: Callable[[str], int]) -> np.ndarray:
    """Map each character to an integer, calling ``map_fn`` once per distinct character."""
    lookup_table = np.bincount(codes).astype("<u4")
    distinct_codes = np.flatnonzero(lookup_table)
    lookup_table[distinct_codes] = [map_fn(chr(code)) for code in distinct_codes]
    return lookup_table.take(codes)


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_binary_array(arrays: Sequence[np.ndarray] | np.ndarray) -> pa.Array:
    """Serialize each array, or each row of a matrix, to one binary value."""
    return pa.array([array.tobytes() for array in arrays], pa.binary())


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: str, *shape: int
) -> np.ndarray:
    """Deserialize binary values into a single array whose entries have the given shape."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, *shape)


def _encode_segments(segment_lists: pa.Array) -> TextSegments:
    encoded = segment_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    non_empty = ids != pc.index(encoded.dictionary, "").as_py()
    row_indices = pc.list_parent_indices(segment_lists).to_numpy()[non_empty]
    return TextSegments(
        encoded.dictionary,
        ids[non_empty],
        row_indices,
        np.bincount(row_indices, minlength=len(segment_lists)),
    )
