"""Tokenize documents and split them into chunks that fit a training sequence."""

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from farehouse.llm.tasks import prepare_text_tasks, sanitized_text, iter_text_slices

_CHUNK_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)

# Limits for the per-word token ID cache, which uses about 70 MB when full.
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 16

_SLICE_BYTES = 2 * 2**20
_WORDS_PER_CALL = 256


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str | Path, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into chunks of up to ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``token_ids`` (little-endian uint32). Only a document's first chunk
    can be shorter than ``max_length``. ``tokenizer_file`` is a ``tokenizers`` JSON file that is
    read on the driver and broadcast. Its padding and truncation settings are ignored.

    Null or empty text yields only the end token. Duplicate rows are each chunked, and null IDs are
    preserved. Other columns are ignored. Empty input returns an empty DataFrame. Does not shuffle.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive.")
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    prepare_text_tasks(spark)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                token_ids, end_offsets = _get_encoder(tokenizer_broadcast.value).encode(
                    batch["text"][row_slice]
                )
                doc_lengths = np.diff(end_offsets, prepend=0) + 1
                ids_with_eos = np.insert(token_ids, end_offsets, end_id)
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice], ids_with_eos, doc_lengths, max_length
                )

    return docs.select(col("doc_id").cast("long"), sanitized_text()).mapInArrow(
        tokenize_batches, _CHUNK_SCHEMA
    )


class Encoder:
    """Tokenizer wrapper that returns identical IDs, several times faster for plain byte-level BPE.

    Such tokenizers never merge a space with a preceding visible character, so texts can be split
    into words at those spaces and only uncached words need encoding.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the end offset of each text."""
        if self._token_bytes is None:
            encoded = [np.array(self._ids(text), "<u4") for text in texts.to_pylist()]
            return np.concatenate(encoded), np.cumsum(
                [len(token_ids) for token_ids in encoded]
            )

        data, text_offsets = _to_bytes_and_offsets(texts)
        is_boundary = _word_start_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _array_from_offsets(data, word_offsets, pa.binary()).dictionary_encode()
        id_bytes, id_offsets = _to_bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        token_ids = id_bytes.view("<u4")
        return (
            token_ids,
            id_offsets[word_offsets.searchsorted(text_offsets[1:])]
            // token_ids.itemsize,
        )

    def _look_up(self, unique_words: pa.Array) -> pa.Array:
        """Return each word's token IDs as bytes, encoding any cache misses."""
        words = unique_words.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._known.get, words)), pa.binary())
        is_cache_miss = cached_ids.is_null()
        uncached_words = unique_words.filter(is_cache_miss)
        encoded = self._encode_words(uncached_words)
        if len(self._known) < _MAX_CACHED_WORDS:
            entries = zip(
                uncached_words.to_numpy(zero_copy_only=False),
                encoded.to_numpy(zero_copy_only=False),
            )
            self._known.update(
                entry for entry in entries if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
            )
        return pc.replace_with_mask(cached_ids, is_cache_miss, encoded)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, then split the IDs by word using each token's byte length."""
        data, word_offsets = _to_bytes_and_offsets(words)
        is_batch_boundary = ~_word_start_mask(data)[word_offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        batches = _array_from_offsets(
            data, word_offsets[is_batch_boundary], pa.string()
        ).to_pylist()
        token_ids = np.fromiter(chain.from_iterable(map(self._ids, batches)), "<u4")
        token_offsets = np.cumsum(self._token_bytes.take(token_ids)).searchsorted(
            word_offsets, "right"
        )
        return _array_from_offsets(
            token_ids, token_offsets * token_ids.itemsize, pa.binary()
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return byte lengths by token ID, or None if the tokenizer is not a plain byte-level BPE."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or not pre_tokenizer.get("use_regex", True)
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
        or any(model.get(option) for option in unsupported_options)
        or sum(len(token) == 1 for token in model["vocab"]) < 256
        or any(
            token["rstrip"] or token["single_word"] or " " in token["content"]
            for token in added_tokens
        )
    ):
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(np.int32)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that directly follow a visible character in UTF-8 bytes.

    The mask has one entry per byte, plus one for the end offset. Non-ASCII whitespace has one of a
    few values as its second-to-last byte, so all such characters are conservatively treated as
    whitespace. A missed word start only affects performance.
    """
    spaces = np.flatnonzero(data[2:] == ord(" "))
    last_byte = data[1:].take(spaces)
    second_last_byte = data.take(spaces)
    maybe_whitespace = (last_byte >= 0x80) & np.isin(
        second_last_byte, [0x80, 0x81, 0x9A, 0xA0, 0xC2], kind="sort"
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[2:][spaces] = (last_byte > ord(" ")) & ~maybe_whitespace
    return is_start


def _to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
    text_list = pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary()))
    return np.frombuffer(pc.binary_join(text_list, b"")[0].as_py(), np.uint8), offsets


def _array_from_offsets(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
    )
    chunk_ends = (doc_lengths - (chunk_counts - 1) * max_length)[
        doc_indices
    ] + chunk_indices * max_length
    chunk_lengths = np.minimum(chunk_ends, max_length)
    byte_offsets = np.concatenate([[0], np.cumsum(chunk_lengths)]) * token_ids.itemsize
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_ends - chunk_lengths,
            "length": chunk_lengths,
            "token_ids": _array_from_offsets(token_ids, byte_offsets, pa.binary()),
        }
    )
