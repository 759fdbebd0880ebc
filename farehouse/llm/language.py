"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from farehouse.llm.arrays import code_points, map_characters, is_run_start
from farehouse.llm.columns import with_struct_fields
from farehouse.llm.tasks import (
    apply_text_kernel,
    prepare_text_tasks,
    sanitized_text,
    iter_text_slices,
)

UNDETERMINED = "und"

# The model is collected to the driver and broadcast, so cap languages * buckets (64 MB).
MAX_MODEL_CELLS = 2**24

_SLICE_BYTES = 2**17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: a log prior and n-gram bucket log probabilities per language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int
    bucket_bits: int

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its posterior probability."""
        rows, buckets, counts = _sparse_ngram_counts(
            texts, self.max_order, self.bucket_bits
        )
        log_joint = np.empty((len(self.languages), len(texts)))
        for lang_id, (log_prior, log_probs) in enumerate(
            zip(self.log_priors, self.log_probabilities)
        ):
            log_joint[lang_id] = log_prior + np.bincount(
                rows, counts * log_probs.take(buckets), len(texts)
            )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        has_letter = _has_letter(texts)
        predictions = pa.array(self.languages).take(log_joint.argmax(axis=0))
        fields = {
            "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
            "score": pc.if_else(has_letter, posterior, 0.0),
        }
        return pa.record_batch(fields).to_struct_array()


def fit_language_model(
    docs: DataFrame, max_order: int = 3, bucket_bits: int = 16, smoothing: float = 0.01
) -> LanguageModel:
    """Fit a model from the counts of 1- to ``max_order``-character n-grams in ``text`` by ``lang``.

    Rows with a null language or no letters are skipped; duplicate rows are counted. Only partial
    aggregates are shuffled. A ``smoothing`` fraction of each language's probability mass is spread
    uniformly over the buckets, so an unseen n-gram penalises rare and common languages equally.
    """
    num_buckets = 2**bucket_bits
    labelled_df = docs.filter(col("lang").isNotNull())
    max_languages = MAX_MODEL_CELLS // num_buckets
    languages = (
        labelled_df.select("lang")
        .distinct()
        .orderBy("lang")
        .limit(max_languages + 1)
        .toArrow()["lang"]
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"{bucket_bits} bucket bits leave room for {max_languages} languages only."
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang_ids = pc.index_in(batch["lang"], languages)
            for lang_id in lang_ids.unique().to_pylist():
                sums = _count_texts_and_ngrams(
                    batch["text"].filter(pc.equal(lang_ids, lang_id)),
                    max_order,
                    bucket_bits,
                )
                nonzero_idx = np.flatnonzero(sums)
                yield pa.record_batch(
                    {"cell": lang_id * len(sums) + nonzero_idx, "n": sums[nonzero_idx]}
                )

    prepare_text_tasks(docs.sparkSession)
    partial_df = labelled_df.select("lang", sanitized_text()).mapInArrow(
        count_ngrams, "cell long, n long"
    )
    flat_idx, totals = partial_df.groupBy("cell").sum("n").toArrow().columns
    count_matrix = np.zeros((len(languages), 1 + num_buckets), np.float32)
    count_matrix.flat[flat_idx.to_numpy()] = totals.to_numpy()
    has_docs = count_matrix[:, 0] > 0
    doc_counts = count_matrix[has_docs, 0]
    ngram_counts = count_matrix[has_docs, 1:]
    return LanguageModel(
        tuple(compress(languages.to_pylist(), has_docs)),
        np.log(doc_counts / doc_counts.sum()),
        np.log(
            (1 - smoothing) * ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
            + smoothing / num_buckets
        ),
        max_order,
        bucket_bits,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each document's predicted language (``lang_pred``) and its probability (``score``).

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties are broken by code point order of the language. Only ``text`` is read, so
    duplicate rows get the same result. Other columns, including nulls, are preserved unless an
    output column overwrites them. Empty input returns an empty DataFrame. Does not shuffle.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    spark = docs.sparkSession
    schema = "struct<lang_pred: string, score: double>"
    broadcast_model = spark.sparkContext.broadcast(model)
    prediction = apply_text_kernel(
        spark, lambda texts: broadcast_model.value.predict(texts), schema, _SLICE_BYTES
    )
    return with_struct_fields(docs, prediction)


def _count_texts_and_ngrams(
    texts: pa.Array, max_order: int, bucket_bits: int
) -> np.ndarray:
    """Return the number of texts containing a letter, followed by their n-gram count per bucket."""
    counts = np.zeros(1 + 2**bucket_bits, np.int64)
    for text_slice in iter_text_slices(texts, _SLICE_BYTES):
        valid_texts = texts[text_slice].filter(_has_letter(texts[text_slice]))
        counts[0] += len(valid_texts)
        for _, buckets in _iter_hashed_ngrams(valid_texts, max_order, bucket_bits):
            counts[1:] += np.bincount(buckets, minlength=2**bucket_bits)
    return counts


def _has_letter(texts: pa.Array) -> pa.Array:
    return pa.array(
        [any(map(str.isalpha, text)) for text in texts.to_pylist()], pa.bool_()
    )


def _sparse_ngram_counts(
    texts: pa.Array, max_order: int, bucket_bits: int
) -> tuple[np.ndarray, ...]:
    """Return the text-by-bucket count matrix in sparse COO form: rows, buckets and counts."""
    flat_idx = [
        rows << bucket_bits | buckets
        for rows, buckets in _iter_hashed_ngrams(texts, max_order, bucket_bits)
    ]
    flat_idx = np.sort(np.concatenate(flat_idx))
    run_starts = np.flatnonzero(is_run_start(flat_idx))
    unique_idx = flat_idx[run_starts].astype(np.int64)
    return (
        unique_idx >> bucket_bits,
        unique_idx & 2**bucket_bits - 1,
        np.diff(run_starts, append=len(flat_idx)),
    )


def _iter_hashed_ngrams(
    texts: pa.Array, max_order: int, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hash buckets of all n-grams, one n-gram order at a time."""
    padded = [f" {text} " for text in texts.to_pylist()]
    codes = map_characters(code_points("".join(padded)), _letter_or_space)
    text_ids = np.arange(
        len(texts), dtype=np.min_scalar_type(len(texts) << bucket_bits)
    )
    rows = np.repeat(text_ids, [len(text) for text in padded])
    hashes = np.zeros(len(codes), np.uint32)
    for offset in range(min(max_order, len(codes))):
        hashes = hashes[: len(codes) - offset]
        hashes = (hashes ^ hashes >> 15 ^ codes[offset:]) * _HASH_MULTIPLIER
        in_same_text = rows[: len(hashes)] == rows[offset:]
        yield rows[offset:][in_same_text], hashes[in_same_text] >> (32 - bucket_bits)


def _letter_or_space(character: str) -> int:
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )
