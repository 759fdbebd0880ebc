"""Predefined queries that run each operator on a corpus folder with the production settings.

The folder contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding). Each query returns a
compact report with checksums instead of texts. Models are trained on a fixed split, and the reports
flag the remaining rows as ``held_out`` for evaluation.
"""

import os
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from farehouse.llm import language, mixing, quality_ranker
from farehouse.llm.lexicon_training import learn_lexicon
from farehouse.llm.line_rules import RULES, clean_lines
from farehouse.llm.near_duplicates import find_near_duplicates
from farehouse.llm.packing import pack_chunks
from farehouse.llm.secret_scan import PATTERNS, TAGGED, find_secrets
from farehouse.llm.secret_training import fit_tagger, build_weakly_labelled_examples
from farehouse.llm.sharding import assign_shards
from farehouse.llm.similarity import SimilarityConfig
from farehouse.llm.tables import read_table
from farehouse.llm.tokens import tokenize_and_chunk
from farehouse.llm.top_k import quantize, top_k
from farehouse.llm.toxicity import COMMON_INSULTS, Lexicon, score_toxicity

SEQUENCE_TOKENS = 1024


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to the production mix."""
    mix = build_production_mix(read_table(spark, folder, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality score and whether it passes the quality filter."""
    ranked = build_production_ranking(read_table(spark, folder, "documents"), folder)
    predicted = col("kept").cast("int").alias("predicted")
    return ranked.select("doc_id", _is_held_out(5, 0), "score", predicted, "strength")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate group at 85% similarity of five-word shingles."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(0.85)
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's position in 40 shards of equal row count, and its stored record size."""
    return assign_shards(read_table(spark, folder, "documents"), shards=40).select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("long") + 16).alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's predicted language."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_held_out(4, 2)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secret spans, with counts and checksums of the regex matches.

    ``base_sha256`` covers the full match spans, and ``value_sha256`` the spans without key names.
    """
    docs = read_table(spark, folder, "documents")
    scanned = find_secrets(docs, fit_tagger(build_weakly_labelled_examples(docs)))
    matches = F.filter("secrets", lambda span: span["kind"] != TAGGED)
    return scanned.select(
        "doc_id",
        *[_count_secrets_of_kind(kind).alias(f"n_{kind}") for kind in PATTERNS],
        sha2(_format_spans(matches, "start"), 256).alias("base_sha256"),
        _format_spans(col("secrets"), "start").alias("spans"),
        sha2(_format_spans(matches, "value_start"), 256).alias("value_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Report the five nearest neighbours of every fiftieth embedding, excluding itself."""
    vector = quantize(col("embedding"), 256).alias("vector")
    vectors = read_table(spark, folder, "embeddings").select("vec_id", vector)
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's toxicity score and whether it is classified as toxic."""
    docs = read_table(spark, folder, "documents")
    labels = _read_training_labels(spark, folder, "toxic")
    scored = score_toxicity(
        docs, learn_lexicon(docs, labels, known=Lexicon(COMMON_INSULTS))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out(5, 0), "score", predicted, "hits")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Report the training sequence and offset of each document chunk."""
    chunks = build_production_chunks(read_table(spark, folder, "documents"))
    with_checksums = chunks.withColumn("ids_crc32", crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_chunks(with_checksums, SEQUENCE_TOKENS)


def line_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's text statistics, removed line counts and whether it is kept."""
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    removal_cols = [*[f"n_{rule}_lines" for rule in RULES], "lost_share"]
    cleaned = clean_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", *stat_cols, "base_failed", "kept", *removal_cols)


def build_production_mix(docs: DataFrame) -> DataFrame:
    """Build a 1.5-epoch mix, cycling the weights 3, 1, 2 over the sorted sources."""
    weights = dict(zip(mixing.get_sorted_sources(docs), cycle([3, 1, 2])))
    return mixing.mix_sources(docs, weights, epochs=1.5, max_copies=2)


def build_production_ranking(docs: DataFrame, folder: str) -> DataFrame:
    """Score documents with a ranker trained on the folder's labels. Scores of 0.3 or more pass."""
    spark = docs.sparkSession
    preferences = quality_ranker.preferences_from_labels(
        _read_training_labels(spark, folder, "quality")
    )
    ranker = quality_ranker.fit_ranker(
        read_table(spark, folder, "documents"), preferences
    )
    return quality_ranker.rank_quality(docs, ranker, min_score=0.3)


def build_production_chunks(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize and chunk with the byte-level BPE in ``tokenizer_folder`` (default ``$TOKENIZER_DIR``)."""
    tokenizer_path = Path(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    return tokenize_and_chunk(
        docs, tokenizer_path, end_id=2, max_length=SEQUENCE_TOKENS
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold).alias("held_out")


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, folder, "labels").filter(~_is_held_out(5, 0))
    return labels.select("doc_id", col(label_col).alias("label"))


def _count_secrets_of_kind(kind: str) -> Column:
    return size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long")


def _format_spans(spans: Column, start_field: str) -> Column:
    """Format spans as comma-separated ``kind:start:end``, sorted by start and then pattern order."""

    def to_sortable_entry(span: Column) -> Column:
        rank = array_position(lit([*PATTERNS, TAGGED]), span["kind"])
        text = concat_ws(":", span["kind"], span[start_field], span["end"])
        return struct(
            span[start_field].alias("start"), rank.alias("rank"), text.alias("text")
        )

    return array_join(sort_array(transform(spans, to_sortable_entry))["text"], ",")
