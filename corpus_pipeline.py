"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory.
All stages except the last return the ``documents`` schema. Run as a script to write the sequences:

    python corpus_pipeline.py CORPUS OUTPUT
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from farehouse.llm import queries
from farehouse.llm.mixing import explode_copies
from farehouse.llm.near_duplicates import drop_near_duplicates
from farehouse.llm.packing import assemble_sequences, pack_chunks
from farehouse.llm.secret_scan import redact_secrets
from farehouse.llm.secret_training import fit_tagger, build_weakly_labelled_examples
from farehouse.llm.similarity import SimilarityConfig
from farehouse.llm.tables import read_table, materialize
from farehouse.session import build_session

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by a quality ranker trained on the corpus labels.

    Null and empty texts are dropped, and long texts are scored without truncation. Nulls in other
    columns have no effect, and identical texts get the same result. Extra columns are dropped.
    Empty input returns an empty DataFrame.
    """
    return (
        queries.build_production_ranking(docs.select(*COLUMNS), sf_dir)
        .filter("kept")
        .select(*COLUMNS)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping each group's lowest id.

    Null and empty texts are kept and never grouped, and long texts are compared without truncation.
    Null ids sort last, and duplicate rows are reduced to one. Extra columns are dropped. Empty
    input returns an empty DataFrame.
    """
    return drop_near_duplicates(
        docs.select(*COLUMNS), SimilarityConfig(threshold=0.8, width=5)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials anywhere in each text and recompute ``n_chars``.

    All rows are kept, including duplicates, and nulls are preserved. Extra columns are dropped.
    Empty input returns an empty DataFrame.
    """
    redacted = redact_secrets(
        docs.select(*COLUMNS), fit_tagger(build_weakly_labelled_examples(docs))
    )
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document zero, one or two times so that each source meets its target word count.

    A null source is treated as a separate source, and texts without words are dropped. Long texts
    are counted in full, and duplicate rows are sampled identically. Extra columns are dropped.
    Empty input returns an empty DataFrame.
    """
    return explode_copies(queries.build_production_mix(docs.select(*COLUMNS))).select(
        *COLUMNS
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its ``token_ids``, ``sequence_id`` and ``offset``.

    A null or empty text becomes a single end token, and long texts are split into chunks. Every
    copy of a duplicate row is packed, and null ids are preserved. Extra columns are dropped. Empty
    input returns an empty DataFrame.
    """
    chunks = queries.build_production_chunks(docs).withColumn(
        "ids_crc32", crc32("token_ids")
    )
    return pack_chunks(chunks, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the cluster's shared directory, so that losing
    an executor never forces an earlier stage to be recomputed.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, and write one row per training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    assemble_sequences(run(spark, args.corpus)).write.parquet(
        args.output, compression="zstd"
    )


if __name__ == "__main__":
    main()
