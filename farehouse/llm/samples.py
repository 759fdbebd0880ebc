"""Reproducible training samples of a bounded size."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, posexplode, when

from farehouse.llm import hyperminhash
from farehouse.llm.columns import deterministic_uniform
from farehouse.llm.tasks import apply_text_kernel
from farehouse.session import checkpoint_dataframe

_SHINGLE_WORDS = 5
_BANDS = 16


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows deterministically, using a hash of their values.

    Rows are prefiltered to about twice the limit to bound the shuffle size.
    """
    sample_key = deterministic_uniform(*df.columns)
    fraction = 2 * limit / max(df.count(), 1)
    return df.filter(sample_key < fraction).distinct().orderBy(sample_key).limit(limit)


def sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows of ``doc_id`` and ``label`` for each of the labels 0 and 1.

    Null ids, null labels and documents with conflicting labels are excluded.
    """
    doc_labels = checkpoint_dataframe(
        labels.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(
            when(F.min("label") == F.max("label"), F.min("label").cast("int")).alias(
                "label"
            )
        )
    )
    negatives, positives = (
        bounded_sample(doc_labels.filter(col("label") == label), limit)
        for label in (0, 1)
    )
    return negatives.unionByName(positives)


def with_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``text`` to a bounded sample with distinct ids, broadcasting the sample for the join.

    Ids without a matching document are dropped. If an id has several texts, the minimum is used.
    """
    matched = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return matched.groupBy(*sample.columns).agg(F.min("text").alias("text"))


def drop_sample_near_duplicates(sample: DataFrame) -> DataFrame:
    """Approximately deduplicate a bounded sample within each ``label``.

    A text is dropped if a band of four sketch registers matches that of a text with a smaller id,
    leaving one or a few per group. Matches aren't verified, because dropping an occasional example
    doesn't hurt the model.
    """

    def compute_bands(texts: pa.Array) -> pa.Array:
        registers = hyperminhash.compute_sketches(
            hyperminhash.compute_shingle_sets(texts, _SHINGLE_WORDS)
        )
        return pa.array(list(registers.view("<i8")[:, :_BANDS]))

    checkpointed = checkpoint_dataframe(sample)
    bands = posexplode(
        apply_text_kernel(sample.sparkSession, compute_bands, "array<bigint>")
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("label", "pos", "col"))
    duplicates = checkpointed.select("doc_id", "label", bands).withColumn(
        "first", min_doc_id
    )
    duplicates = duplicates.filter("doc_id > first").select("doc_id").distinct()
    return checkpointed.join(broadcast(duplicates), "doc_id", "anti")
