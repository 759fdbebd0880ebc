"""Tests for the size of Arrow text batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql.functions import lit, repeat

from farehouse.llm.tasks import BATCH_BYTES, BATCH_BYTES_CONFIG_KEY, prepare_text_tasks


def test_limits_batch_size_without_truncating_texts(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [sum(map(len, batch["text"].to_pylist()))]})

    session, text_length = spark.newSession(), 100_000
    prepare_text_tasks(session)
    texts_df = session.range(100, numPartitions=1).select(
        repeat(lit("a"), text_length).alias("text")
    )
    batch_sizes = [
        size
        for (size,) in texts_df.mapInArrow(measure_batch_sizes, "bytes long").collect()
    ]
    assert (
        sum(batch_sizes) == 100 * text_length
        and max(batch_sizes) <= BATCH_BYTES + text_length
    )


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "32m")
    prepare_text_tasks(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "32m"
