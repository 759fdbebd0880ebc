"""Shared corpus fixtures for the document operator tests."""

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_colliding_columns


@pytest.fixture(scope="session")
def odd_docs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> DataFrame:
    """Return edge-case documents with extra columns whose names collide with operator columns."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_colliding_columns(make_documents(spark, EDGE_CASE_ROWS)).repartition(
        3
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def corpus(sample: str) -> duckdb.DuckDBPyConnection:
    """Load the sample documents, labels and embeddings into an in-process DuckDB database."""
    conn = duckdb.connect()
    for name in ("documents", "labels", "embeddings"):
        conn.read_parquet(f"{sample}/{name}.parquet").create(name)
    return conn
