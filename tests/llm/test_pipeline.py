"""Per-stage and end-to-end tests for the corpus pipeline. The injected credential is fake."""

import os
import subprocess
import sys
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from farehouse.llm import queries
from farehouse.llm.tables import read_table, materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents

SECRET = "0123456789abcdef0123"


def test_pipeline_applies_each_stage_end_to_end(spark, sample, corpus):
    ((original_id, text),) = corpus.sql(
        """SELECT doc_id, text FROM documents JOIN labels USING (doc_id)
        WHERE quality = 1 AND n_chars > 5000 ORDER BY doc_id LIMIT 1"""
    ).fetchall()
    spam_id, dup_id, near_dup_id, secret_id = range(10**6, 10**6 + 4)
    injected_rows = [
        (spam_id, "BUY!! NOW!! " * 80, "en", "src0"),
        (dup_id, text, "en", "src1"),
        (near_dup_id, f"{text} One more sentence.", "en", "src2"),
        (secret_id, f"{' '.join(text.split()[::-1])} password={SECRET}", "en", "src0"),
    ]
    stage_dfs = [
        read_table(spark, sample, "documents").union(
            make_documents(spark, injected_rows)
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample)))
    *text_dfs, packed_df = stage_dfs
    assert all(df.dtypes == stage_dfs[0].dtypes for df in text_dfs)

    _, filtered, deduplicated, redacted, mixed = (
        collect_sorted_rows(df, "doc_id", "text") for df in text_dfs
    )
    assert {original_id, spam_id, dup_id, near_dup_id, secret_id} - dict(
        filtered
    ).keys() == {spam_id}
    assert {original_id, dup_id, near_dup_id, secret_id} - dict(
        deduplicated
    ).keys() == {dup_id, near_dup_id}
    assert dict(redacted).keys() == dict(deduplicated).keys()
    assert dict(redacted)[secret_id].endswith("password=[REDACTED]")
    assert text_dfs[-1].filter("n_chars != length(text)").isEmpty()
    assert set(mixed) < set(redacted) and set(Counter(mixed).values()) == {1, 2}
    assert collect_sorted_rows(packed_df.filter("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id, _ in mixed
    ]


@pytest.mark.parametrize(
    ("stage", "rows_without_words"),
    [
        (stage, row_count)
        for (_, stage), row_count in zip(corpus_pipeline.STAGES, [0, 3, 3, 0, 3])
    ],
)
def test_each_stage_handles_edge_case_rows(
    spark, sample, odd_docs, stage, rows_without_words
):
    result_df = materialize(stage(spark, odd_docs, sample))
    assert result_df.filter("doc_id IN (5, 6, 7)").count() == rows_without_words
    if stage is not corpus_pipeline.pack_into_sequences:
        assert tuple(result_df.columns) == corpus_pipeline.COLUMNS
        assert set(collect_sorted_rows(result_df.drop("n_chars"))) <= set(
            EDGE_CASE_ROWS
        )


def test_pipeline_handles_empty_corpus(spark, sample, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(Path(sample, name)).empty_table(), tmp_path / name
        )
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "sequences.parquet")])
    assert read_table(spark, str(tmp_path), "sequences").isEmpty()


@pytest.mark.parametrize(
    ("query", "table", "column", "folds", "fold"),
    [
        (queries.quality_scores, "labels", "quality", 5, 0),
        (queries.toxicity_scores, "labels", "toxic", 5, 0),
        (queries.document_languages, "documents", "lang", 4, 2),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, sample, tmp_path, query, table, column, folds, fold
):
    for name in ("documents", "labels"):
        source_table = pq.read_table(f"{sample}/{name}.parquet")
        rows = source_table.to_pylist()[::-1]
        for row in rows:
            if (
                name == table
                and zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
            ):
                row[column] = "xx" if column == "lang" else 1 - row[column]
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            tmp_path / f"{name}.parquet",
        )
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        query(spark, sample)
    )


def test_runs_without_package_installed_on_executors(tmp_path):
    script = f"""if True:
        import sys
        sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
        from farehouse.llm.sharding import assign_shards
        from farehouse.session import local_session
        assert len(assign_shards(local_session(1).range(3), 2).collect()) == 3
    """
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, check=True)
