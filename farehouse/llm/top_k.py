"""Exact inner-product search by the three-phase uniform threshold method (Cao and Wang, 2004).

Vectors are split into a few subvectors. Each gives every query a *list* of partial scores, and a
candidate's score is the sum over those lists. Candidates are partitioned into bounded *blocks* and
queries into bounded batches (the ``turn`` column), so neither side is ever collected in full.

1. Each block returns the best candidates from the heads of its lists, plus an upper bound
   (``ceiling``) on the scores of its other candidates. The k-th best score across all blocks is a
   lower bound (``cutoff``) on the query's true k-th score.
2. The cutoffs are broadcast, or shuffle-joined if too large. A block whose ceiling is below the
   cutoff needs no further search, which is more likely for larger tables. In the other blocks, the
   partial scores above a uniform threshold give an upper bound on each candidate's score.
3. The few candidates whose bound reaches the cutoff are scored exactly, and the best are merged.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from farehouse.llm.tables import materialize
from farehouse.llm.tasks import ship_package
from farehouse.operators.frames import broadcast_if_small
from farehouse.session import checkpoint_dataframe

# Takes partial scores of shape (queries, lists, candidates) and each query's cutoff. Returns a mask
# of the candidates to score exactly and a per-query upper bound on the scores of the rest.
CandidateSelector = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_NO_CUTOFF = -(2**62)
_MAX_SCORES_PER_BATCH = 2**20

# List head depth as a fraction of the block size. Deeper heads cost more but give tighter bounds.
_HEAD_FRACTION = 1 / 128

_HITS_TYPE = pa.list_(pa.struct({"vec_id": pa.int64(), "score": pa.int64()}))
_BLOCK_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["query", "query_id", "block", "ceiling"], pa.int64())
    | {"hits": _HITS_TYPE}
)


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``, or null if null or non-finite."""
    return transform(
        vector.cast("array<double>"),
        lambda x: when(F.abs(x) < float("inf"), floor(scale * x)),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    lists: int = 2,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Ties go to the smaller ID, and
    candidates with the query's own ID are excluded. ``lists`` and ``block_rows`` only affect
    performance. Raises an error if scores could overflow 62 bits.

    Rows with a null ID, vector or component are dropped. Shorter vectors are zero-padded. Queries
    are deduplicated, while duplicate candidates are ranked separately. Other columns are ignored.
    If either input is empty, the result is empty.
    """
    if min(k, lists, block_rows) < 1:
        raise ValueError("k, lists and block_rows must be positive.")
    queries, num_batches = _materialize_with_row_ids(
        _filter_valid_vectors(queries).distinct(), "query", block_rows
    )
    candidates, num_blocks = _materialize_with_row_ids(
        _filter_valid_vectors(candidates), "candidate", block_rows
    )
    candidates = candidates.withColumn("block", _hash_bucket(num_blocks, "candidate"))
    no_cutoff = lit(_NO_CUTOFF)

    replicated_queries = queries.withColumn(
        "block", _explode_buckets(num_blocks)
    ).withColumn("cutoff", no_cutoff)
    inputs = (
        df.withColumn("turns", num_batches) for df in (replicated_queries, candidates)
    )
    select_heads = partial(_select_list_heads, max(k, int(block_rows * _HEAD_FRACTION)))
    block_results = materialize(_search_blocks(*inputs, k, lists, select_heads))

    cutoffs = (
        _merge_top_k(block_results, k)
        .where(col("rank") == k)
        .selectExpr("query", "score AS cutoff")
    )
    block_results = block_results.join(broadcast_if_small(cutoffs), "query", "left")
    block_results = block_results.withColumn("cutoff", coalesce("cutoff", no_cutoff))
    complete_results = block_results.where("ceiling < cutoff").drop("cutoff")
    pending_searches = checkpoint_dataframe(
        block_results.where("ceiling >= cutoff").select("query", "block", "cutoff")
    )

    batch_counts = pending_searches.groupBy("block").agg(
        ceil(count("*") / block_rows).alias("turns")
    )
    batch_counts = broadcast_if_small(batch_counts)
    inputs = (
        df.join(batch_counts, "block")
        for df in (pending_searches.join(queries, "query"), candidates)
    )
    refined_results = _search_blocks(*inputs, k, lists, _select_above_threshold)
    return _merge_top_k(complete_results.unionByName(refined_results), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _search_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    lists: int,
    selector: CandidateSelector,
) -> DataFrame:
    """Return one result per query and ``block``, replicating each block for every query batch."""
    ship_package(queries.sparkSession)

    def search_cogroup(left: pa.Table, right: pa.Table) -> pa.Table:
        result_batches = (
            _search_block(left, right, k, lists, selector)
            if len(left) and len(right)
            else []
        )
        return pa.Table.from_batches(result_batches, _BLOCK_RESULT_SCHEMA)

    num_batches = col("turns")
    query_groups, candidate_groups = (
        df.withColumn("turn", batch_id).drop("turns").groupBy("block", "turn")
        for df, batch_id in [
            (queries, _hash_bucket(num_batches, "query")),
            (candidates, _explode_buckets(num_batches)),
        ]
    )
    return query_groups.cogroup(candidate_groups).applyInArrow(
        search_cogroup, from_arrow_schema(_BLOCK_RESULT_SCHEMA)
    )


def _merge_top_k(block_results: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` hits across blocks. Spark applies the limit per task first."""
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    hits = block_results.select("query", "query_id", inline("hits"))
    return hits.withColumn("rank", rank).where(col("rank") <= k)


def _select_list_heads(
    depth: int, partial_scores: np.ndarray, _cutoffs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select the candidates in the top ``depth`` of any list (phase one)."""
    num_queries, _, num_candidates = partial_scores.shape
    depth = min(depth, num_candidates)
    top_indices = np.argpartition(partial_scores, -depth)[..., -depth:]
    is_selected = np.zeros((num_queries, num_candidates), bool)
    np.put_along_axis(is_selected, top_indices.reshape(num_queries, -1), True, axis=1)
    return is_selected, np.take_along_axis(partial_scores, top_indices, axis=2).min(
        axis=2
    ).sum(axis=1)


def _select_above_threshold(
    partial_scores: np.ndarray, cutoffs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select the candidates whose score upper bound reaches the cutoff (phase two).

    Partial scores below the threshold are replaced by their maximum possible value. The threshold
    is half of ``cutoff / lists``, as the paper recommends, which gives much tighter bounds.
    """
    per_list_cutoffs = cutoffs // partial_scores.shape[1]
    thresholds = np.minimum(per_list_cutoffs, per_list_cutoffs // 2)
    upper_bounds = np.maximum(partial_scores, thresholds[:, None, None] - 1).sum(axis=1)
    return upper_bounds >= cutoffs[:, None], cutoffs - 1


def _search_block(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    lists: int,
    selector: CandidateSelector,
) -> Iterator[pa.RecordBatch]:
    """Score selected candidates exactly and yield each query's top hits at or above its cutoff."""
    candidate_ids = candidates["vec_id"].to_numpy()
    columns = [
        queries[name].to_numpy() for name in ("query", "vec_id", "block", "cutoff")
    ]
    for query_slice, partial_scores in _iter_partial_scores(
        _to_matrix(queries["vector"]), _to_matrix(candidates["vector"]), lists
    ):
        query_keys, query_ids, block_ids, cutoffs = (
            column[query_slice] for column in columns
        )
        is_selected, upper_bounds = selector(partial_scores, cutoffs)
        query_idx, candidate_idx = np.nonzero(
            is_selected & (candidate_ids != query_ids[:, None])
        )
        scores = partial_scores[query_idx, :, candidate_idx].sum(axis=1)
        is_hit = scores >= cutoffs[query_idx]
        hits = _build_hit_lists(
            query_idx[is_hit],
            candidate_ids[candidate_idx[is_hit]],
            scores[is_hit],
            len(query_keys),
            k,
        )
        yield pa.record_batch(
            [query_keys, query_ids, block_ids, upper_bounds, hits], _BLOCK_RESULT_SCHEMA
        )


def _build_hit_lists(
    query_idx: np.ndarray,
    candidate_ids: np.ndarray,
    scores: np.ndarray,
    num_queries: int,
    k: int,
) -> pa.Array:
    """Return each query's top ``k`` hits. ``query_idx`` maps hits to queries and must be sorted."""
    in_top_k = np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) < k
    top_indices = np.lexsort((candidate_ids, -scores, query_idx))[in_top_k]
    hits = pa.StructArray.from_arrays(
        [candidate_ids[top_indices], scores[top_indices]], ["vec_id", "score"]
    )
    return pa.ListArray.from_arrays(
        query_idx[in_top_k].searchsorted(np.arange(num_queries + 1)), hits
    )


def _iter_partial_scores(
    query_matrix: np.ndarray, candidate_matrix: np.ndarray, lists: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each query slice with its partial scores, of shape (queries, lists, candidates)."""
    num_dims = min(query_matrix.shape[1], candidate_matrix.shape[1])
    matrices = query_matrix[:, :num_dims], candidate_matrix[:, :num_dims]
    max_abs = [np.abs(matrix.astype(np.float64)).max(initial=0) for matrix in matrices]
    score_bound = max_abs[0] * max_abs[1] * num_dims
    if score_bound >= -_NO_CUTOFF:
        raise OverflowError(
            "The vectors are too large for exact scores. Use a smaller scale."
        )
    # Matrix multiplication is much faster in float64 than in int64, and is exact below 2**53.
    dtype = np.float64 if score_bound < 2**53 else np.int64
    subvectors = [
        np.array_split(matrix.astype(dtype), lists, axis=1) for matrix in matrices
    ]
    batch_size = max(_MAX_SCORES_PER_BATCH // (lists * len(candidate_matrix)), 1)
    for start in range(0, len(query_matrix), batch_size):
        query_slice = slice(start, start + batch_size)
        products = [left[query_slice] @ right.T for left, right in zip(*subvectors)]
        yield query_slice, np.stack(products, axis=1, dtype=np.int64, casting="unsafe")


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    combined = vectors.combine_chunks()
    lengths = combined.value_lengths().to_numpy()
    matrix = np.zeros((len(combined), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        combined.flatten().to_numpy()
    )
    return matrix


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return typed_df.where(col("vec_id").isNotNull() & forall("vector", isnotnull))


def _materialize_with_row_ids(
    df: DataFrame, id_col: str, block_rows: int
) -> tuple[DataFrame, Column]:
    """Checkpoint the DataFrame with unique row IDs, and return it with its block or batch count."""
    checkpointed_df = checkpoint_dataframe(
        df.withColumn(id_col, monotonically_increasing_id())
    )
    return checkpointed_df, lit(max(-(-checkpointed_df.count() // block_rows), 1)).cast(
        "long"
    )


def _hash_bucket(num_buckets: Column, key: str) -> Column:
    return pmod(xxhash64(key), num_buckets)


def _explode_buckets(num_buckets: Column) -> Column:
    return explode(sequence(lit(0), num_buckets - 1))
