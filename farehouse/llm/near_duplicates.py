"""Near-duplicate detection using HyperMinHash LSH, with verification on full shingle sets.

1. Sketch every text and collapse documents with identical shingle sets into one *node*.
2. Assign nodes with a matching band of registers to the same LSH *bucket*. Only nodes that share
   a bucket are candidates.
3. Group candidates by *pivot* (the ``family`` column): the node in their buckets with the largest
   total bucket size. Each group is compared in bounded-size *tiles* that all include the pivot,
   which links a very large group of near-duplicates in linear time.
4. A bucket is unresolved if it has members that are neither linked nor were in the same tile.
   Prune nodes with too many unique shingles to match any other node, then compare the remaining
   tiles pairwise, so that no bucket is ever truncated.
5. Tiles emit only spanning edges, whose connected components are the duplicate groups.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    substring,
    xxhash64,
)
from xxhash import xxh3_128_digest

from farehouse.llm import hyperminhash
from farehouse.llm.arrays import to_binary_array
from farehouse.llm.columns import unique_column_name
from farehouse.llm.components import connected_components
from farehouse.llm.similarity import SimilarityConfig
from farehouse.llm.tables import join_skewed_aggregate
from farehouse.llm.tasks import apply_text_kernel
from farehouse.operators.frames import broadcast_if_small, union_all
from farehouse.session import checkpoint_dataframe

_TILE_SHINGLES = 1_000_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_rows: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true when
    it equals the row's id. ``tile_rows`` controls task size and does not affect the result. Texts
    are never truncated.

    A null or empty text has no shingles and matches nothing. Rows with duplicate ids are compared
    by their own texts. Null ids sort last, so ``component_id`` is null only if every id in the
    group is null. Other columns are ignored. Empty input produces empty output.
    """
    doc_id = col("key.doc_id")
    component_id = col("first.doc_id")
    return _find_duplicate_groups(docs, similarity, tile_rows).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_rows: int = 512,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by ``find_near_duplicates``.

    The row with the smallest id is kept, and rows with the same id and text are deduplicated. The
    keys to drop are counted and, if few enough, broadcast so that the other rows are not shuffled.
    """
    key_col = unique_column_name(docs, "key")
    is_canonical = bool_or(col("key") == col("first")).alias("stays")
    duplicate_keys = checkpoint_dataframe(
        _find_duplicate_groups(docs, similarity, tile_rows)
        .groupBy(col("key").alias(key_col))
        .agg(count("*").alias("copies"), is_canonical)
        .filter("copies > 1 OR NOT stays")
    )
    keyed = docs.withColumn(key_col, _row_key())
    unique_rows = keyed.join(
        broadcast_if_small(duplicate_keys.select(key_col)), key_col, "anti"
    )
    repeated_rows = keyed.join(
        broadcast_if_small(duplicate_keys.filter("stays").select(key_col)),
        key_col,
        "semi",
    )
    return unique_rows.union(repeated_rows.dropDuplicates([key_col])).drop(key_col)


def _row_key() -> Column:
    """Build a row key that sorts by id and uses a text hash to distinguish null or duplicate ids."""
    is_null_id = col("doc_id").isNull().alias("missing")
    return struct(is_null_id, "doc_id", xxhash64("text").alias("text_hash"))


def _find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, tile_rows: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and the smallest key in its group (``first``)."""
    sketches = checkpoint_dataframe(_sketch_documents(docs, similarity.width))
    nodes = checkpoint_dataframe(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("fingerprint", "n_shingles")
        .agg(F.min("key").alias("key"), first("registers").alias("registers"))
        .withColumn("node", monotonically_increasing_id())
    )
    members = checkpoint_dataframe(_find_candidate_buckets(nodes, similarity))
    candidate_nodes = checkpoint_dataframe(
        nodes.drop("fingerprint").join(_assign_pivots(members), "node")
    )
    tiled = _assign_tiles(candidate_nodes, ["family"], tile_rows).join(
        _fetch_node_texts(candidate_nodes, docs), "key"
    )
    candidates = checkpoint_dataframe(
        _with_shingles(tiled, similarity.width).drop("key", "text")
    )

    pivot_labels = checkpoint_dataframe(_link_pivot_groups(candidates, similarity))
    bucket_labels = _link_unresolved_buckets(
        members, candidates, pivot_labels, similarity, tile_rows
    )
    edges = union_all(
        labels.selectExpr("node", "label AS other")
        for labels in (pivot_labels, bucket_labels)
    )

    components = nodes.join(connected_components(edges), "node", "left")
    components = checkpoint_dataframe(
        components.selectExpr("fingerprint", "key", "coalesce(root, node) AS root")
    )
    min_keys = components.groupBy("root").agg(F.min("key").alias("first"))
    canonical_keys = join_skewed_aggregate(components, min_keys, ["root"]).select(
        "fingerprint", "first"
    )
    return sketches.join(canonical_keys, "fingerprint", "left").select(
        "key", "n_shingles", coalesce("first", "key").alias("first")
    )


def _sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = hyperminhash.compute_shingle_sets(texts, width)
        fields = {
            "fingerprint": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "registers": to_binary_array(hyperminhash.compute_sketches(shingle_sets)),
        }
        return pa.record_batch(fields).to_struct_array()

    schema = "struct<fingerprint: binary, n_shingles: bigint, registers: binary>"
    sketch = apply_text_kernel(docs.sparkSession, sketch_batch, schema)
    return docs.select(_row_key().alias("key"), sketch.alias("sketch")).select(
        "key", "sketch.*"
    )


def _find_candidate_buckets(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a row per ``node`` in each LSH ``bucket`` of two or more, with the bucket's ``count``."""
    band_bytes = similarity.band_width * hyperminhash.REGISTER_BYTES
    banded = nodes.withColumn(
        "band", explode(sequence(lit(0), lit(similarity.bands - 1)))
    )
    band = substring("registers", col("band") * band_bytes + 1, band_bytes)
    members = banded.select("node", xxhash64("band", band).alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    return join_skewed_aggregate(members, shared_buckets, ["bucket"])


def _assign_pivots(members: DataFrame) -> DataFrame:
    """Assign each node a pivot: the node in its buckets with the largest total bucket size."""
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    ranked = members.withColumn(
        "rank", struct(total_bucket_size.alias("company"), "node")
    )
    bucket_pivots = ranked.groupBy("bucket").agg(F.max("rank").alias("leader"))
    with_pivots = join_skewed_aggregate(members, bucket_pivots, ["bucket"])
    return with_pivots.groupBy("node").agg(F.max("leader")["node"].alias("family"))


def _assign_tiles(nodes: DataFrame, group_cols: list[str], tile_rows: int) -> DataFrame:
    """Hash-partition each group of nodes into enough tiles for its row and shingle counts."""
    tiles_needed = greatest(
        count("*") / tile_rows, F.sum("n_shingles") / _TILE_SHINGLES
    )
    tile_counts = nodes.groupBy(*group_cols).agg(ceil(tiles_needed).alias("tiles"))
    tile = xxhash64(*group_cols, pmod(xxhash64("node"), col("tiles")))
    return (
        join_skewed_aggregate(nodes, tile_counts, group_cols)
        .withColumn("tile", tile)
        .drop("tiles")
    )


def _fetch_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Re-read the nodes' texts, since full shingle sets are too large to store for every document."""
    keyed = docs.select(_row_key().alias("key"), "text")
    return keyed.join(
        broadcast_if_small(nodes.select("key")), "key", "semi"
    ).dropDuplicates(["key"])


def _with_shingles(texts: DataFrame, width: int) -> DataFrame:
    def compute_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = hyperminhash.compute_shingle_sets(batch, width)
        return pa.array(
            [hashes.view(np.int64) for hashes in shingle_sets], pa.list_(pa.int64())
        )

    return texts.withColumn(
        "shingles",
        apply_text_kernel(texts.sparkSession, compute_shingles, "array<bigint>"),
    )


def _link_pivot_groups(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Link nodes within each tile, replicating the group's pivot to it to label the pivot's matches."""
    tile_pivots = candidates.select(
        "tile", "family", col("family").alias("node")
    ).distinct()
    pivot_rows = tile_pivots.join(
        candidates.drop("family").withColumnRenamed("tile", "home"), "node"
    )
    replicas = (
        pivot_rows.filter("tile != home").withColumn("guest", lit(True)).drop("home")
    )
    tile_members = candidates.withColumn("guest", lit(False)).unionByName(replicas)
    return _link_tiles(
        tile_members.withColumn("label", col("node")), similarity
    ).filter("NOT guest")


def _link_unresolved_buckets(
    members: DataFrame,
    candidates: DataFrame,
    pivot_labels: DataFrame,
    similarity: SimilarityConfig,
    tile_rows: int,
) -> DataFrame:
    """Compare the members of buckets that are still unresolved after linking the pivot groups."""
    members = checkpoint_dataframe(
        members.join(pivot_labels.drop("family", "guest"), "node")
    )
    is_unresolved = (F.min("label") != F.max("label")) & (
        F.min("tile") != F.max("tile")
    )
    min_shingles = F.min("n_shingles").alias("smallest")
    buckets = (
        members.groupBy("bucket")
        .agg(is_unresolved.alias("mixed"), min_shingles)
        .filter("mixed")
    )
    unresolved = checkpoint_dataframe(
        join_skewed_aggregate(members.drop("tile"), buckets, ["bucket"])
    )
    nodes = unresolved.groupBy("node", "label").agg(F.min("smallest").alias("smallest"))
    matchable = checkpoint_dataframe(
        _prune_unmatchable_nodes(
            candidates.drop("tile").join(nodes, "node"), similarity
        )
    )

    # Tile nodes already linked to their pivot separately: those tiles need no mutual comparison.
    flagged = matchable.withColumn("linked", col("label") == col("family"))
    tiles = _assign_tiles(flagged, ["family", "linked"], tile_rows).select(
        "node", "tile"
    )
    tile_members = checkpoint_dataframe(
        unresolved.select("bucket", "node", "label").join(tiles, "node")
    )

    label_ranges = tile_members.groupBy("bucket", col("tile").alias("other")).agg(
        F.min("label").alias("least"), F.max("label").alias("greatest")
    )
    tile_pair_id = xxhash64(least("tile", "other"), greatest("tile", "other"))
    pair_members = (
        join_skewed_aggregate(tile_members, label_ranges, ["bucket"])
        .filter("label != least OR label != greatest")
        .select(tile_pair_id.alias("tile"), "node")
        .distinct()
    )
    return _link_tiles(pair_members.join(matchable, "node"), similarity)


def _prune_unmatchable_nodes(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop nodes that share too few shingles with all other nodes combined to match any of them.

    These are otherwise unique texts with common boilerplate, which inflate buckets without matching.
    The similarity upper bound assumes a match that contains every shared shingle and is as small as
    the ``smallest`` node in the same buckets.
    """
    unique_counts = (
        nodes.select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("unshared"))
    )
    n_shingles = size("shingles").cast("long")
    n_shared = n_shingles - coalesce("unshared", lit(0))
    can_match = similarity.reached(
        n_shared, n_shingles + greatest("smallest", n_shared) - n_shared
    )
    return (
        nodes.join(unique_counts, "node", "left")
        .filter(can_match)
        .drop("unshared", "smallest")
    )


def _link_tiles(tile_members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Label each node in each tile with a representative node of its connected component."""
    passthrough_cols = tile_members.drop("registers", "shingles", "label").columns

    def link_tile(tile: pa.Table) -> pa.Table:
        pivots_first = tile.take(
            pc.sort_indices(pc.not_equal(tile["node"], tile["family"]))
        )
        labels = similarity.merged_labels(pivots_first)
        return pivots_first.select(passthrough_cols).append_column("label", [labels])

    return tile_members.groupBy("tile").applyInArrow(
        link_tile, tile_members.select(*passthrough_cols, "label").schema
    )
