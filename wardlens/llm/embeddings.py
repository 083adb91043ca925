"""Near-duplicate detection for embeddings using product quantisation.

Each distinct vector is assigned to one inverted list and probes the nearby lists. Within a list, table lookups on the
members' PQ codes select candidates, which are verified by exact cosine similarity. Links are counted and merged with
union-find inside the task that finds them, so pairs are never shuffled.

A list's core is the set of vectors within half the threshold angle of its centroid. By the triangle inequality they
are all linked to each other, so link counts in a dense cluster follow from its size without pairwise comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.quantizer import fit_quantizer, cosine_to_euclidean
from wardlens.llm.support.batches import (
    Columns,
    as_numpy,
    to_binary_array,
    flatten_to_bytes,
    map_batches,
    map_groups,
    lengths_to_offsets,
)
from wardlens.llm.support.rows import PassthroughTable
from wardlens.llm.support.sizing import scale_shuffle_partitions
from wardlens.llm.support.tiles import TILE_COLUMNS, assign_tiles
from wardlens.llm.support.union_find import find_roots, spanning_forest
from wardlens.operators.common import union_by_name
from wardlens.operators.joins import salted_join, skew_join
from wardlens.sources.scratch import Workspace, materialize, workspace

_VECTOR_KEY = ["vector_hash", "vector_check"]
_LINK_STATS_SCHEMA = "node long, links long, partner long"
_BLOCK_VECTORS = 1024
_SAMPLES_PER_LIST = 32
_CORE_MARGIN = 1e-9


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = as_numpy(vectors.flatten()).astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is lossless and prevents overflow or underflow when the components are squared.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class _SimilaritySearch:
    """Executor-side indexing and search using a fitted, broadcast quantiser."""

    index: Broadcast
    threshold: float

    def file(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Add each vector's inverted list id, core flag, PQ codes, quantisation error and lists to probe."""
        index = self.index.value
        centroid_norms = np.linalg.norm(index.centroids.astype(np.float64), axis=1)
        core_cosine = math.sqrt((1 + self.threshold) / 2) + _CORE_MARGIN
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK_VECTORS):
                block = batch.slice(start, _BLOCK_VECTORS)
                vectors_f64 = _normalize_vectors(block["embedding"])
                vectors = vectors_f64.astype(np.float32)
                list_ids = index.home(vectors)
                in_core = (vectors_f64 * index.centroids[list_ids]).sum(
                    axis=1
                ) > core_cosine * centroid_norms[list_ids]
                codes, errors = index.encode(vectors, list_ids)
                probe_mask = index.borders(vectors, list_ids) <= index.reach
                probes = pa.ListArray.from_arrays(
                    lengths_to_offsets(probe_mask.sum(axis=1)),
                    np.nonzero(probe_mask)[1],
                )
                packed_codes = to_binary_array(
                    codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
                )
                yield *block.columns, list_ids, in_core, packed_codes, errors, probes

    def link_tile(self, tile: pa.RecordBatch) -> Iterator[Columns]:
        """Yield a tile's per-node link counts and spanning forest edges. The lower node id of a pair is the query."""
        is_query = as_numpy(tile["is_query"])
        queries = tile.filter(is_query)
        members = tile.filter(~is_query)
        if not (queries.num_rows and members.num_rows):
            return
        query_vectors = _normalize_vectors(queries["embedding"])
        candidates = self.index.value.may_be_within(
            cosine_to_euclidean(self.threshold),
            query_vectors.astype(np.float32),
            tile["list"][0].as_py(),
            flatten_to_bytes(members["codes"])[0].reshape(members.num_rows, -1),
            as_numpy(members["error"]),
        )
        candidates &= as_numpy(members["node"])[:, None] > as_numpy(queries["node"])
        member_mask = candidates.any(axis=1)
        query_mask = candidates.any(axis=0)
        if not member_mask.any():
            return

        members = members.filter(member_mask)
        queries = queries.filter(query_mask)
        similarities = (
            _normalize_vectors(members["embedding"]) @ query_vectors[query_mask].T
        )
        is_linked = candidates[member_mask][:, query_mask] & (
            similarities >= self.threshold
        )
        member_idx, query_idx = np.nonzero(is_linked)
        member_nodes = as_numpy(members["node"])
        query_nodes = as_numpy(queries["node"])
        children, roots = spanning_forest(
            member_nodes[member_idx], query_nodes[query_idx]
        )
        nodes = np.concatenate([member_nodes, query_nodes])
        link_counts = np.concatenate(
            [
                is_linked @ as_numpy(queries["copies"]),
                as_numpy(members["copies"]) @ is_linked,
            ]
        )
        nodes = nodes[link_counts > 0]
        link_counts = link_counts[link_counts > 0]
        yield np.append(nodes, children), np.append(
            link_counts, np.zeros_like(children)
        ), np.append(nodes, roots)


def _compute_link_stats(
    vectors: DataFrame, search: _SimilaritySearch, scratch: Workspace
) -> DataFrame:
    """Return ``(node, links, partner)`` rows, each with a partial link count and a node in the same component."""
    embedding_type = vectors.schema["embedding"].dataType.simpleString()
    indexed_df = scratch.table(
        map_batches(
            vectors.select("node", "copies", "embedding"),
            search.file,
            f"node long, copies long, embedding {embedding_type}, home int, in_core boolean, codes binary, error float, "
            "probes array<int>",
        )
    )
    core_nodes = indexed_df.filter("in_core").select("home", "node", "copies")
    core_stats = core_nodes.groupBy("home").agg(
        F.sum("copies").alias("size"), F.min("node").alias("partner")
    )
    core_links = skew_join(core_nodes, core_stats, ["home"]).selectExpr(
        "node", "size - copies AS links", "partner"
    )

    vector_cols = ["node", "copies", "embedding"]
    members = indexed_df.selectExpr(
        "home AS list",
        "in_core AS core",
        "false AS is_query",
        *vector_cols,
        "codes",
        "error",
    )
    queries = (
        indexed_df.withColumn("list", F.explode("probes"))
        .withColumn(
            "core",
            F.explode(
                F.expr("if(in_core AND list = home, array(false), array(false, true))")
            ),
        )
        .selectExpr("list", "core", "true AS is_query", *vector_cols)
    )
    group_cols = ["list", "core"]
    tiles = assign_tiles(
        union_by_name([members, queries]),
        group_cols,
        "node",
        F.lit(1 / _BLOCK_VECTORS),
        scratch,
    )
    return union_by_name(
        [
            core_links,
            map_groups(
                tiles,
                [*group_cols, *TILE_COLUMNS],
                search.link_tile,
                _LINK_STATS_SCHEMA,
            ),
        ]
    )


def _fit_similarity_search(
    vectors: DataFrame,
    num_vectors: int,
    threshold: float,
    recall: float,
    sample_size: int,
) -> _SimilaritySearch:
    sampled_df = vectors.filter(
        F.pmod("vector_hash", F.lit(math.ceil(num_vectors / sample_size))) == 0
    )
    sample = (
        sampled_df.orderBy(*_VECTOR_KEY)
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
    )
    num_lists = max(
        1, min(math.isqrt(num_vectors) // 2, len(sample) // _SAMPLES_PER_LIST)
    )
    index = fit_quantizer(
        _normalize_vectors(sample.combine_chunks()).astype(np.float32),
        num_lists,
        threshold,
        recall,
    )
    return _SimilaritySearch(
        vectors.sparkSession.sparkContext.broadcast(index), threshold
    )


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    sample_size: int = 1 << 16,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per input row, with ``vec_id``, ``n_links`` (the number of other rows directly linked to it),
    ``component_id`` (the smallest id in its component) and ``kept`` (whether ``vec_id`` equals ``component_id``).

    Vectors are linked only if their double-precision cosine similarity is at least ``threshold``. The index is fitted
    on at most ``sample_size`` vectors (raised to 64 if lower), but every vector is indexed. Enough lists are probed to
    find ``recall`` of the pairs at the threshold; a recall of 1 finds all of them.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked, and neither are
    vectors of different dimensions. Duplicate rows link to each other. A row with a null id can be linked but is never
    kept. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    is_valid = F.expr(
        "exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('Infinity'))"
    )
    df = PassthroughTable(embeddings, "vec_id", "embedding").rows
    df = df.select("vec_id", F.when(is_valid, F.col("embedding")).alias("embedding"))
    df = df.withColumns(
        {"vector_hash": F.xxhash64("embedding"), "vector_check": F.hash("embedding")}
    )

    with scale_shuffle_partitions(embeddings), workspace(
        embeddings.sparkSession, "embeddings"
    ) as scratch:
        vectors = scratch.table(
            df.groupBy(*_VECTOR_KEY, "embedding")
            .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
            .withColumns(
                {
                    "node": F.monotonically_increasing_id(),
                    "dimensions": F.array_size("embedding"),
                }
            )
        ).filter("dimensions IS NOT NULL")
        link_stats = [
            vectors.selectExpr("node", "copies - 1 AS links", "node AS partner")
        ]
        for dimensions, num_vectors in (
            vectors.groupBy("dimensions").count().filter("count > 1").collect()
        ):
            same_dim_df = vectors.filter(F.col("dimensions") == dimensions)
            search = _fit_similarity_search(
                same_dim_df,
                num_vectors,
                threshold,
                recall,
                max(sample_size, 2 * _SAMPLES_PER_LIST),
            )
            link_stats.append(
                scratch.table(_compute_link_stats(same_dim_df, search, scratch))
            )
        link_stats = union_by_name(link_stats)

        roots = find_roots(
            link_stats.filter("node != partner").select("node", "partner"), scratch
        )
        linked_df = (
            vectors.join(
                link_stats.groupBy("node").agg(F.sum("links").alias("n_links")), "node"
            )
            .join(roots, "node", "left")
            .select(
                *_VECTOR_KEY,
                "first_id",
                "n_links",
                F.coalesce("root", "node").alias("root"),
            )
        )
        linked_df = materialize(linked_df, "linked-vectors")

    components = skew_join(
        linked_df,
        linked_df.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
    component_id = F.coalesce("component_id", "vec_id").cast("long")
    return salted_join(df.drop("embedding"), components, _VECTOR_KEY, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )
