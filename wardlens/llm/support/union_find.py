"""Distributed union-find over 64-bit node ids."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.support.batches import Columns, as_numpy, map_batches
from wardlens.operators.joins import skew_join
from wardlens.sources.scratch import Workspace

_FOREST_SCHEMA = "node long, root long"


def spanning_forest(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find in memory and return each non-root node with the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints[: len(src)], endpoints[len(src) :]
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _union_find_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        yield spanning_forest(*map(as_numpy, batch.columns))


def _union_find_per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if all_batches := list(batches):
        yield spanning_forest(*map(as_numpy, pa.concat_batches(all_batches).columns))


def find_roots(
    edges: DataFrame, work: Workspace, edges_per_task: int = 1 << 19
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where ``root`` is the smallest node in its connected component.

    ``edges`` is a two-column edge list. Each iteration repartitions the edges by their larger endpoint, runs
    union-find per partition, and points every node at its grandparent. These are the small-star and large-star steps
    of Kiveris et al. (2014), which take O(log^2 n) iterations at worst. Local union-find runs before each shuffle, so
    a high-degree node emits one edge per task rather than one per neighbour. ``edges_per_task`` determines the number
    of tasks, and an edge list that fits in one task needs a single pass.
    """
    forest, num_edges = work.counted(edges)
    if num_edges > edges_per_task:
        forest, num_edges = work.counted(
            map_batches(forest, _union_find_per_batch, _FOREST_SCHEMA)
        )
    while num_edges > edges_per_task:
        partitioned = forest.repartition(math.ceil(num_edges / edges_per_task), "node")
        local_forests = work.table(
            map_batches(partitioned, _union_find_per_partition, _FOREST_SCHEMA)
        )
        parents, parent_stats = work.measured(
            local_forests.groupBy("node").agg(
                F.min("root").alias("root"), F.count("*").alias("roots")
            ),
            forks=F.count_if(F.col("roots") > 1),
        )
        joined = skew_join(
            local_forests,
            parents.selectExpr("node AS root", "root AS above"),
            ["root"],
            "left",
        )
        joined, join_stats = work.measured(
            joined, moves=F.count("above"), links=F.count("*")
        )
        if not parent_stats["forks"] and not join_stats["moves"]:
            return parents.drop("roots")
        forest = joined.select("node", F.coalesce("above", "root").alias("root"))
        num_edges = join_stats["links"]
    return work.table(
        map_batches(forest.coalesce(1), _union_find_per_partition, _FOREST_SCHEMA)
    )
