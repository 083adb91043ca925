"""A Hamming-distance self-join on a Gray-order hierarchical index, based on Tang et al. (2015).

Fingerprints that are close in Gray order share many bits. Each index node covers a range of Gray ranks and stores a
``mask`` of the bits common to all its fingerprints and a ``pattern`` of their values. Masks only gain bits with depth,
so the distance between two nodes is a lower bound for their descendants, and pairs that exceed the limit are pruned.
Spark joins traverse the upper levels; a task traverses the levels below each remaining pair of blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.support.batches import Columns, as_numpy, map_groups
from wardlens.llm.support.union_find import spanning_forest
from wardlens.operators.joins import skew_join
from wardlens.session import shuffle_partitions
from wardlens.sources.scratch import Workspace

_RANK_BITS_PER_LEVEL = 3
_MIN_BLOCK_SIZE = 16
_PAIR_BATCH_SIZE = 1 << 15
_PREFIX_SHIFTS = (1, 2, 4, 8, 16, 32)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit code in the reflected Gray sequence."""
    for shift in _PREFIX_SHIFTS:
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


@dataclass(frozen=True)
class _Tree:
    """Binary index of one block. Node 0 is the root; children are ``child`` and ``child + 1``, and 0 marks a leaf."""

    mask: np.ndarray
    pattern: np.ndarray
    size: np.ndarray
    child: np.ndarray


def _build_tree(fingerprints: np.ndarray) -> _Tree:
    ranks = np.sort(gray_rank(fingerprints))
    codes = np.append(ranks ^ (ranks >> np.uint64(1)), np.uint64(0))
    starts = np.array([0])
    ends = np.array([len(ranks)])
    levels, num_nodes = [], 1
    while len(starts):
        bounds = np.column_stack([starts, ends]).ravel()
        all_set, any_set = (
            operation.reduceat(codes, bounds)[::2]
            for operation in (np.bitwise_and, np.bitwise_or)
        )
        is_internal = ends - starts > 1
        levels.append(
            (
                ~(all_set ^ any_set),
                all_set,
                ends - starts,
                (num_nodes + 2 * (np.cumsum(is_internal) - 1)) * is_internal,
            )
        )

        starts = starts[is_internal]
        ends = ends[is_internal]
        diff_bits = ranks[starts] ^ ranks[ends - 1]
        for shift in _PREFIX_SHIFTS:
            diff_bits |= diff_bits >> np.uint64(shift)
        splits = np.searchsorted(ranks, ranks[ends - 1] & ~(diff_bits >> np.uint64(1)))
        starts = np.column_stack([starts, splits]).ravel()
        ends = np.column_stack([splits, ends]).ravel()
        num_nodes += len(starts)
    return _Tree(*map(np.concatenate, zip(*levels)))


def _find_candidate_leaf_pairs(
    left: _Tree, right: _Tree, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprint pairs within ``max_distance`` by dual-tree traversal, always expanding the larger node.

    A self-join starts from all sibling pairs instead of the root.
    """
    first_children = left.child[left.child > 0]
    stack = [
        (
            (first_children, first_children + 1)
            if left is right
            else (np.array([0]), np.array([0]))
        )
    ]
    while stack:
        a, b = stack.pop()
        min_distances = np.bitwise_count(
            (left.pattern[a] ^ right.pattern[b]) & left.mask[a] & right.mask[b]
        )
        a, b = a[min_distances <= max_distance], b[min_distances <= max_distance]
        size_a, size_b = left.size[a], right.size[b]
        expand_left = size_a > size_b
        expand_right = (size_a <= size_b) & (size_b > 1)
        is_leaf_pair = ~(expand_left | expand_right)
        if is_leaf_pair.any():
            yield left.pattern[a[is_leaf_pair]].view(np.int64), right.pattern[
                b[is_leaf_pair]
            ].view(np.int64)

        children_a = left.child[a[expand_left]]
        unexpanded_b = b[expand_left]
        children_b = right.child[b[expand_right]]
        unexpanded_a = a[expand_right]
        a = np.concatenate([children_a, children_a + 1, unexpanded_a, unexpanded_a])
        b = np.concatenate([unexpanded_b, unexpanded_b, children_b, children_b + 1])
        stack += [
            (a[i : i + _PAIR_BATCH_SIZE], b[i : i + _PAIR_BATCH_SIZE])
            for i in range(0, len(a), _PAIR_BATCH_SIZE)
        ]


def _link_blocks(blocks: pa.RecordBatch, max_distance: int) -> Iterator[Columns]:
    trees = [
        _build_tree(as_numpy(block.values).view(np.uint64))
        for block in blocks["fingerprints"]
    ]
    edges, num_buffered = [], 0
    for a, b in _find_candidate_leaf_pairs(trees[0], trees[-1], max_distance):
        edges.append((a, b))
        num_buffered += len(a)
        if num_buffered > 8 * _PAIR_BATCH_SIZE:
            edges = [spanning_forest(*map(np.concatenate, zip(*edges)))]
            num_buffered = 0
    if edges:
        yield spanning_forest(*map(np.concatenate, zip(*edges)))


def _node_id_at_depth(depth: int) -> Column:
    """Return the node id for the top ``depth`` bits of ``rank``. A leading 1 bit keeps ids unique across levels."""
    return F.shiftrightunsigned("rank", 64 - depth) + (1 << depth)


def _expand_candidate_pairs(
    pairs: DataFrame, level_nodes: DataFrame, max_distance: int
) -> DataFrame:
    """Expand parent pairs into the child pairs ``(a, b)`` that may contain fingerprints within ``max_distance``."""
    for side in "ab":
        aliased_cols = (
            f"{name} AS {name}_{side}" for name in ("node", "mask", "pattern")
        )
        pairs = pairs.join(
            level_nodes.selectExpr(f"parent AS {side}", *aliased_cols), side
        )
    within_distance = (
        f"bit_count((pattern_a ^ pattern_b) & mask_a & mask_b) <= {max_distance:d}"
    )
    return pairs.filter(
        f"(a != b OR node_a <= node_b) AND {within_distance}"
    ).selectExpr("node_a AS a", "node_b AS b")


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, scratch: Workspace, block_size: int
) -> DataFrame:
    """Return edges over the distinct ``bits`` with the same connected components as all pairs within ``max_distance``.

    Nodes are split until none has more than ``block_size`` fingerprints, so the index is deeper in dense regions.
    """
    block_size = max(block_size, _MIN_BLOCK_SIZE)
    indexed_df = fingerprints.select("bits", F.col("bits").alias("rank"))
    for shift in _PREFIX_SHIFTS:
        indexed_df = indexed_df.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        )
    indexed_df = indexed_df.selectExpr("*", "1L AS node", "true AS overfull")
    pairs = fingerprints.sparkSession.sql("SELECT 1L AS a, 1L AS b")

    for depth in count(_RANK_BITS_PER_LEVEL, _RANK_BITS_PER_LEVEL):
        next_node = F.when(F.col("overfull"), _node_id_at_depth(depth)).otherwise(
            F.col("node")
        )
        indexed_df = indexed_df.select(
            "bits", "rank", F.col("node").alias("parent"), next_node.alias("node")
        )
        level_nodes = indexed_df.groupBy("parent", "node").agg(
            F.expr("~(bit_and(bits) ^ bit_or(bits)) AS mask"),
            F.expr("bit_and(bits) AS pattern"),
            (F.count("*") > block_size).alias("overfull"),
        )
        level_nodes, metrics = scratch.measured(
            level_nodes, overfull=F.count_if("overfull")
        )
        pairs, pair_count = scratch.counted(
            _expand_candidate_pairs(pairs, level_nodes, max_distance)
        )
        if not metrics["overfull"]:
            break
        indexed_df = skew_join(
            indexed_df, level_nodes.select("node", "overfull"), ["node"]
        )

    blocks = indexed_df.groupBy("node").agg(
        F.collect_list("bits").alias("fingerprints")
    )
    tiles = pairs.withColumn(
        "node", F.explode(F.array_distinct(F.array("a", "b")))
    ).join(blocks, "node")
    num_partitions = max(
        1, min(pair_count, shuffle_partitions(fingerprints.sparkSession))
    )
    return map_groups(
        tiles,
        ["a", "b"],
        partial(_link_blocks, max_distance=max_distance),
        "a long, b long",
        num_partitions,
    )
