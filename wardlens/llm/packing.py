"""Bin packing of document pieces into as few training sequences as possible, using an island genetic algorithm.

Full-length pieces each form their own sequence. The rest are assigned round-robin to bounded pools in length order, so
every pool has a similar length distribution. Several islands evolve packings for each pool in separate tasks. After
each epoch, a shuffle migrates every island's best packing to the next island in a ring, and the best final packing is
used for each pool. Every pool ends up with some partially filled sequences, so the least-filled ones from all pools
are combined and repacked in a second pass.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.genetic import Island
from wardlens.llm.support.batches import (
    Columns,
    as_numpy,
    map_groups,
    lengths_to_offsets,
    run_start_mask,
)
from wardlens.llm.support.rows import PassthroughTable
from wardlens.llm.support.sizing import scale_shuffle_partitions
from wardlens.session import shuffle_partitions
from wardlens.sources.scratch import (
    Workspace,
    materialize,
    materialize_with_metrics,
    workspace,
)

_PACKINGS_SCHEMA = "pool long, island int, lengths array<int>, bins array<int>"
_POOLS_PER_GROUP = 16
_SEQUENCES_PER_POOL = 1 << 24


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget for the genetic algorithm.

    ``children`` is the number of offspring per island per epoch, ``pool_size`` is measured in pieces, and
    ``leftovers`` is the number of partially filled sequences each pool contributes to the cross-pool repacking pass.
    """

    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 16
    pool_size: int = 2048
    leftovers: int = 32


def _build_island(
    group: pa.RecordBatch, capacity: int, size: int, seed: str
) -> tuple[Island, np.ndarray]:
    """Build an island from the group's packings and return it with the piece lengths."""
    lengths = as_numpy(group["lengths"].drop_null()[0].values).astype(np.int64)
    island = Island(lengths, capacity, seed)
    island.admit(
        [as_numpy(bins.values).astype(np.int64) for bins in group["bins"].drop_null()],
        size,
    )
    return island, lengths


def _run_epoch(
    group: pa.RecordBatch, capacity: int, evolution: EvolutionConfig, epoch: int
) -> Iterator[Columns]:
    pool_id = group["pool"][0].as_py()
    island_id = group["island"][0].as_py()
    island, lengths = _build_island(
        group, capacity, evolution.population, seed=f"{pool_id} {island_id} {epoch}"
    )
    if not island.population:
        island.found(evolution.population)
    island.evolve(evolution.children)
    population_size = len(island.population)
    yield (
        [pool_id] * (population_size + 1),
        [island_id] * population_size + [(island_id + 1) % evolution.islands],
        [lengths.astype(np.int32)] + [None] * population_size,
        [
            packing.astype(np.int32)
            for packing in (*island.population, island.population[0])
        ],
    )


def _emit_best_packing(
    group: pa.RecordBatch, capacity: int, leftovers: int
) -> Iterator[Columns]:
    island, lengths = _build_island(group, capacity, size=1, seed="")
    positions = np.argsort(island.population[0], kind="stable")
    bins = island.population[0][positions]
    offsets = lengths_to_offsets(lengths[positions])[:-1]
    bin_loads = np.bincount(bins, lengths[positions])
    is_leftover = np.isin(bins, np.argsort(bin_loads, kind="stable")[:leftovers]) & (
        bin_loads[bins] < capacity
    )
    yield np.full(
        len(bins), group["pool"][0].as_py()
    ), positions, bins, offsets - offsets[run_start_mask(bins)][bins], is_leftover


def _assign_pools(pieces: DataFrame, num_pools: int) -> DataFrame:
    """Assign each piece a ``pool`` and a position in it (``place``), round-robin by descending length.

    Pieces are first hashed into groups to bound the size of each window partition.
    """
    num_groups = math.ceil(num_pools / _POOLS_PER_GROUP)
    pools_per_group = math.ceil(num_pools / num_groups)
    rank = (
        F.row_number().over(
            Window.partitionBy("deck").orderBy(F.desc("length"), "number")
        )
        - 1
    )
    return (
        pieces.withColumn("deck", F.pmod(F.xxhash64("number"), F.lit(num_groups)))
        .withColumn("turn", rank)
        .selectExpr(
            "number",
            "length",
            f"deck * {pools_per_group} + turn % {pools_per_group} AS pool",
            f"int(turn DIV {pools_per_group}) AS place",
        )
    )


def _compute_placements(
    pieces: DataFrame,
    num_pieces: int,
    capacity: int,
    evolution: EvolutionConfig,
    scratch: Workspace,
) -> DataFrame:
    num_pools = max(math.ceil(num_pieces / evolution.pool_size), 1)
    pooled_pieces = scratch.table(_assign_pools(pieces, num_pools))
    packings = (
        pooled_pieces.groupBy("pool")
        .agg(
            F.sort_array(F.collect_list(F.col("length").cast("int")), asc=False).alias(
                "lengths"
            )
        )
        .withColumn(
            "island", F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1)))
        )
        .withColumn("bins", F.lit(None).cast("array<int>"))
    )
    num_partitions = min(
        num_pools * evolution.islands, shuffle_partitions(pieces.sparkSession)
    )
    for epoch in range(evolution.epochs):
        run_epoch = partial(
            _run_epoch, capacity=capacity, evolution=evolution, epoch=epoch
        )
        packings = map_groups(
            packings, ["pool", "island"], run_epoch, _PACKINGS_SCHEMA, num_partitions
        )
    emit_best = partial(
        _emit_best_packing,
        capacity=capacity,
        leftovers=evolution.leftovers if num_pools > 1 else 0,
    )
    placements = map_groups(
        packings,
        ["pool"],
        emit_best,
        "pool long, place int, bin long, offset long, leftover boolean",
    )
    return pooled_pieces.join(placements, ["pool", "place"]).selectExpr(
        "number",
        "length",
        f"pool * {_SEQUENCES_PER_POOL} + bin AS sequence",
        "offset",
        "leftover",
    )


def _pack_and_consolidate(
    pieces: DataFrame,
    num_pieces: int,
    capacity: int,
    evolution: EvolutionConfig,
    scratch: Workspace,
) -> DataFrame:
    """Assign each piece an even ``sequence_id`` and an ``offset``.

    The repacked leftovers are used only if they reduce the number of sequences.
    """

    def assign_sequence_ids(placements: DataFrame, pass_index: int) -> DataFrame:
        return placements.selectExpr(
            "number", f"4 * sequence + {2 * pass_index} AS sequence_id", "offset"
        )

    is_leftover = F.col("leftover")
    is_sequence_start = F.col("offset") == 0
    first_pass = _compute_placements(pieces, num_pieces, capacity, evolution, scratch)
    first_pass, leftover_counts = scratch.measured(
        first_pass,
        pieces=F.count_if(is_leftover),
        sequences=F.count_if(is_leftover & is_sequence_start),
    )
    if leftover_counts["sequences"] > 1:
        second_pass = _compute_placements(
            first_pass.filter(is_leftover),
            leftover_counts["pieces"],
            capacity,
            evolution,
            scratch,
        )
        second_pass, repacked_counts = scratch.measured(
            second_pass, sequences=F.count_if(is_sequence_start)
        )
        if repacked_counts["sequences"] < leftover_counts["sequences"]:
            return assign_sequence_ids(first_pass.filter(~is_leftover), 0).union(
                assign_sequence_ids(second_pass, 1)
            )
    return assign_sequence_ids(first_pass, 0)


def pack_pieces(
    pieces: DataFrame, capacity: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to each row, keeping each sequence's total ``length`` within ``capacity``.

    Offsets within a sequence start at 0 and leave no gaps. The result never uses more sequences than best-fit
    decreasing on the same pools. Every row is placed exactly once, including duplicates; pieces of equal length are
    taken in input order. Raises ValueError if a length is null or not between 1 and ``capacity``. Existing columns
    with the output names are overwritten.
    """
    table = PassthroughTable(pieces, "length")
    length = F.col("length")
    with scale_shuffle_partitions(pieces), workspace(
        pieces.sparkSession, "packing"
    ) as scratch:
        pieces_with_ids, counts = materialize_with_metrics(
            table.rows.withColumn("number", F.monotonically_increasing_id()),
            "pieces",
            short=F.count_if(length < capacity),
            unfit=F.count_if(~F.coalesce(length.between(1, capacity), F.lit(False))),
        )
        if counts["unfit"]:
            raise ValueError(
                f"{counts['unfit']} pieces have a length that is not from 1 to {capacity}"
            )
        short_pieces = pieces_with_ids.filter(length < capacity)
        placements = _pack_and_consolidate(
            short_pieces.select("number", "length"),
            counts["short"],
            capacity,
            evolution,
            scratch,
        )
        placements = materialize(placements, "placements")

    full_length_placement = {
        "sequence_id": 2 * F.col("number") + 1,
        "offset": F.lit(0).cast("long"),
    }
    result = short_pieces.join(placements, "number").unionByName(
        pieces_with_ids.filter(length == capacity).withColumns(full_length_placement)
    )
    return table.restore(
        result, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids``, their ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
