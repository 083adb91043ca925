"""Range partitioning of documents into shards of roughly equal byte size, using only native Spark SQL expressions.

Documents are ordered by text hash, which mixes sources and keeps identical texts adjacent. Sampled splitters divide
that order into many more key ranges than there are shards, and each shard consists of consecutive ranges. A task
therefore numbers the rows of one range at a time regardless of shard size, and the output is ordered by shard and slot.
"""

import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.support.rows import PassthroughTable, nulls_last_rank, utf8
from wardlens.llm.support.splitters import (
    MAX_RANGES,
    KeyRange,
    Splitters,
    fit_splitters,
)
from wardlens.session import shuffle_partitions
from wardlens.sources.scratch import materialize, workspace

_RANGES_PER_SHARD = 64


def _fit_key_ranges(
    df: DataFrame, tiebreaker: Column, num_shards: int, range_bytes: int
) -> tuple[DataFrame, Splitters, list[KeyRange]]:
    sort_key = F.struct(
        F.xxhash64(utf8("text")).alias("text"),
        nulls_last_rank("doc_id").alias("id"),
        tiebreaker.alias("copy"),
    )
    keyed_docs = df.withColumns(
        {"key": sort_key, "size": F.octet_length(utf8("text")).cast("long") + 1}
    )
    min_ranges = max(min(num_shards * _RANGES_PER_SHARD, MAX_RANGES), 2 * num_shards)
    with workspace(df.sparkSession, "shard-keys") as scratch:
        return keyed_docs, *fit_splitters(
            scratch.table(keyed_docs.select("key", "size")), min_ranges, range_bytes
        )


def _group_ranges(
    ranges: list[KeyRange], size_limit: float
) -> Iterator[list[KeyRange]]:
    """Group consecutive ranges so identical texts stay in one shard, splitting groups larger than ``size_limit``."""
    groups: list[list[KeyRange]] = []
    for key_range in ranges:
        if groups and groups[-1][-1].last_group == key_range.first_group:
            groups[-1].append(key_range)
        else:
            groups.append([key_range])
    for group in groups:
        if sum(key_range.size for key_range in group) <= size_limit:
            yield group
        else:
            yield from ([key_range] for key_range in group)


def _assign_ranges_to_shards(
    ranges: list[KeyRange], num_shards: int, max_group_fraction: float
) -> Column:
    """Return an array column of each range's ``shard`` and ``first_slot``, indexed by range number."""
    total_bytes = sum(key_range.size for key_range in ranges)
    placements = [None] * (ranges[-1].number + 1 if ranges else 0)
    assigned_bytes, next_slots = 0, [0] * num_shards
    for group in _group_ranges(ranges, max_group_fraction * total_bytes / num_shards):
        group_bytes = sum(key_range.size for key_range in group)
        shard = (2 * assigned_bytes + group_bytes) * num_shards // (2 * total_bytes)
        assigned_bytes += group_bytes
        for key_range in group:
            placements[key_range.number] = {
                "shard": shard,
                "first_slot": next_slots[shard],
            }
            next_slots[shard] += key_range.rows
    return F.from_json(
        F.lit(json.dumps(placements)), "array<struct<shard: int, first_slot: long>>"
    )


def shard_by_bytes(
    docs: DataFrame,
    num_shards: int,
    range_bytes: int = 1 << 27,
    max_group_fraction: float = 0.1,
) -> DataFrame:
    """Add each row's ``size``, its zero-based ``shard`` and its zero-based, contiguous ``slot`` within that shard.

    The size is the text's UTF-8 bytes plus one separator; null text counts as empty. Shards are balanced to within
    about 3%, unless a single document or a group of identical texts exceeds that margin. A group stays in one shard
    as long as it is well under ``max_group_fraction`` of a shard; larger groups are split, as balance takes priority.

    Every row gets its own slot, including duplicates and rows with null ids. Ties are broken by id and then by the
    other columns, so the result does not depend on row order. Existing columns with the output names are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    table = PassthroughTable(docs, "doc_id", "text")
    keyed_docs, splitters, ranges = _fit_key_ranges(
        table.rows, F.lit(0).cast("long"), num_shards, range_bytes
    )
    skew_threshold = min(
        4 * range_bytes,
        max_group_fraction * sum(key_range.size for key_range in ranges) / num_shards,
    )
    if any(
        key_range.rows > 1
        and key_range.size > skew_threshold
        and not key_range.divisible
        for key_range in ranges
    ):
        # Identical rows share a sort key, so add a unique id to split them. Materialize to keep the ids stable.
        docs_with_row_ids = materialize(
            table.rows.withColumn("copy", F.monotonically_increasing_id()), "numbered"
        )
        keyed_docs, splitters, ranges = _fit_key_ranges(
            docs_with_row_ids, F.col("copy"), num_shards, range_bytes
        )

    range_window = Window.partitionBy("task", "range").orderBy(
        "key.text",
        "key.id",
        F.to_json(F.struct("doc_id", F.isnull("text"), *table.others)),
    )
    num_ranges = len(splitters.boundaries) + 1
    num_partitions = min(shuffle_partitions(docs.sparkSession), num_ranges)
    result = (
        keyed_docs.withColumn("range", splitters.range_number())
        .withColumn("task", F.expr(f"int(range * {num_partitions}L DIV {num_ranges})"))
        .repartitionById(num_partitions, "task")
        .withColumn("place", F.row_number().over(range_window) - 1)
        .withColumn(
            "placement",
            _assign_ranges_to_shards(ranges, num_shards, max_group_fraction)[
                F.col("range")
            ],
        )
    )
    return table.restore(
        result,
        size=F.col("size"),
        shard=F.col("placement.shard"),
        slot=F.col("placement.first_slot") + F.col("place"),
    )
