"""Range partitioning of a key space into ranges of roughly equal byte size, using sampled splitters in Spark SQL.

Rows are sampled by key hash, so the ranges depend only on the data and not on the input partitioning.
"""

import json
from collections import defaultdict
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

MAX_RANGES = 1 << 15

_SAMPLES_PER_RANGE = 8
_MAX_RANGE_SIZE_FACTOR = 2
_SUBDIVISIONS = 4
_MAX_FIELD_VALUE = 2**63 - 1


@dataclass(frozen=True)
class KeyRange:
    """Statistics for one key range. ``divisible`` is true if the range has more than one distinct key."""

    number: int
    rows: int
    size: int
    divisible: bool
    first_group: int
    last_group: int


@dataclass(frozen=True)
class Splitters:
    """Sorted range boundaries for a ``key`` column that is a struct of longs. A key's first field is its group.

    A single-field boundary sorts before every key in its group; a longer boundary splits the group.
    """

    key_type: StructType
    boundaries: tuple[tuple[int, ...], ...] = ()

    def range_number(self) -> Column:
        """Return the range number of ``key``: the count of boundaries at or before it, found by binary search."""
        boundaries_json = json.dumps(
            [dict(zip(self.key_type.names, boundary)) for boundary in self.boundaries]
        )
        boundaries = F.from_json(F.lit(boundaries_json), ArrayType(self.key_type))
        steps = [
            1 << bit
            for bit in reversed(range(max(len(self.boundaries), 1).bit_length()))
        ]
        return F.aggregate(
            F.lit(steps),
            F.lit(0),
            lambda acc, step: F.when(
                F.get(boundaries, acc + step - 1) <= F.col("key"), acc + step
            ).otherwise(acc),
        )


def _collect_range_stats(df: DataFrame, splitters: Splitters) -> list[KeyRange]:
    group = F.col("key")[splitters.key_type.names[0]]
    key_hash = F.xxhash64("key")
    stats = df.groupBy(splitters.range_number().alias("number")).agg(
        F.count("*"),
        F.sum("size"),
        F.min(key_hash) != F.max(key_hash),
        F.min(group),
        F.max(group),
    )
    return [KeyRange(*row) for row in sorted(stats.collect())]


def _subdivide_ranges(
    df: DataFrame,
    splitters: Splitters,
    range_ids: list[int],
    target_size: float,
    attempt: int,
) -> Splitters:
    """Add boundaries at the weighted quantiles of the given ranges, sampling rows in proportion to their size.

    A hot key that is oversized on its own gets a boundary on each side, since its neighbours are rarely sampled.
    """
    bytes_per_sample = target_size / _SAMPLES_PER_RANGE
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(attempt), "key"), 11) / 2.0**53
    df = df.withColumn("number", splitters.range_number()).filter(
        f"number IN ({', '.join(map(str, range_ids))})"
    )
    if attempt:
        # Rows with the same key share a hash, so sampling misses a hot key of small rows unless they are summed first.
        df = df.groupBy("key", "number").agg(F.sum("size").alias("size"))
    sample = (
        df.filter(uniform_hash * bytes_per_sample < F.col("size"))
        .groupBy("key", "number")
        .agg(F.sum(F.greatest(F.col("size").cast("double"), F.lit(bytes_per_sample))))
    )
    boundaries = set(splitters.boundaries)
    running_size: dict[int, float] = defaultdict(float)
    for key, range_id, weight in sorted(sample.collect()):
        if weight > _MAX_RANGE_SIZE_FACTOR * target_size:
            boundaries |= {tuple(key), (*key[:-1], min(key[-1] + 1, _MAX_FIELD_VALUE))}
            running_size[range_id] = 0
            continue
        if running_size[range_id] and running_size[range_id] + weight / 2 > target_size:
            boundaries.add(tuple(key) if (key[0],) in boundaries else (key[0],))
            running_size[range_id] = 0
        running_size[range_id] += weight
    return replace(splitters, boundaries=tuple(sorted(boundaries)))


def target_range_size(total_bytes: int, least_ranges: int, range_bytes: int) -> float:
    """Return the range size in bytes that :func:`fit_splitters` targets for an input of ``total_bytes``."""
    return max(
        min(range_bytes, total_bytes / least_ranges),
        total_bytes / max(MAX_RANGES, least_ranges),
    )


def fit_splitters(
    df: DataFrame, least_ranges: int, range_bytes: int
) -> tuple[Splitters, list[KeyRange]]:
    """Fit splitters to ``(key, size)`` rows and return them with exact statistics for each non-empty range.

    The target range size is ``range_bytes``, lowered if that gives fewer than ``least_ranges`` ranges and raised if
    it gives more than :data:`MAX_RANGES`, which bounds the data collected to the driver. Oversized ranges are
    resampled and split again. A key that is oversized on its own is isolated in a range that is not ``divisible``.
    """
    splitters = Splitters(df.schema["key"].dataType)
    ranges = _collect_range_stats(df, splitters)
    target_size = target_range_size(
        sum(stats.size for stats in ranges), least_ranges, range_bytes
    )
    for attempt in range(1 + _SUBDIVISIONS):
        max_size = target_size * (_MAX_RANGE_SIZE_FACTOR if attempt else 1)
        oversized_ids = [
            stats.number
            for stats in ranges
            if stats.size > max_size and stats.divisible
        ]
        if not oversized_ids:
            break
        refined = _subdivide_ranges(df, splitters, oversized_ids, target_size, attempt)
        if refined != splitters:
            splitters, ranges = refined, _collect_range_stats(df, refined)
        elif attempt:
            break
    return splitters, ranges
