"""Hot key detection and salting for skewed joins."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.session import large_input_bytes, shuffle_partitions

SALT_COLUMN = "_route"
SALT_COUNT_COLUMN = "_pieces"

# Maps each hot key's hash to its number of salt buckets.
HotKeys = dict[int, int]

_SAMPLED_BYTES_PER_PARTITION = 32 << 10
_HOT_KEY_PARTITION_FRACTION = 0.5  # fraction of an average shuffle partition


def input_bytes(df: DataFrame) -> int | None:
    """Return the size of the files and cached data that a plan reads, or None if it is unknown."""
    leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
    size = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return size if size < 2**63 - 1 else None


def is_large(df: DataFrame) -> bool:
    """Return whether a batch input is large enough to justify an extra pass. Unknown sizes count as large."""
    size = 0 if df.isStreaming else input_bytes(df)
    return size is None or size > large_input_bytes(df.sparkSession)


def _is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether the lookup's estimated size is within Spark's auto-broadcast join threshold."""
    plan = lookup._jdf.queryExecution().optimizedPlan()
    return (
        int(str(plan.stats().sizeInBytes())) <= plan.conf().autoBroadcastJoinThreshold()
    )


def sample_fraction(df: DataFrame) -> float:
    """Return the sampling fraction needed to detect hot keys."""
    return min(
        1.0,
        shuffle_partitions(df.sparkSession)
        * _SAMPLED_BYTES_PER_PARTITION
        / (input_bytes(df) or 1),
    )


def hot_key_threshold(spark: SparkSession, total: int) -> float:
    """Return the row count above which a key is hot, given ``total`` input rows."""
    return _HOT_KEY_PARTITION_FRACTION * total / shuffle_partitions(spark)


def find_hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], total: int | None = None
) -> HotKeys:
    """Find keys that each exceed half a shuffle partition, given partial ``count``s of the input or of a sample.

    There are at most twice as many hot keys as partitions, which bounds the rows collected to the driver.
    If the counts omit rare keys, pass the ``total`` row count.
    """
    num_partitions = shuffle_partitions(counts.sparkSession)
    # The rollup adds a grand total row with a null hash, which sorts first.
    totals = (
        counts.select(F.xxhash64(*keys).alias("hash"), "count")
        .rollup("hash")
        .agg(F.sum("count").alias("count"))
    )
    top_counts = totals.orderBy(F.desc("count"), "hash").take(2 * num_partitions + 1)
    fill_ratios = {
        key: num_partitions * count / (total or top_counts[0]["count"])
        for key, count in top_counts[1:]
    }
    return {
        key: math.ceil(4 * ratio)
        for key, ratio in fill_ratios.items()
        if ratio > _HOT_KEY_PARTITION_FRACTION
    }


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Run :func:`find_hot_keys_from_counts` on a sample of the input."""
    return find_hot_keys_from_counts(
        df.select(*keys, F.lit(1).alias("count")).sample(sample_fraction(df), seed=0),
        keys,
    )


def with_salt_count(df: DataFrame, keys: Sequence[str], hot_keys: HotKeys) -> DataFrame:
    """Add :data:`SALT_COUNT_COLUMN`, the number of salt buckets for each row's key (1 unless the key is hot)."""
    hot_keys_json = F.lit(
        json.dumps(
            [
                {"_hash": key, SALT_COUNT_COLUMN: count}
                for key, count in hot_keys.items()
            ]
        )
    )
    entries = F.inline(
        F.from_json(
            hot_keys_json, f"array<struct<_hash: long, {SALT_COUNT_COLUMN}: int>>"
        )
    )
    salt_counts = F.broadcast(df.sparkSession.range(1, numPartitions=1).select(entries))
    return (
        df.join(salt_counts, F.xxhash64(*keys) == F.col("_hash"), "left")
        .drop("_hash")
        .fillna(1, SALT_COUNT_COLUMN)
    )


def with_key_hash_bit(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add one bit of the key hash as an extra join key, :data:`SALT_COLUMN`.

    Spark splits a skewed partition across tasks only if both sides come directly from a shuffle and no
    downstream step relies on the join's partitioning. Grouping by the join keys before or after the join
    prevents that, leaving the hot key on one task. The extra key does not change the result, but gives the join
    its own partitioning. Using the full hash would add eight incompressible bytes to every shuffled row.
    """
    return df.withColumn(SALT_COLUMN, F.xxhash64(*keys).bitwiseAND(1))


def salt_join_inputs(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None = None,
    spread: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add :data:`SALT_COLUMN` to both sides. Hot key rows get one salt each, and lookup rows are replicated per salt.

    Adaptive query execution detects skew from compressed sizes, so it misses large numbers of identical rows; on
    wide shuffles it may see only average sizes. Unless ``hot_keys`` is given, a large input that has to be
    shuffled is therefore sampled eagerly. The sample affects only performance, never the result.

    The salt is derived from the integer column ``spread``. The default, the row's partition id, also distributes
    identical rows and is stable across task retries, but it blocks predicate pushdown.
    """
    if hot_keys is None:
        hot_keys = (
            find_hot_keys(df, keys)
            if is_large(df) and not _is_broadcastable(lookup)
            else {}
        )
    if not hot_keys:
        return with_key_hash_bit(df, keys), with_key_hash_bit(lookup, keys)

    # A non-nullable salt gets no null filter in an inner join, which can then reuse a left join's shuffle.
    salt = F.coalesce(
        F.pmod(
            F.spark_partition_id() if spread is None else spread,
            F.col(SALT_COUNT_COLUMN),
        ),
        F.lit(0),
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col(SALT_COUNT_COLUMN) - 1))
    return (
        with_salt_count(df, keys, hot_keys)
        .withColumn(SALT_COLUMN, salt)
        .drop(SALT_COUNT_COLUMN),
        with_salt_count(lookup, keys, hot_keys)
        .withColumn(SALT_COLUMN, all_salts)
        .drop(SALT_COUNT_COLUMN),
    )
