"""Partitioning of arbitrarily large groups into tiles that a single task can compare in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.operators.joins import salted_join
from wardlens.sources.scratch import Workspace

TILE_COLUMNS = ["query_block", "member_block"]


def assign_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    weight: Column,
    work: Workspace,
) -> DataFrame:
    """Add :data:`TILE_COLUMNS` so each query (``is_query``) shares exactly one tile with each member of its group.

    Each group's queries and members are hash-partitioned by ``id_col`` into blocks whose ``weight`` sums to about 1.
    Each row is replicated once per block of the opposite side. Groups with no queries or no members are dropped.
    """
    is_query = F.col("is_query")
    block_counts = df.groupBy(*group_cols).agg(
        F.ceil(F.sum(F.when(is_query, weight))).alias("query_blocks"),
        F.ceil(F.sum(F.when(~is_query, weight))).alias("member_blocks"),
    )
    with_counts = salted_join(
        df, work.table(block_counts.dropna()), group_cols, spread=F.xxhash64(id_col)
    )
    own_block = F.pmod(
        F.hash(id_col),
        F.when(is_query, F.col("query_blocks")).otherwise(F.col("member_blocks")),
    )
    other_blocks = F.sequence(
        F.lit(0),
        F.when(is_query, F.col("member_blocks")).otherwise(F.col("query_blocks")) - 1,
    )
    return with_counts.withColumn("other", F.explode(other_blocks)).select(
        *df.columns,
        F.when(is_query, own_block).otherwise(F.col("other")).alias("query_block"),
        F.when(is_query, F.col("other")).otherwise(own_block).alias("member_block"),
    )
