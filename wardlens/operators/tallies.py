"""Detect duplicate integer ids by grouping on blocks of consecutive ids instead of individual ids.

A block's per-id counts are packed into one long as 3-bit counters, so it needs little more aggregation state than one id.
Memory use and shuffle size drop as more ids in a partition share a block. Correctness does not depend on this locality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OFFSET_BITS = 4
_BLOCK_SIZE = 1 << _OFFSET_BITS


def block_id(id_column: str) -> Column:
    return F.shiftright(id_column, _OFFSET_BITS)


def packed_id_counts(id_column: str) -> Column:
    """Return an aggregate that packs a block's per-id counts into one long. It is null if the sum overflows."""
    return F.expr(f"try_sum(shiftleft(1L, 3 * int({id_column} & {_BLOCK_SIZE - 1})))")


def duplicate_offset_mask() -> Column:
    """Return a bitmask of possible duplicate ids from a block's packed counts (``tally``) and row ``count``.

    An id that occurs eight or more times overflows its counter, so the counters no longer sum to the row count.
    The whole block is then flagged, so an exact check must follow. False positives cost time, but no rows are lost.
    """
    count_exprs = [
        f"(shiftright(tally, {3 * offset}) & 7)" for offset in range(_BLOCK_SIZE)
    ]
    bit_exprs = [
        f"if({count_expr} > 1, {1 << offset}, 0)"
        for offset, count_expr in enumerate(count_exprs)
    ]
    return F.expr(
        f"if({' + '.join(count_exprs)} = count, {' + '.join(bit_exprs)}, {(1 << _BLOCK_SIZE) - 1})"
    )


def explode_masked_ids(blocks: DataFrame, id_column: str) -> DataFrame:
    """Explode each ``block`` into one row per id flagged in its ``places`` bitmask."""
    flagged_offsets = blocks.withColumn(
        "place", F.explode(F.lit(list(range(_BLOCK_SIZE))))
    ).filter("getbit(places, place) = 1")
    return flagged_offsets.selectExpr(
        f"shiftleft(block, {_OFFSET_BITS}) + place AS {id_column}"
    )
