"""Joins for skewed data, where a single key or duplicates of a single row may make up a third of a table.

None of them forces a broadcast of a table that grows with the data: Spark broadcasts a side that it knows
to be small, and shuffles otherwise. They differ in how they distribute a hot key across tasks:

* :func:`skew_join` relies on adaptive query execution (AQE), and suits aggregated or deduplicated rows.
* :func:`salted_join` detects hot keys in a sample and salts them, and suits lab and diagnosis rows.
* :func:`window_join` and :func:`span_join` are range joins. They add a time bin to the join key and also salt it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.times import DAY, HOUR, period_number, add_hours
from wardlens.operators.salting import (
    SALT_COLUMN,
    HotKeys,
    with_key_hash_bit,
    salt_join_inputs,
)
from wardlens.sources.scratch import materialize_with_metrics

# Keys with more spans than this are binned by day, to avoid comparing each event with every span.
_MAX_UNBINNED_SPANS = 16


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join whose skewed partitions AQE is always able to split."""
    return (
        with_key_hash_bit(df, keys)
        .join(with_key_hash_bit(lookup, keys), [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread: Column | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join, salting hot keys to split them across tasks. See :func:`salt_join_inputs`."""
    left, right = salt_join_inputs(df, lookup, keys, spread=spread)
    return left.join(right, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def window_join(
    events: DataFrame,
    windows: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    start: str,
    hours: int,
) -> DataFrame:
    """Join events to windows on ``keys`` where ``start <= time <= start + hours``.

    Time is binned by the window length, so each window overlaps two bins. Adding the bin to the join key
    distributes a hot key across partitions and compares each event only with nearby windows.
    """
    bin_size = max(hours, 1) * HOUR
    start_bin = period_number(start, bin_size)
    candidate_pairs = salted_join(
        events.withColumn("_period", period_number(time, bin_size)),
        windows.withColumn("_period", F.explode(F.array(start_bin, start_bin + 1))),
        [*keys, "_period"],
    )
    return candidate_pairs.filter(
        F.col(time).between(F.col(start), add_hours(start, hours))
    ).drop("_period")


def _find_keys_with_many_spans(
    spans: DataFrame, keys: Sequence[str], start_day: Column, end_day: Column
) -> DataFrame:
    """Return keys with more than ``_MAX_UNBINNED_SPANS`` spans, with the days of their earliest and latest bounds."""
    return (
        spans.groupBy(*keys)
        .agg(
            F.count("*").alias("_spans"),
            F.min(F.least(start_day, end_day)).alias("_first_day"),
            F.max(F.greatest(start_day, end_day)).alias("_last_day"),
        )
        .filter(f"_spans > {_MAX_UNBINNED_SPANS}")
        .drop("_spans")
    )


def span_join(
    events: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    start: str,
    end: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join events to spans on ``keys`` where ``start <= time <= end``. A null bound is treated as unbounded.

    Most keys have few spans, so each event is compared with all of them. That would be quadratic for keys with
    many spans, so for those the day is added to the join key and each span is exploded into one row per day.
    Days are clamped to the key's earliest and latest bounds, so unbounded spans produce a finite number of rows.
    The keys that need binning are materialized eagerly, so Spark broadcasts them only if there are few.
    """
    start_day = period_number(start, DAY)
    end_day = period_number(end, DAY)
    keys_to_bin, metrics = materialize_with_metrics(
        _find_keys_with_many_spans(spans, keys, start_day, end_day),
        "crowded",
        keys=F.count("*"),
    )
    first_day = F.expr("coalesce(_first_day, 0)")
    last_day = F.expr("coalesce(_last_day, 0)")

    def clamp_day(day: Column) -> Column:
        return F.least(F.greatest(day, first_day), last_day)

    def with_day_bin(df: DataFrame, day: Column) -> DataFrame:
        if not metrics["keys"]:
            return df.withColumn("_day", F.lit(0))
        return (
            salted_join(df, keys_to_bin, keys, "left")
            .withColumn("_day", day)
            .drop("_first_day", "_last_day")
        )

    left = with_day_bin(events, clamp_day(period_number(time, DAY)))
    right = with_day_bin(
        spans,
        F.explode(
            F.sequence(clamp_day(start_day), clamp_day(F.coalesce(end_day, last_day)))
        ),
    )
    day_keys = [*keys, "_day"]
    left, right = salt_join_inputs(left, right, day_keys if hot is None else keys, hot)
    conditions = [f"event.{key} = span.{key}" for key in (*day_keys, SALT_COLUMN)]
    conditions += [
        f"coalesce({start} <= {time}, true)",
        f"coalesce({time} <= {end}, true)",
    ]
    joined = left.alias("event").join(
        right.alias("span"), F.expr(" AND ".join(conditions)), how
    )
    return joined.select(
        *(f"event.{name}" for name in events.columns),
        *(f"span.{name}" for name in spans.columns if name not in keys),
    )
