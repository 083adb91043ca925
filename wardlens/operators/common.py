"""DataFrame helpers shared across operators."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, with its types and text length metadata. Missing columns become null."""
    existing_cols = {name.lower() for name in df.columns}
    return df.select(
        *(
            (F.col(field.name) if field.name in existing_cols else F.lit(None))
            .cast(field.dataType)
            .alias(field.name, metadata=field.metadata)
            for field in schema
        )
    )


def max_per_key(df: DataFrame, key_cols: list[str], value_cols: list[str]) -> DataFrame:
    """Return one row per key with the maximum non-null value of each column in ``value_cols``.

    Columns are aggregated independently, so a row may combine values from conflicting versions. The result does not
    depend on row order.
    """
    return df.groupBy(key_cols).agg(
        *(F.expr(f"max({name}) AS {name}") for name in value_cols)
    )
