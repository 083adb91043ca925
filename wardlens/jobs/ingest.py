"""Ingest delivered files into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.common import conform_to_schema, union_by_name
from wardlens.operators.quality import row_counts
from wardlens.schemas import LABEVENTS
from wardlens.sources.bronze import Bronze
from wardlens.sources.tables import Table


def load_delivery(
    spark: SparkSession, folder: str, bronze_root: str, multiline: bool = True
) -> DataFrame:
    """Append a folder's new CSV files to the eight raw tables, quarantining bad records.

    Returns each table's cumulative loaded and rejected record counts, and its current row count.
    """
    bronze = Bronze(spark, bronze_root)
    bronze.load(folder, multiline=multiline)
    count_columns = ["loaded_rows", "rejected_rows"]
    load_totals = (
        bronze.receipts()
        .groupBy("tbl")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    table_counts = row_counts(bronze.read_all()).withColumnRenamed("table_name", "tbl")
    return (
        table_counts.join(load_totals, "tbl", "left")
        .fillna(0)
        .select("tbl", *count_columns, "row_count")
    )


def unify_lab_layouts(target: Table, **layouts: DataFrame) -> DataFrame:
    """Conform lab DataFrames to the current schema and write their union, tagging each row with ``source_layout``."""
    conformed = (
        conform_to_schema(df, LABEVENTS).withColumn("source_layout", F.lit(name))
        for name, df in layouts.items()
    )
    return target.replace(union_by_name(conformed))
