"""Job that rebuilds the silver layer."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardlens.jobs.checks import DataQualityError
from wardlens.operators.common import conform_to_schema
from wardlens.operators.quality import table_profiles
from wardlens.sources.bronze import Bronze
from wardlens.sources.silver import (
    BASE_TABLES,
    DERIVED_TABLES,
    SILVER_TABLES,
    TableDefinitions,
)
from wardlens.sources.tables import Layer


def build_silver(
    spark: SparkSession,
    bronze_root: str,
    silver_root: str,
    appended: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Overwrite the seven silver tables, then validate the stored data.

    ``appended`` maps bronze table names to extra rows, so rows can be added without copying a read-only source.

    Returns the row, patient and null key counts of each table, which are also written to the ``validation``
    table. Raises DataQualityError if a table has a null key or its row count differs from the number of rows written.
    """
    bronze, silver, appended = (
        Bronze(spark, bronze_root),
        Layer(spark, silver_root),
        appended or {},
    )
    if unused_tables := appended.keys() - {
        table for _, inputs in BASE_TABLES.values() for table in inputs
    }:
        raise ValueError(f"no cleaned table is made from {sorted(unused_tables)}")
    observations = {name: Observation() for name in SILVER_TABLES}

    def read_bronze(table: str) -> DataFrame:
        df = bronze.read(table)
        return (
            df.unionByName(conform_to_schema(appended[table], df.schema))
            if table in appended
            else df
        )

    def write_tables(
        definitions: TableDefinitions, read: Callable[[str], DataFrame]
    ) -> dict[str, DataFrame]:
        tables = {
            name: transform(*map(read, inputs)).observe(
                observations[name], F.count("*").alias("rows")
            )
            for name, (transform, inputs) in definitions.items()
        }
        return silver.replace(**tables)

    silver_tables = write_tables(BASE_TABLES, read_bronze)
    silver_tables |= write_tables(DERIVED_TABLES, silver_tables.get)

    validation_df = silver.table("validation").replace(table_profiles(silver_tables))
    for profile in validation_df.collect():
        expected_count = observations[profile.table_name.lower()].get["rows"]
        if profile.row_count != expected_count:
            raise DataQualityError(
                f"{profile.table_name} holds {profile.row_count} of the {expected_count} rows written"
            )
        if profile.null_key_rows:
            raise DataQualityError(
                f"{profile.table_name} holds {profile.null_key_rows} rows without a key"
            )
    return validation_df
