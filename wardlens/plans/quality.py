"""Data quality reports on staged files, raw tables and cleaned tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators import quality
from wardlens.sources.bronze import Bronze
from wardlens.sources.delivery import check_headers, rejected_records
from wardlens.sources.scratch import scratch_folder
from wardlens.sources.silver import Silver
from wardlens.sources.tables import Table


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each staged file's header matches its target table."""
    return check_headers(Bronze(spark, data_dir).read("stage_lines"))


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staged records rejected by the loader to a quarantine table in a scratch directory."""
    rejects = rejected_records(Bronze(spark, data_dir).read("stage_lines"))
    return Table(spark, scratch_folder(spark, "quarantine")).replace(rejects)


def validate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the eight raw tables and the four core cleaned tables."""
    silver = Silver(spark, data_dir)
    silver_table_names = (
        "patients_clean",
        "admissions_clean",
        "icustays_clean",
        "diagnoses_clean",
    )
    layers = {
        "bronze": silver.bronze.read_all(),
        "silver": {name: silver.read(name) for name in silver_table_names},
    }
    return quality.union_by_name(
        quality.row_counts(tables).select(
            "table_name", F.lit(layer).alias("layer"), "row_count"
        )
        for layer, tables in layers.items()
    )


def null_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null patient, admission and stay ids before and after cleaning."""
    silver = Silver(spark, data_dir)
    layers = {
        "bronze": map(silver.bronze.read, ("patients", "admissions", "icustays")),
        "silver": map(
            silver.read, ("patients_clean", "admissions_clean", "icustays_clean")
        ),
    }
    return quality.union_by_name(
        quality.null_key_counts(*tables).select(F.lit(layer).alias("layer"), "*")
        for layer, tables in layers.items()
    )


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids that violate unique keys in the raw tables."""
    return quality.key_violations(Bronze(spark, data_dir).read_all(quality.UNIQUE_KEYS))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows whose foreign key references a missing patient, admission or dictionary entry."""
    table_names = {
        table for child, parent, _ in quality.FOREIGN_KEYS for table in (child, parent)
    }
    return quality.orphan_report(Bronze(spark, data_dir).read_all(table_names))


def lab_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down raw lab rows by outcome: dropped (by reason), or scored inside or outside the ICU."""
    silver = Silver(spark, data_dir)
    return quality.lab_funnel(silver.bronze.read("labevents"), silver.stays)


def lab_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the units of measure for each scored item and the alerts raised per unit."""
    silver = Silver(spark, data_dir)
    return quality.unit_audit(silver.scored_labs, silver.bronze.read("d_labitems"))
