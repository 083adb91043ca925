"""Query plans for the star schema."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.jobs.gold import build_star
from wardlens.operators import star
from wardlens.sources.scratch import scratch_folder
from wardlens.sources.silver import Silver


def dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension table of patients with an ICU stay."""
    return star.dim_patient(Silver(spark, data_dir).cohort)


def dim_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension table of admissions with an ICU stay."""
    return star.dim_admission(Silver(spark, data_dir).cohort)


def dim_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension table of ICU stays."""
    return star.dim_stay(Silver(spark, data_dir).cohort)


def dim_lab_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension table of scored lab items."""
    return star.dim_lab_component(Silver(spark, data_dir).labs)


def nearest_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each scored lab id to the stay in the same admission with the closest start time."""
    silver = Silver(spark, data_dir)
    return star.nearest_stay(silver.scored_labs, silver.stays)


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four dimension tables and the fact table to a scratch folder, and return the fact table."""
    return build_star(spark, data_dir, scratch_folder(spark, "gold"))
