"""Queries for the cleaned (silver) tables."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.jobs.silver import build_silver
from wardlens.sources.scratch import scratch_folder
from wardlens.sources.silver import Silver


def patients_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients with a non-null id, dropping exact duplicates."""
    return Silver(spark, data_dir).read("patients_clean")


def admissions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve analytic columns of admissions with both ids non-null, dropping exact duplicates."""
    return Silver(spark, data_dir).read("admissions_clean")


def icustays_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ICU stays with all three ids non-null, dropping exact duplicates."""
    return Silver(spark, data_dir).stays


def diagnoses_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnosis records for known admissions, with their dictionary titles."""
    return Silver(spark, data_dir).read("diagnoses_clean")


def infection_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnosis records whose title suggests an infection."""
    return Silver(spark, data_dir).infections


def sofa_labs_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid results of the four scored lab tests, labelled with their SOFA component."""
    return Silver(spark, data_dir).labs


def icu_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ICU stays enriched with patient and admission details."""
    return Silver(spark, data_dir).cohort


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven cleaned tables to a scratch directory and return their data quality check results."""
    return build_silver(spark, data_dir, scratch_folder(spark, "silver"))
