"""Approximate aggregations and sampling."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import estimates
from wardlens.operators.questions import critical_codes
from wardlens.sources.silver import Silver


def approx_lab_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles for each scored lab test."""
    return estimates.monthly_quantiles(Silver(spark, data_dir).scored_labs)


def approx_alerted_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct patients with alerts, by month and component and in total."""
    return estimates.estimate_alerted_patients(Silver(spark, data_dir).scored_labs)


def approx_profile_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each critically ill patient, estimate how many others share an infection code with them."""
    return estimates.estimate_profile_partners(
        critical_codes(Silver(spark, data_dir).evidence)
    )


def cohort_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Return a reproducible random sample of ICU patients, for testing changes on a small cohort."""
    return estimates.patient_histories(
        estimates.sample_patients(Silver(spark, data_dir).screened_stays, fraction)
    )
