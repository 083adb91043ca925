"""Cohort queries on the relational tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.jobs.comparison import filter_evidence_by_subjects
from wardlens.operators import questions
from wardlens.sources.silver import Silver


def sepsis_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return infected stays whose lab scores in the first 24 hours total 2 or more."""
    return questions.sepsis_24h(Silver(spark, data_dir).evidence)


def shared_critical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count critically ill patients who share an infection code with another such patient with a lower id."""
    return questions.shared_critical_profile(Silver(spark, data_dir).evidence)


def missing_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ICU patients who have an infected admission with no scored labs."""
    return questions.missing_labs(Silver(spark, data_dir).evidence).selectExpr(
        "untested_patients AS missing_labs"
    )


def lab_stats_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lab count and mean score for ICU admissions, by gender."""
    return questions.lab_stats(Silver(spark, data_dir).evidence).orderBy(
        F.asc_nulls_last("gender")
    )


def subject_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign up to 5,000 ICU patients to nested trial cohorts."""
    return questions.subject_pool(Silver(spark, data_dir).stays)


def restrict_to_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort rows for each named patient list."""
    silver = Silver(spark, data_dir)
    return questions.restrict_to_lists(
        silver.cohort, silver.bronze.read("patient_lists")
    ).select(
        "list_name",
        "subject_id",
        "hadm_id",
        "stay_id",
        "gender",
        "anchor_age",
        "admission_type",
        "first_careunit",
        "intime",
        "outtime",
    )


def patient_list_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the results of the four cohort queries for each named patient list."""
    silver = Silver(spark, data_dir)
    members = silver.bronze.read("patient_lists").distinct()
    report = questions.answers_by_group(
        filter_evidence_by_subjects(silver.evidence, members), members, "list_name"
    )
    return report.withColumnRenamed("untested_patients", "missing_labs").drop(
        "untested_infections"
    )
