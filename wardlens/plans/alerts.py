"""Alerts on individual lab results."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import alerts
from wardlens.operators.star import dim_admission
from wardlens.sources.outbox import Outbox
from wardlens.sources.scratch import scratch_folder
from wardlens.sources.silver import Silver


def alert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lab results that score 2 or more, enriched with admission details."""
    silver = Silver(spark, data_dir)
    return alerts.alert_rows(silver.scored_labs, dim_admission(silver.cohort))


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 alerts with the highest lab ids."""
    silver = Silver(spark, data_dir)
    return alerts.latest_alerts(silver.scored_labs, dim_admission(silver.cohort))


def infection_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for admissions with an infection diagnosis."""
    silver = Silver(spark, data_dir)
    return alerts.infection_alerts(
        silver.scored_labs, dim_admission(silver.cohort), silver.infections
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each admission's alerts into episodes with at most one day between consecutive alerts."""
    return alerts.alert_episodes(
        alerts.filter_alerting_labs(Silver(spark, data_dir).scored_labs)
    )


def alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a chat payload for every alert to a scratch outbox, and read the payloads back."""
    return (
        Outbox(spark, scratch_folder(spark, "outbox"))
        .post(alert_rows(spark, data_dir))
        .drop("posting")
    )
