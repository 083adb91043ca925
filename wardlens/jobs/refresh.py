"""Recurring refresh jobs, triggered by cron or any other external scheduler."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wardlens.jobs.gold import STAY_VIEW, build_star
from wardlens.jobs.publishing import publish_warehouse
from wardlens.operators.alerts import latest_alerts
from wardlens.operators.cleaning import clean_labs
from wardlens.sources.bronze import Bronze
from wardlens.sources.outbox import Outbox
from wardlens.sources.tables import Layer

log = logging.getLogger(__name__)


def refresh_all(
    spark: SparkSession,
    folder: str,
    warehouse_root: str,
    database: str = "wardlens",
    multiline: bool = True,
) -> DataFrame:
    """Process delivered CSV files through ``bronze``, ``silver`` and ``gold`` under one root, and publish the tables.

    Returns the stay view. Rerun to resume after an interruption: no file is loaded twice, and every downstream
    step replaces its tables.
    """
    bronze = Bronze(spark, f"{warehouse_root}/bronze")
    bronze.load(folder, multiline=multiline)
    publish_warehouse(spark, bronze.root, warehouse_root, database)
    return spark.table(f"{database}.{STAY_VIEW}")


def refresh_and_alert(
    labevents: DataFrame, silver_root: str, gold_root: str, outbox_root: str | None
) -> DataFrame | None:
    """Run the 15-minute job once: rebuild the cleaned labs and the star schema, then post the latest alerts.

    The cohort stored in the silver layer is reused unchanged. Returns the posted alerts, or None if no outbox
    is set. The job is stateless, so an alert is reposted for as long as it is among the latest;
    :class:`wardlens.streaming.alerts.AlertStream` posts each alert once.
    """
    spark = labevents.sparkSession
    Layer(spark, silver_root).table("labevents_sofa_clean").replace(
        clean_labs(labevents)
    )
    facts = build_star(spark, silver_root, gold_root)
    if not outbox_root:
        log.warning("tables refreshed, but no alerts posted because no outbox is set")
        return None

    gold = Layer(spark, gold_root)
    alerts = gold.table("latest_alerts").replace(
        latest_alerts(facts, gold.read("dim_admission"))
    )
    Outbox(spark, outbox_root).post(alerts)
    return alerts
