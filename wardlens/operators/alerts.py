"""Alerts on individual lab results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.times import HOUR, period_number, add_hours
from wardlens.operators.joins import salted_join, skew_join
from wardlens.operators.screening import infected_admissions
from wardlens.rules import ALERTS_PER_RUN, ALERT_SCORE
from wardlens.schemas import ADMISSION_KEY

ALERT_COLUMNS = [
    "labevent_id",
    "subject_id",
    "sofa_score",
    "admission_location",
    "admission_type",
    "component",
]


def filter_alerting_labs(labs: DataFrame, min_score: int = ALERT_SCORE) -> DataFrame:
    """Return the scored labs or fact rows whose SOFA score meets the alert threshold."""
    return labs.filter(F.col("sofa_score") >= min_score)


def admission_details(dim_admission: DataFrame) -> DataFrame:
    """Select admission location and type. The dimension covers only ICU admissions, so other alerts get nulls."""
    return dim_admission.select("hadm_id", "admission_location", "admission_type")


def _select_alert_columns(enriched_labs: DataFrame) -> DataFrame:
    return enriched_labs.withColumnRenamed("sofa_component", "component").select(
        ALERT_COLUMNS
    )


def alert_rows(
    labs: DataFrame, dim_admission: DataFrame, min_score: int = ALERT_SCORE
) -> DataFrame:
    """Build one alert per lab row that scores at least ``min_score``, regardless of infection status."""
    alerting_labs = filter_alerting_labs(labs, min_score)
    return _select_alert_columns(
        salted_join(
            alerting_labs, admission_details(dim_admission), ["hadm_id"], "left"
        )
    )


def infection_alerts(
    labs: DataFrame, dim_admission: DataFrame, infections: DataFrame
) -> DataFrame:
    """Return the alerts for admissions that also have an infection diagnosis."""
    infected = skew_join(
        infected_admissions(infections),
        admission_details(dim_admission),
        ["hadm_id"],
        "left",
    )
    return _select_alert_columns(
        salted_join(filter_alerting_labs(labs), infected, ADMISSION_KEY)
    )


def latest_alerts(
    labs: DataFrame, dim_admission: DataFrame, limit: int = ALERTS_PER_RUN
) -> DataFrame:
    """Return the ``limit`` alerts with the highest lab event ids, in deterministic order.

    The top ids are selected first so that only their rows are joined to the admissions.
    """
    alerting_labs = filter_alerting_labs(labs)
    top_ids = (
        alerting_labs.select("labevent_id").orderBy(F.desc("labevent_id")).limit(limit)
    )
    candidates = alerting_labs.join(F.broadcast(top_ids), "labevent_id", "left_semi")
    alerts = _select_alert_columns(
        skew_join(candidates, admission_details(dim_admission), ["hadm_id"], "left")
    )
    tie_breakers = map(
        F.asc_nulls_last,
        ["subject_id", "component", "admission_type", "admission_location"],
    )
    return alerts.orderBy(
        F.desc("labevent_id"), F.desc("sofa_score"), *tie_breakers
    ).limit(limit)


def alert_episodes(alerts: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Sessionize each admission's alerting labs into episodes separated by gaps longer than ``gap_hours``.

    Alerts are bucketed into periods of ``gap_hours``, and alerts in the same period always share an episode. The window
    therefore runs over one row per period regardless of alert volume; individual alerts are only joined and counted.
    """
    period_key = [*ADMISSION_KEY, "period"]
    alerts = alerts.withColumn("period", period_number("charttime", gap_hours * HOUR))
    periods = alerts.groupBy(period_key).agg(
        F.min("charttime").alias("first"), F.max("charttime").alias("last")
    )
    lab_scores = alerts.groupBy(*period_key, "labevent_id").agg(
        F.max("sofa_score").alias("sofa_score")
    )

    admission_window = Window.partitionBy(ADMISSION_KEY).orderBy("period")
    continues_episode = F.col("first") <= F.lag(add_hours("last", gap_hours)).over(
        admission_window
    )
    starts = periods.withColumn(
        "start", F.when(continues_episode, None).otherwise(F.col("first"))
    )
    episodes = starts.select(
        *period_key,
        "last",
        F.max("start").over(admission_window).alias("episode_start")
    )
    return (
        skew_join(lab_scores, episodes, period_key)
        .groupBy(*ADMISSION_KEY, "episode_start")
        .agg(
            F.max("last").alias("episode_end"),
            F.count_distinct("labevent_id").alias("alert_count"),
            F.max("sofa_score").alias("peak_score"),
        )
    )
