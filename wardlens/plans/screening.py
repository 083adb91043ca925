"""SOFA scoring and sepsis screening."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.jobs.gold import build_screening
from wardlens.operators import screening, timelines
from wardlens.operators.common import max_per_key
from wardlens.schemas import STAY_KEY
from wardlens.sources.scratch import scratch_folder
from wardlens.sources.silver import Silver


def score_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid creatinine, bilirubin, platelet and oxygen result from 0 to 4."""
    return Silver(spark, data_dir).scored_labs.select(screening.SCORED_LAB_COLUMNS)


def worst_component_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission's worst renal, liver, coagulation and respiratory scores."""
    return screening.worst_component_scores(Silver(spark, data_dir).scored_labs)


def infected_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions with an infection diagnosis."""
    return screening.infected_admissions(Silver(spark, data_dir).infections)


def sofa_stay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort row with its admission's worst component scores and their total."""
    silver = Silver(spark, data_dir)
    return screening.stay_summary(silver.cohort, silver.scored_labs)


def sepsis_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ICU stays to a scratch directory, flagging those with an infection and a total score of 2 or more."""
    return build_screening(spark, data_dir, scratch_folder(spark, "gold"))


def labs_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cohort row to the scored labs from the first 24 hours of its stay."""
    silver = Silver(spark, data_dir)
    return screening.labs_in_window(silver.cohort, silver.scored_labs)


def first_day_sofa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's worst scores in its first 24 hours, and whether they qualify it as a sepsis candidate."""
    silver = Silver(spark, data_dir)
    return screening.first_day_scores(
        silver.stays, silver.infections, silver.scored_labs
    )


def daily_sofa_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's score per ICU day."""
    silver = Silver(spark, data_dir)
    stays = max_per_key(silver.stays, STAY_KEY, ["intime", "outtime"])
    return timelines.daily_trajectory(stays, silver.scored_labs)


def sofa_rise_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each infected admission's score first rises by at least 2 points."""
    silver = Silver(spark, data_dir)
    return timelines.find_score_rise_onsets(silver.scored_labs, silver.infections)
