"""Scoring lab results and screening ICU stays for possible sepsis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.scoring import sofa_score, total_score, worst_scores
from wardlens.operators.joins import skew_join, window_join
from wardlens.rules import (
    COMPONENTS,
    FIRST_DAY_HOURS,
    SCORE_COLUMNS,
    SEPSIS_SCORE,
    Component,
)
from wardlens.schemas import ADMISSION_KEY, STAY_KEY

SCORED_LAB_COLUMNS = [
    "labevent_id",
    "subject_id",
    "hadm_id",
    "itemid",
    "sofa_component",
    "charttime",
    "valuenum",
    "valueuom",
    "flag",
    "sofa_score",
]
SCORES = [*SCORE_COLUMNS, "total_sofa_score"]
FLAGS = ["infection_flag", "sepsis_candidate_flag"]


def score_labs(
    labs: DataFrame, components: Sequence[Component] = COMPONENTS
) -> DataFrame:
    """Filter cleaned labs to those with an id and a value, and add ``sofa_score`` (0 to 4). Units are ignored."""
    valid_labs = labs.filter("labevent_id IS NOT NULL AND valuenum IS NOT NULL")
    return valid_labs.withColumn(
        "sofa_score", sofa_score("sofa_component", "valuenum", components)
    )


def worst_component_scores(
    labs: DataFrame, by: Sequence[str] = ADMISSION_KEY
) -> DataFrame:
    """Return each component's maximum score per group (admission by default), or null if it was never measured."""
    return labs.groupBy(*by).agg(*worst_scores())


def infected_admissions(infections: DataFrame) -> DataFrame:
    """Return the distinct (patient, admission) keys that have an infection diagnosis."""
    return infections.select(ADMISSION_KEY).distinct()


def with_admission_scores(stays: DataFrame, labs: DataFrame) -> DataFrame:
    """Add the maximum component scores over each row's entire admission, and ``total_sofa_score``."""
    scored_stays = skew_join(stays, worst_component_scores(labs), ADMISSION_KEY, "left")
    return scored_stays.withColumn("total_sofa_score", total_score())


def with_infection_flag(stays: DataFrame, infections: DataFrame) -> DataFrame:
    """Add ``infection_flag``: 1 if the row's admission has an infection diagnosis, else 0."""
    infection_flags = infected_admissions(infections).withColumn(
        "infection_flag", F.lit(1)
    )
    return skew_join(stays, infection_flags, ADMISSION_KEY, "left").fillna(
        0, "infection_flag"
    )


def with_sepsis_flags(
    stays: DataFrame,
    infections: DataFrame,
    score_column: str = "total_sofa_score",
    threshold: int = SEPSIS_SCORE,
) -> DataFrame:
    """Add ``infection_flag``, and ``sepsis_candidate_flag`` for infected rows whose score reaches the threshold."""
    is_candidate = F.expr(f"int(infection_flag = 1 AND {score_column} >= {threshold})")
    return with_infection_flag(stays, infections).withColumn(
        "sepsis_candidate_flag", is_candidate
    )


def stay_summary(cohort: DataFrame, labs: DataFrame) -> DataFrame:
    """Return the scores for each cohort row. No time window applies, so stays in the same admission share scores."""
    return with_admission_scores(cohort.select(STAY_KEY), labs)


def sepsis_candidates(
    summary: DataFrame, cohort: DataFrame, infections: DataFrame
) -> DataFrame:
    """Return the screening result for every stay, with its timestamps and care units.

    Each summary row joins to every cohort row for its stay, so a stay with k conflicting versions
    fans out to k * k rows. :func:`wardlens.operators.dashboards.stay_view` has exactly one row per stay.
    """
    detail_columns = ["intime", "outtime", "first_careunit", "last_careunit"]
    return (
        with_sepsis_flags(summary, infections)
        .join(cohort.select(*STAY_KEY, *detail_columns), STAY_KEY)
        .select(*STAY_KEY, *detail_columns, *SCORES, *FLAGS)
    )


def labs_in_window(
    stays: DataFrame, labs: DataFrame, hours: int = FIRST_DAY_HOURS
) -> DataFrame:
    """Join each stay row to its admission's scored labs drawn up to ``hours`` after ``intime`` (bounds inclusive)."""
    stay_columns = [*STAY_KEY, "intime"]
    lab_columns = [
        "labevent_id",
        "charttime",
        "sofa_component",
        "valuenum",
        "sofa_score",
    ]
    windowed_labs = window_join(
        labs.select("hadm_id", *lab_columns),
        stays.select(stay_columns),
        ["hadm_id"],
        time="charttime",
        start="intime",
        hours=hours,
    )
    return windowed_labs.select(*stay_columns, *lab_columns)


def first_day_scores(
    stays: DataFrame, infections: DataFrame, labs: DataFrame
) -> DataFrame:
    """Compute each stay's standard first-day score from the worst component scores within 24 hours of ICU admission."""
    max_scores = worst_component_scores(
        labs_in_window(stays.select(*STAY_KEY, "intime").distinct(), labs), STAY_KEY
    )
    scored_stays = stays.select(STAY_KEY).distinct().join(max_scores, STAY_KEY, "left")
    return (
        with_sepsis_flags(
            scored_stays.withColumn("first_day_score", total_score()),
            infections,
            "first_day_score",
        )
        .withColumnRenamed("sepsis_candidate_flag", "early_candidate_flag")
        .drop("infection_flag")
    )
