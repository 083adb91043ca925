"""The stay and lab dashboard views, and the metrics aggregated from the stay view."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.operators.common import max_per_key
from wardlens.operators.joins import skew_join
from wardlens.operators.screening import with_admission_scores, with_sepsis_flags
from wardlens.operators.star import FACT_MEASURES, Dimensions, with_nearest_stay
from wardlens.schemas import ADMISSION_KEY, DIAGNOSIS_KEY, STAY_KEY

STAY_ATTRIBUTES = [
    "intime",
    "outtime",
    "first_careunit",
    "last_careunit",
    "los",
    "gender",
    "anchor_age",
    "race",
    "admission_type",
    "insurance",
]
_PATIENT_DETAILS = ["gender", "anchor_age", "race"]
_ADMISSION_DETAILS = ["admission_type", "admission_location", "insurance"]
_STAY_DETAILS = ["first_careunit", "intime"]
_CUBE_FILTERS = ["first_careunit", "admission_type", "gender", "sepsis_candidate_flag"]
_METRICS = {
    "stays": "count(*)",
    "patients": "count(DISTINCT subject_id)",
    "candidates": "count_if(sepsis_candidate_flag = 1)",
    "deaths": "count_if(died = 1)",
    "death_rate": "avg(died)",
    "mean_score": "avg(total_sofa_score)",
}


def _metric_columns(*names: str) -> list[Column]:
    return [F.expr(f"{_METRICS[name]} AS {name}") for name in names]


def stay_details(cohort: DataFrame) -> DataFrame:
    """Return exactly one row per stay, with its timestamps, care units, demographics and in-hospital death flag."""
    outcomes = cohort.withColumn("died", F.expr("int(deathtime IS NOT NULL)"))
    return max_per_key(outcomes, STAY_KEY, [*STAY_ATTRIBUTES, "died"])


def screened_stays(
    cohort: DataFrame, infections: DataFrame, labs: DataFrame
) -> DataFrame:
    """Compute the stay view (one screened row per stay) on the fly, for use when the gold layer is not persisted."""
    stays = with_sepsis_flags(
        with_admission_scores(stay_details(cohort), labs), infections
    )
    return stays.select(*(name for name in stays.columns if name != "died"), "died")


def enrich_labs(labs: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build the lab view by joining scored labs to their dimensions, for use when the fact table is not persisted."""
    dimensions_by_key = {
        "subject_id": dimensions.dim_patient.select("subject_id", *_PATIENT_DETAILS),
        "hadm_id": dimensions.dim_admission.select("hadm_id", *_ADMISSION_DETAILS),
        "stay_id": max_per_key(dimensions.dim_stay, ["stay_id"], _STAY_DETAILS),
    }
    measures = [name for name in FACT_MEASURES if name not in ("valueuom", "flag")]
    # Safe to broadcast: there is one row per scored item id, so the scoring rules bound the size.
    units = F.broadcast(
        dimensions.dim_lab_component.selectExpr("itemid", "valueuom AS component_uom")
    )
    return (
        with_nearest_stay(labs.select(measures), dimensions.dim_stay, dimensions_by_key)
        .join(units, "itemid", "left")
        .select(
            *measures,
            *_PATIENT_DETAILS,
            *_ADMISSION_DETAILS,
            "stay_id",
            *_STAY_DETAILS,
            "component_uom",
        )
    )


def severity_distribution(stays: DataFrame) -> DataFrame:
    """Count stays and sepsis candidates by total SOFA score."""
    return stays.groupBy("total_sofa_score").agg(
        *_metric_columns("stays", "candidates")
    )


def mortality_by_severity(stays: DataFrame) -> DataFrame:
    """Compute stay-level in-hospital mortality by sepsis candidate flag and total SOFA score."""
    return stays.groupBy("sepsis_candidate_flag", "total_sofa_score").agg(
        *_metric_columns("stays", "deaths", "death_rate")
    )


def care_unit_breakdown(stays: DataFrame) -> DataFrame:
    """Compute the stay count, sepsis candidate count and mean SOFA score by first care unit."""
    return stays.groupBy("first_careunit").agg(
        *_metric_columns("stays", "candidates", "mean_score")
    )


def filter_cube(stays: DataFrame) -> DataFrame:
    """Aggregate the summary metrics for every combination of the four dashboard filters.

    ``rolled_up`` is the grouping id: one bit is set per omitted filter, distinguishing subtotals from real nulls.
    """
    metrics = ("stays", "patients", "deaths", "mean_score")
    cube = stays.cube(_CUBE_FILTERS).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *_metric_columns(*metrics)
    )
    return cube.select("rolled_up", *_CUBE_FILTERS, *metrics)


def daily_census(stays: DataFrame) -> DataFrame:
    """Count active stays, sepsis candidates and newly admitted candidates per care unit and calendar day.

    Stays are pre-aggregated by unit and date range before being exploded into one row per day.
    """
    date_range_counts = (
        stays.filter("intime <= outtime")
        .groupBy(
            "first_careunit",
            F.expr("date(intime) AS arrival"),
            F.expr("date(outtime) AS departure"),
        )
        .agg(*_metric_columns("stays", "candidates"))
    )
    return (
        date_range_counts.withColumn(
            "days_in", F.expr("explode(sequence(0, datediff(departure, arrival)))")
        )
        .groupBy(
            "first_careunit", F.date_add("arrival", "days_in").alias("census_date")
        )
        .agg(
            F.sum("stays").alias("stays"),
            F.sum("candidates").alias("candidates"),
            F.expr("sum(if(days_in = 0, candidates, 0)) AS new_candidates"),
        )
    )


def top_infections_by_unit(
    stays: DataFrame, infections: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most common infection diagnoses among each unit's sepsis candidates, with death counts."""
    diagnoses = max_per_key(
        infections, [*ADMISSION_KEY, *DIAGNOSIS_KEY], ["diagnosis_title"]
    )
    admissions = (
        stays.filter("sepsis_candidate_flag = 1")
        .groupBy(*ADMISSION_KEY, "first_careunit")
        .agg(*_metric_columns("stays", "deaths"))
    )
    counts = (
        skew_join(admissions, diagnoses, ADMISSION_KEY)
        .groupBy("first_careunit", *DIAGNOSIS_KEY)
        .agg(
            F.max("diagnosis_title").alias("diagnosis_title"),
            F.sum("stays").alias("stays"),
            F.sum("deaths").alias("deaths"),
        )
    )
    rank_window = Window.partitionBy("first_careunit").orderBy(
        F.desc("stays"), *DIAGNOSIS_KEY
    )
    return (
        counts.withColumn("unit_rank", F.row_number().over(rank_window))
        .filter(F.col("unit_rank") <= top_n)
        .select(
            "first_careunit",
            "unit_rank",
            *DIAGNOSIS_KEY,
            "diagnosis_title",
            "stays",
            "deaths",
        )
    )
