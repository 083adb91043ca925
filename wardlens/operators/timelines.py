"""Time series of organ-failure (SOFA) scores."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardlens.functions.scoring import total_score
from wardlens.functions.times import DAY, period_number
from wardlens.operators.joins import salted_join, span_join
from wardlens.operators.screening import infected_admissions, worst_component_scores
from wardlens.rules import SCORE_COLUMNS, SEPSIS_SCORE
from wardlens.schemas import ADMISSION_KEY, STAY_KEY

_THROUGH_CURRENT_ROW = (Window.unboundedPreceding, Window.currentRow)
_BEFORE_CURRENT_ROW = (Window.unboundedPreceding, -1)
_ADMISSION_DAY_KEY = [*ADMISSION_KEY, "day"]


def daily_trajectory(stays: DataFrame, labs: DataFrame) -> DataFrame:
    """Return each stay's score per 24-hour ICU day with labs, and the change from the previous such day.

    ``stays`` must have one row per stay. A stay with a null ``outtime`` is treated as ongoing.
    """
    intervals = stays.select(*STAY_KEY, "intime", "outtime").filter(
        "intime <= coalesce(outtime, intime)"
    )
    lab_scores = labs.select(
        *ADMISSION_KEY, "charttime", "sofa_component", "sofa_score"
    )
    stay_labs = span_join(
        lab_scores,
        intervals,
        ADMISSION_KEY,
        time="charttime",
        start="intime",
        end="outtime",
    )
    labs_with_day = stay_labs.withColumn(
        "icu_day", F.expr("extract(DAY FROM charttime - intime) + 1")
    )
    daily_scores = worst_component_scores(labs_with_day, [*STAY_KEY, "icu_day"]).select(
        *STAY_KEY,
        "icu_day",
        total_score().alias("day_score"),
        F.expr(" + ".join(f"int({name} IS NOT NULL)" for name in SCORE_COLUMNS)).alias(
            "components_measured"
        ),
    )
    previous_score = F.lag("day_score").over(
        Window.partitionBy(STAY_KEY).orderBy("icu_day")
    )
    return daily_scores.withColumn("score_change", F.col("day_score") - previous_score)


def _latest_scores(window: WindowSpec) -> dict[str, Column]:
    return {name: F.last(name, ignorenulls=True).over(window) for name in SCORE_COLUMNS}


def running_totals(labs: DataFrame) -> DataFrame:
    """Return each admission's ``total`` score at every chart time, forward-filling the component scores.

    Two windows avoid putting all of an admission's labs in one partition: the first runs over daily
    summary rows to get each day's opening scores, and the second runs within a day.
    """
    scores = worst_component_scores(labs, [*ADMISSION_KEY, "charttime"])
    scores = scores.withColumn("day", period_number("charttime", DAY))

    closing_scores = scores.groupBy(_ADMISSION_DAY_KEY).agg(
        *(
            F.expr(f"max_by({name}, if({name} IS NULL, NULL, charttime)) AS {name}")
            for name in SCORE_COLUMNS
        )
    )
    prior_days_window = (
        Window.partitionBy(ADMISSION_KEY)
        .orderBy("day")
        .rowsBetween(*_BEFORE_CURRENT_ROW)
    )
    opening_scores = closing_scores.withColumns(_latest_scores(prior_days_window))

    # Opening rows have a null charttime, so they sort first within their day.
    intraday_window = (
        Window.partitionBy(_ADMISSION_DAY_KEY)
        .orderBy(F.asc_nulls_first("charttime"))
        .rowsBetween(*_THROUGH_CURRENT_ROW)
    )
    return (
        scores.unionByName(opening_scores, allowMissingColumns=True)
        .withColumns(_latest_scores(intraday_window))
        .filter("charttime IS NOT NULL")
        .select(*_ADMISSION_DAY_KEY, "charttime", total_score().alias("total"))
    )


def find_score_rise_onsets(
    labs: DataFrame, infections: DataFrame, min_rise: int = SEPSIS_SCORE
) -> DataFrame:
    """Find when each infected admission's total score is first at least ``min_rise`` above its running minimum."""
    totals = running_totals(
        salted_join(labs, infected_admissions(infections), ADMISSION_KEY, "left_semi")
    )

    # Keep the earliest row per (total, low_today) in each day. Later duplicates can neither set a
    # new minimum nor be the first onset, and dropping them leaves at most 17 * 17 + 1 rows per day.
    intraday_window = (
        Window.partitionBy(_ADMISSION_DAY_KEY)
        .orderBy("charttime")
        .rowsBetween(*_BEFORE_CURRENT_ROW)
    )
    deduplicated_totals = (
        totals.withColumn("low_today", F.min("total").over(intraday_window))
        .groupBy(*_ADMISSION_DAY_KEY, "total", "low_today")
        .agg(F.min("charttime").alias("charttime"))
    )

    admission_window = (
        Window.partitionBy(ADMISSION_KEY)
        .orderBy("charttime")
        .rowsBetween(*_BEFORE_CURRENT_ROW)
    )
    return (
        deduplicated_totals.withColumn("low", F.min("total").over(admission_window))
        .filter(f"total >= low + {min_rise}")
        .groupBy(ADMISSION_KEY)
        .agg(
            F.min("charttime").alias("onset_time"),
            F.min_by("low", "charttime").alias("baseline_score"),
            F.min_by("total", "charttime").alias("onset_score"),
        )
    )
