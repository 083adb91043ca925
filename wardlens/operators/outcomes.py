"""Outcome analyses: alert rule backtesting against mortality, survival curves and readmissions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.times import DAY, HOUR, period_number
from wardlens.operators.common import max_per_key
from wardlens.operators.joins import salted_join, skew_join
from wardlens.operators.screening import with_infection_flag
from wardlens.rules import CRITICAL_SCORE
from wardlens.schemas import ADMISSION_KEY
from wardlens.sources.scratch import materialize

_RULE = ["min_score", "needs_infection"]
_READMISSION_DAYS = 30


def _cross_join_rules(df: DataFrame) -> DataFrame:
    """Replicate each row once per alert rule."""
    thresholds = F.explode(F.sequence(F.lit(1), F.lit(CRITICAL_SCORE)))
    return df.withColumn("min_score", thresholds).withColumn(
        "needs_infection", F.explode(F.lit([False, True]))
    )


def _median_lead_time(alerted_deaths: DataFrame) -> DataFrame:
    """Compute the exact median ``lead`` per rule, using cumulative counts within each hour and then across hours."""
    rule_hour_keys = [*_RULE, "hour"]
    lead_counts = (
        alerted_deaths.groupBy(*_RULE, "lead")
        .agg(F.count("*").alias("deaths"))
        .withColumn("hour", F.floor("lead"))
    )
    hourly_counts = lead_counts.groupBy(rule_hour_keys).agg(
        F.sum("deaths").alias("deaths")
    )
    hourly_counts = hourly_counts.select(
        *rule_hour_keys,
        (
            F.sum("deaths").over(Window.partitionBy(_RULE).orderBy("hour"))
            - F.col("deaths")
        ).alias("earlier"),
        F.sum("deaths").over(Window.partitionBy(_RULE)).alias("total"),
    )
    return (
        skew_join(lead_counts, hourly_counts, rule_hour_keys)
        .withColumn(
            "reached",
            F.col("earlier")
            + F.sum("deaths").over(Window.partitionBy(rule_hour_keys).orderBy("lead")),
        )
        .filter("total BETWEEN 2 * (reached - deaths) AND 2 * reached")
        .groupBy(_RULE)
        .agg(F.avg("lead").alias("median_lead_hours"))
    )


def alert_rule_backtest(
    admissions: DataFrame, infections: DataFrame, labs: DataFrame
) -> DataFrame:
    """Count alerts and deaths preceded by an alert for each score threshold, with and without requiring an infection.

    Labs charted after death are excluded. The labs are aggregated once, to a count and earliest time per admission and
    threshold, and all eight rules are evaluated from that aggregate.
    """
    unique_admissions = max_per_key(admissions, ADMISSION_KEY, ["deathtime"])
    abnormal_labs = labs.filter("sofa_score > 0").select(
        *ADMISSION_KEY, "charttime", "sofa_score"
    )
    labs_with_deathtime = salted_join(
        abnormal_labs,
        unique_admissions.filter("deathtime IS NOT NULL"),
        ADMISSION_KEY,
        "left",
    )
    threshold_filters = [
        f"FILTER (WHERE sofa_score >= {score})"
        for score in range(1, CRITICAL_SCORE + 1)
    ]
    threshold_stats = (
        labs_with_deathtime.filter("deathtime IS NULL OR charttime <= deathtime")
        .groupBy(ADMISSION_KEY)
        .agg(
            F.array(
                *(F.expr(f"count(*) {clause}") for clause in threshold_filters)
            ).alias("counts"),
            F.array(
                *(F.expr(f"min(charttime) {clause}") for clause in threshold_filters)
            ).alias("firsts"),
        )
    )
    summary = materialize(
        with_infection_flag(
            unique_admissions.join(threshold_stats, ADMISSION_KEY, "left"), infections
        ),
        "admissions",
    )

    rule_results = _cross_join_rules(summary).withColumns(
        {
            "alerts": F.expr(
                "if(needs_infection AND infection_flag = 0, 0, coalesce(counts[min_score - 1], 0))"
            ),
            "lead": F.expr(
                f"double(CAST(deathtime - firsts[min_score - 1] AS DECIMAL(18, 6))) / {HOUR}"
            ),
        }
    )
    counts = rule_results.groupBy(_RULE).agg(
        F.sum("alerts").alias("alerts"),
        F.expr("count_if(alerts > 0) AS alerted_admissions"),
        F.expr("count_if(deathtime IS NOT NULL AND alerts > 0) AS deaths_warned"),
        F.expr("count_if(deathtime IS NOT NULL AND alerts = 0) AS deaths_missed"),
    )
    all_rule_counts = (
        _cross_join_rules(admissions.sparkSession.range(1))
        .drop("id")
        .join(counts, _RULE, "left")
        .fillna(0)
    )
    return all_rule_counts.join(
        _median_lead_time(rule_results.filter("deathtime IS NOT NULL AND alerts > 0")),
        _RULE,
        "left",
    )


def survival_curves(stays: DataFrame, patients: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier survival from each patient's first ICU arrival, stratified by that stay's sepsis flag.

    The study ends on the date of the last arrival, and patients still alive then are censored. Patients whose date of
    death precedes their arrival are excluded. The window functions run over one row per flag and day.
    """
    first_stay = F.min(
        F.struct("intime", "stay_id", "hadm_id", "sepsis_candidate_flag")
    ).alias("first")
    arrivals = (
        stays.filter("intime IS NOT NULL")
        .groupBy("subject_id")
        .agg(first_stay, F.max("intime").alias("last"))
    )
    arrivals = materialize(arrivals, "arrivals")
    study_end_date = arrivals.agg(F.max("last").cast("date")).scalar()
    event_counts = (
        arrivals.join(
            max_per_key(patients, ["subject_id"], ["dod"]), "subject_id", "left"
        )
        .withColumns(
            {
                "start": F.col("first.intime").cast("date"),
                "end": F.least(F.col("dod"), study_end_date),
            }
        )
        .filter("end >= start")
        .groupBy(
            "first.sepsis_candidate_flag",
            F.datediff("end", "start").alias("follow_up_day"),
        )
        .agg(
            F.expr("count_if(dod = end) AS deaths"),
            F.expr("count_if(NOT dod <=> end) AS censored"),
        )
    )
    flag_window = Window.partitionBy("sepsis_candidate_flag")
    at_risk = F.sum(F.col("deaths") + F.col("censored")).over(
        flag_window.orderBy(F.desc("follow_up_day"))
    )
    survival = F.product(1 - F.col("deaths") / F.col("at_risk")).over(
        flag_window.orderBy("follow_up_day")
    )
    return event_counts.withColumn("at_risk", at_risk).select(
        "sepsis_candidate_flag",
        "follow_up_day",
        "at_risk",
        "deaths",
        "censored",
        survival.alias("survival"),
    )


def _with_next_arrival(events: DataFrame) -> DataFrame:
    """Add a ``next`` column with the patient's first ``arrival`` after each event. On time ties, discharges sort last.

    The lookup runs within each day and then across days, to avoid partition skew from patients with many admissions.
    """
    patient_day_keys = ["subject_id", "day"]
    preceding_frame = (Window.unboundedPreceding, -1)
    binned_events = events.withColumn("day", period_number("time", DAY))
    later_days_window = (
        Window.partitionBy("subject_id")
        .orderBy(F.desc("day"))
        .rowsBetween(*preceding_frame)
    )
    later_days_min = (
        binned_events.groupBy(patient_day_keys)
        .agg(F.min("arrival").alias("arrival"))
        .select(
            *patient_day_keys, F.min("arrival").over(later_days_window).alias("carried")
        )
    )
    intraday_window = Window.partitionBy(patient_day_keys).orderBy(
        F.desc("time"), F.desc_nulls_first("arrival")
    )
    next_same_day_arrival = F.min("arrival").over(
        intraday_window.rowsBetween(*preceding_frame)
    )
    return skew_join(binned_events, later_days_min, patient_day_keys).withColumn(
        "next", F.coalesce(next_same_day_arrival, "carried")
    )


def readmissions(admissions: DataFrame, stays: DataFrame) -> DataFrame:
    """Return each ICU admission discharged alive, with the patient's next other admission strictly after discharge."""
    flags = max_per_key(stays, ADMISSION_KEY, ["sepsis_candidate_flag"])
    unique_admissions = max_per_key(
        admissions, ADMISSION_KEY, ["admittime", "dischtime", "deathtime"]
    )
    unique_admissions = materialize(
        unique_admissions.join(flags, ADMISSION_KEY, "left"), "admissions"
    )
    arrival_expr = (
        "struct(admittime, hadm_id, coalesce(sepsis_candidate_flag, 0) AS flag)"
    )
    events = unique_admissions.selectExpr(
        "*", f"stack(2, admittime, {arrival_expr}, dischtime, NULL) AS (time, arrival)"
    )
    discharges_with_next = (
        _with_next_arrival(events.filter("time IS NOT NULL"))
        .filter(
            "sepsis_candidate_flag IS NOT NULL AND dischtime IS NOT NULL AND deathtime IS NULL"
        )
        .groupBy(*ADMISSION_KEY, "dischtime", "sepsis_candidate_flag")
        .agg(
            F.expr("min(next) FILTER (WHERE arrival IS NULL) AS after_discharge"),
            F.expr("min(next) FILTER (WHERE arrival IS NOT NULL) AS after_arrival"),
        )
        # An admission whose admittime is after its dischtime must not count as its own readmission.
        .withColumn(
            "next",
            F.expr(
                "if(after_discharge.hadm_id = hadm_id, after_arrival, after_discharge)"
            ),
        )
        .withColumn(
            "days_to_next", F.expr("datediff(date(next.admittime), date(dischtime))")
        )
    )
    return discharges_with_next.selectExpr(
        *ADMISSION_KEY,
        "dischtime",
        "sepsis_candidate_flag",
        "next.hadm_id AS next_hadm_id",
        "next.flag AS next_candidate_flag",
        "days_to_next",
        f"if(days_to_next <= {_READMISSION_DAYS}, 1, 0) AS readmitted_30d",
    )
