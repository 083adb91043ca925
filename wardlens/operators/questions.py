"""Queries for the four cohort questions, and helpers that build the cohorts.

Each query runs on :class:`Evidence`. In the tables, infections and labs are keyed by admission; in
the graph they are keyed by stay. Both use the same code, and their results can legitimately differ.

Naive joins would fan out to lab-diagnosis and patient-patient pairs. These queries pre-aggregate the
many side to counts, so those pairs are never generated.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.operators.common import union_by_name
from wardlens.operators.joins import skew_join, window_join
from wardlens.operators.salting import is_large
from wardlens.rules import COHORT_SIZES, CRITICAL_SCORE, FIRST_DAY_HOURS, SEPSIS_SCORE
from wardlens.sources.scratch import materialize_with_metrics

QUESTIONS = ("sepsis_24h", "shared_profile", "missing_labs", "lab_stats")
STAY_TOTAL_COLUMNS = ["labs", "points", "infection_count"]

_MAX_BROADCAST_LINKS = 1_000_000


@dataclass(frozen=True)
class Evidence:
    """Stays with their infections and scored labs, related by the join key named in ``link``."""

    stays: DataFrame
    infections: DataFrame
    labs: DataFrame
    link: str = "hadm_id"

    @property
    def is_tallied(self) -> bool:
        """Whether the stays have the :func:`with_stay_totals` columns, which let two queries skip reading labs."""
        return set(STAY_TOTAL_COLUMNS) <= set(self.stays.columns)

    def of_patients(self, subjects: DataFrame) -> "Evidence":
        """Filter the stays to the given patients.

        If the labs input is large and few join keys remain, labs and infections are prefiltered with a broadcast
        semi join, so that a query on a small cohort does not shuffle the full tables.
        """
        stays = self.stays.join(subjects, "subject_id", "left_semi")
        if is_large(self.labs):
            keys_df, metrics = materialize_with_metrics(
                stays.select(self.link).distinct(), "links", links=F.count("*")
            )
            if metrics["links"] <= _MAX_BROADCAST_LINKS:
                join_args = (F.broadcast(keys_df), self.link, "left_semi")
                return Evidence(
                    stays,
                    self.infections.join(*join_args),
                    self.labs.join(*join_args),
                    self.link,
                )
        return replace(self, stays=stays)


def subject_pool(cohort: DataFrame, sizes: Sequence[int] = COHORT_SIZES) -> DataFrame:
    """Rank the patients with the lowest ids and assign each the smallest trial cohort that includes them."""
    pool = (
        cohort.select("subject_id").distinct().orderBy("subject_id").limit(max(sizes))
    )
    ranked = pool.withColumn(
        "pool_rank", F.row_number().over(Window.orderBy("subject_id"))
    )
    min_cohort_size = F.coalesce(
        *(F.when(F.col("pool_rank") <= size, size) for size in sorted(sizes))
    )
    return ranked.withColumn("cohort_size", min_cohort_size)


def nested_cohorts(cohort: DataFrame, sizes: Sequence[int] = COHORT_SIZES) -> DataFrame:
    """Return one row per trial cohort and member. Each cohort is a superset of all smaller ones."""
    matching_sizes = F.filter(
        F.lit(sorted(set(sizes))), lambda size: size >= F.col("pool_rank")
    )
    return subject_pool(cohort, sizes).select(
        F.explode(matching_sizes).alias("cohort_size"), "subject_id"
    )


def restrict_to_lists(cohort: DataFrame, patient_lists: DataFrame) -> DataFrame:
    """Return the cohort rows for each patient list, labeled with ``list_name``. List entries are deduplicated."""
    return cohort.join(
        patient_lists.select("list_name", "subject_id").distinct(), "subject_id"
    )


def _infection_counts(infections: DataFrame, join_key: str) -> DataFrame:
    return infections.groupBy(join_key).agg(F.count("*").alias("infection_count"))


def weighted_windows(
    stays: DataFrame,
    infections: DataFrame,
    join_key: str = "hadm_id",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per infected stay and start time, with a lab ``weight`` of stay rows times infection rows."""
    window_key = dict.fromkeys([*by, "subject_id", "stay_id", join_key, "intime"])
    infected_stays = skew_join(
        stays.select(*window_key), _infection_counts(infections, join_key), [join_key]
    )
    return infected_stays.groupBy(*window_key).agg(
        F.sum("infection_count").alias("weight")
    )


def weighted_totals(
    windowed_labs: DataFrame, threshold: int = SEPSIS_SCORE, by: Sequence[str] = ()
) -> DataFrame:
    """Return stays whose weighted score total reaches the threshold, given labs joined to :func:`weighted_windows`."""
    total = F.expr("sum(sofa_score * weight) AS total_24hr_sofa")
    return (
        windowed_labs.groupBy(*by, "subject_id", "stay_id")
        .agg(total)
        .filter(F.col("total_24hr_sofa") >= threshold)
    )


def sepsis_24h(
    evidence: Evidence,
    hours: int = FIRST_DAY_HOURS,
    threshold: int = SEPSIS_SCORE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return infected stays whose lab scores within ``hours`` of ICU admission sum to at least the threshold.

    Every lab is counted once per infection row, so the total is not on the 0-16 scale; for that see
    :func:`wardlens.operators.screening.first_day_scores`.
    """
    windows = weighted_windows(evidence.stays, evidence.infections, evidence.link, by)
    labs = evidence.labs.select(evidence.link, "charttime", "sofa_score")
    windowed_labs = window_join(
        labs, windows, [evidence.link], time="charttime", start="intime", hours=hours
    )
    return weighted_totals(windowed_labs, threshold, by)


def critical_codes(evidence: Evidence, by: Sequence[str] = ()) -> DataFrame:
    """Return each patient's distinct infection codes that co-occur with a critical lab score."""
    join_key = evidence.link
    critical_keys = (
        evidence.labs.filter(F.col("sofa_score") == CRITICAL_SCORE)
        .select(join_key)
        .distinct()
    )
    codes = (
        evidence.infections.select(join_key, "icd_code")
        .distinct()
        .join(critical_keys, join_key)
    )
    patient_keys = evidence.stays.select(*by, "subject_id", join_key).distinct()
    return (
        skew_join(patient_keys, codes, [join_key])
        .select(*by, "subject_id", "icd_code")
        .distinct()
    )


def shared_critical_profile(evidence: Evidence, by: Sequence[str] = ()) -> DataFrame:
    """Count the patients who share a critical code with a patient with a lower id.

    A patient matches unless they have the lowest id for all of their codes, so comparing counts avoids a self-join.
    """
    patient_codes = critical_codes(evidence, by)
    min_subject_ids = patient_codes.groupBy(*by, "icd_code").agg(
        F.min("subject_id").alias("subject_id")
    )
    return (
        union_by_name(
            [
                patient_codes.withColumn("codes", F.lit(1)),
                min_subject_ids.withColumn("codes", F.lit(-1)),
            ]
        )
        .groupBy(*by, "subject_id")
        .agg(F.sum("codes").alias("shared_codes"))
        .groupBy(*by)
        .agg(F.expr("count_if(shared_codes > 0) AS matched_patients"))
    )


def _lab_totals(evidence: Evidence) -> DataFrame:
    return evidence.labs.groupBy(evidence.link).agg(
        F.count("*").alias("labs"), F.sum("sofa_score").alias("points")
    )


def with_stay_totals(evidence: Evidence) -> DataFrame:
    """Add :data:`STAY_TOTAL_COLUMNS` to the stays. A total is null if the stay has no matching rows."""
    join_keys = [evidence.link]
    stays_with_labs = skew_join(
        evidence.stays, _lab_totals(evidence), join_keys, "left"
    )
    return skew_join(
        stays_with_labs,
        _infection_counts(evidence.infections, *join_keys),
        join_keys,
        "left",
    )


def missing_labs(evidence: Evidence, by: Sequence[str] = ()) -> DataFrame:
    """Count infections that have no scored labs.

    ``untested_patients`` counts the distinct patients affected, and ``untested_infections`` counts
    (stay row, infection) pairs.
    """
    join_key = evidence.link
    if evidence.is_tallied:
        untested_stays = evidence.stays.filter("infection_count > 0 AND labs IS NULL")
    else:
        tested_keys = evidence.labs.select(join_key).distinct()
        untested_counts = _infection_counts(evidence.infections, join_key).join(
            tested_keys, join_key, "left_anti"
        )
        untested_stays = skew_join(evidence.stays, untested_counts, [join_key])
    return untested_stays.groupBy(*by).agg(
        F.count_distinct("subject_id").alias("untested_patients"),
        F.expr("coalesce(sum(infection_count), 0) AS untested_infections"),
    )


def lab_stats(evidence: Evidence, by: Sequence[str] = ("gender",)) -> DataFrame:
    """Return the lab count and mean score per group, counting each lab once per matching stay row."""
    if evidence.is_tallied:
        tested = evidence.stays.filter("labs > 0")
    else:
        tested = skew_join(evidence.stays, _lab_totals(evidence), [evidence.link])
    return tested.groupBy(*by).agg(
        F.sum("labs").alias("total_labs"),
        F.expr("sum(points) / sum(labs) AS average_sofa"),
    )


def answer_question(
    evidence: Evidence, question: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run one of the :data:`QUESTIONS` per group of stays, returning its metric in the ``answer`` column.

    For ``missing_labs``, the metric counts patients for the tables and paths for the graph.
    """
    if question == "sepsis_24h":
        return sepsis_24h(evidence, by=by).withColumnRenamed(
            "total_24hr_sofa", "answer"
        )
    if question == "shared_profile":
        return shared_critical_profile(evidence, by).withColumnRenamed(
            "matched_patients", "answer"
        )
    if question == "missing_labs":
        metric_column = (
            "untested_infections" if evidence.link == "stay_id" else "untested_patients"
        )
        return missing_labs(evidence, by).select(
            *by, F.col(metric_column).alias("answer")
        )
    if question == "lab_stats":
        return lab_stats(evidence, [*by, "gender"]).withColumnRenamed(
            "total_labs", "answer"
        )
    raise ValueError(f"{question!r} is not one of {QUESTIONS}")


def full_answers(evidence: Evidence, members: DataFrame, group_key: str) -> DataFrame:
    """Union all :func:`answer_question` results for all patient groups, labeled by ``question``. Missing counts are 0.

    ``members`` must contain distinct (``group_key``, ``subject_id``) pairs.
    """
    grouped_evidence = replace(
        evidence, stays=evidence.stays.join(members, "subject_id")
    )
    answers = {
        question: answer_question(grouped_evidence, question, [group_key])
        for question in QUESTIONS
    }
    for name in ("shared_profile", "missing_labs"):
        answers[name] = (
            members.select(group_key)
            .distinct()
            .join(answers[name], group_key, "left")
            .fillna(0)
        )
    return union_by_name(
        df.withColumn("question", F.lit(question)) for question, df in answers.items()
    )


def answers_by_group(
    evidence: Evidence, members: DataFrame, group_key: str
) -> DataFrame:
    """Answer all four questions for all patient groups at once, to avoid rescanning the labs per group.

    ``members`` must contain distinct (``group_key``, ``subject_id``) pairs. Every group in it gets a row.
    """
    grouped_evidence = replace(
        evidence, stays=evidence.stays.join(members, "subject_id")
    )
    sepsis_stays = sepsis_24h(evidence).join(members, "subject_id")
    answers = [
        members.groupBy(group_key).agg(F.count("subject_id").alias("members")),
        grouped_evidence.stays.groupBy(group_key).agg(
            F.count_distinct("subject_id").alias("icu_patients")
        ),
        sepsis_stays.groupBy(group_key).agg(F.count("*").alias("sepsis_24h_stays")),
        shared_critical_profile(grouped_evidence, [group_key]),
        missing_labs(grouped_evidence, [group_key]),
        lab_stats(grouped_evidence, [group_key]),
    ]
    report = reduce(lambda left, right: left.join(right, group_key, "left"), answers)
    return report.fillna(
        0, [name for name in report.columns if name not in (group_key, "average_sofa")]
    )
