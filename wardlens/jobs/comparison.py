"""Run the cohort queries against the tables and the graph, and reconcile the results.

The tables join a lab to every stay of its admission, while the graph links it to one stay, so a mismatch is
logged as a warning rather than treated as an error.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.common import union_by_name
from wardlens.operators.joins import salted_join
from wardlens.operators.quality import reconcile
from wardlens.operators.questions import (
    Evidence,
    answers_by_group,
    full_answers,
    nested_cohorts,
    sepsis_24h,
)
from wardlens.rules import COHORT_SIZES
from wardlens.session import run_concurrently
from wardlens.sources.extracts import export_csv
from wardlens.sources.scratch import materialize

log = logging.getLogger(__name__)


def reconcile_sepsis(table_evidence: Evidence, graph_evidence: Evidence) -> DataFrame:
    """Reconcile the table and graph results of the 24-hour sepsis query by stay, and return a one-row summary."""
    comparison = reconcile(
        sepsis_24h(table_evidence),
        sepsis_24h(graph_evidence),
        ["subject_id", "stay_id"],
        "total_24hr_sofa",
    )
    report = materialize(comparison, "reconciliation")
    summary = report.first()
    if not summary.counts_match:
        log.warning(
            "the tables find %d septic stays and the graph %d",
            summary.table_rows,
            summary.graph_rows,
        )
    return report


def filter_evidence_by_subjects(evidence: Evidence, subjects: DataFrame) -> Evidence:
    """Filter the evidence to the given patients, and materialize it for reuse across queries."""
    join_key = evidence.link
    stay_columns = dict.fromkeys(
        ["subject_id", "stay_id", join_key, "gender", "intime"]
    )
    stays = materialize(
        evidence.stays.join(subjects, "subject_id", "left_semi").select(*stay_columns),
        "stays",
    )
    events = {
        "infections": evidence.infections.select(join_key, "icd_code"),
        "labs": evidence.labs.select(join_key, "charttime", "sofa_score"),
    }

    def filter_events(name: str) -> DataFrame:
        return materialize(
            salted_join(events[name], stays.select(join_key), [join_key], "left_semi"),
            name,
        )

    return Evidence(
        stays,
        link=join_key,
        **run_concurrently(stays.sparkSession, filter_events, events)
    )


def query_patient_lists(
    table_evidence: Evidence, graph_evidence: Evidence, patient_lists: DataFrame
) -> DataFrame:
    """Return the full table and graph results of the four queries for each patient list.

    Each side is materialized once and shared by all lists.
    """
    members = patient_lists.select("list_name", "subject_id").distinct()
    results = union_by_name(
        full_answers(
            filter_evidence_by_subjects(evidence, members), members, "list_name"
        ).withColumn("side", F.lit(side))
        for side, evidence in {"table": table_evidence, "graph": graph_evidence}.items()
    )
    return results.select(
        "list_name",
        "side",
        "question",
        "subject_id",
        "stay_id",
        "gender",
        "answer",
        "average_sofa",
    )


def compare_cohorts(
    table_evidence: Evidence,
    graph_evidence: Evidence,
    report_root: str,
    sizes: Sequence[int] = COHORT_SIZES,
) -> DataFrame:
    """Compare the table and graph results of the four queries for nested cohorts of the given sizes.

    The returned report is also written as CSV with a header.
    """
    spark = table_evidence.stays.sparkSession
    members = materialize(nested_cohorts(table_evidence.stays, sizes), "cohorts")
    cohort_sizes = spark.range(1).select(
        F.explode(F.lit(sorted(set(sizes)))).alias("cohort_size")
    )
    # For missing labs, the table side counts patients and the graph side counts paths.
    sides = {
        "table_value": (table_evidence, "untested_patients"),
        "graph_value": (graph_evidence, "untested_infections"),
    }

    def compute_metrics(side: str) -> DataFrame:
        evidence, missing_labs_col = sides[side]
        metric_to_question = {
            "sepsis_24h_stays": "sepsis_24h",
            "matched_patients": "shared_profile",
            missing_labs_col: "missing_labs",
            "total_labs": "lab_stats",
        }
        metrics = answers_by_group(
            filter_evidence_by_subjects(evidence, members), members, "cohort_size"
        ).withColumnsRenamed(metric_to_question)
        filled_metrics = cohort_sizes.join(metrics, "cohort_size", "left").fillna(0)
        return filled_metrics.unpivot(
            "cohort_size", list(metric_to_question.values()), "question", side
        )

    table_metrics, graph_metrics = run_concurrently(
        spark, compute_metrics, sides
    ).values()
    joined = table_metrics.join(graph_metrics, ["cohort_size", "question"])
    report = materialize(
        joined.withColumn("values_match", F.expr("table_value = graph_value")),
        "comparison",
    )
    export_csv(report.orderBy("cohort_size", "question"), report_root)
    # Safe to collect: at most four rows per cohort size.
    for row in report.filter("NOT values_match").drop("values_match").collect():
        log.warning("cohort of %d, %s: the tables give %d and the graph %d", *row)
    return report
