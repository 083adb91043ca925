"""Patient graph construction, cohort queries on the graph, and reconciliation with the relational results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.jobs.comparison import (
    query_patient_lists,
    compare_cohorts,
    reconcile_sepsis,
)
from wardlens.jobs.graph import derive_graph, export_extracts, load_graph
from wardlens.operators import graph, questions
from wardlens.operators.common import union_by_name
from wardlens.schemas import STAY_KEY
from wardlens.sources.extracts import EXTRACTS, read_extract
from wardlens.sources.scratch import scratch_folder
from wardlens.sources.silver import Silver


def _load_graph_evidence(spark: SparkSession, data_dir: str) -> questions.Evidence:
    return derive_graph(Silver(spark, data_dir)).evidence()


def graph_patients_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient-to-stay edge with the properties of both nodes."""
    cohort = Silver(spark, data_dir).cohort
    patients = graph.patient_nodes(cohort)
    stays = graph.stay_nodes(cohort)
    return graph.build_admission_triplets(
        graph.admitted_to_edges(cohort), patients, stays
    )


def graph_infections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one infection node for each pair of infection diagnosis and stay in the same admission."""
    silver = Silver(spark, data_dir)
    return graph.with_node_ids(
        graph.infection_nodes(silver.infections, graph.stay_nodes(silver.stays))
    )


def graph_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lab node for each scored lab, linked to its nearest stay."""
    return graph.with_node_ids(graph.lab_nodes(Silver(spark, data_dir).placed_labs))


def graph_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three CSV extracts to a scratch directory, and return their records as read by the graph loader."""
    extract_dir = scratch_folder(spark, "extracts")
    export_extracts(spark, data_dir, extract_dir)
    records = union_by_name(
        read_extract(spark, extract_dir, name).withColumn("extract_name", F.lit(name))
        for name in EXTRACTS
    )
    leading_columns = ["extract_name", *STAY_KEY]
    return records.select(*leading_columns, *records.drop(*leading_columns).columns)


def graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the graph into a scratch directory via the CSV extracts, and return its node and edge counts."""
    extract_dir = scratch_folder(spark, "extracts")
    export_extracts(spark, data_dir, extract_dir)
    return load_graph(spark, extract_dir, scratch_folder(spark, "graph"))


def graph_sepsis_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return infected stays whose linked labs in the first 24 hours have a total score of 2 or more."""
    return questions.sepsis_24h(_load_graph_evidence(spark, data_dir))


def graph_shared_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients who share an infection code with a lower-id patient, among stays with a maximum-score lab."""
    return questions.shared_critical_profile(_load_graph_evidence(spark, data_dir))


def graph_missing_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patient-to-infection paths through a stay with no labs."""
    counts = questions.missing_labs(_load_graph_evidence(spark, data_dir))
    return counts.selectExpr("untested_infections AS missing_labs")


def graph_lab_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean score of labs linked to patients' stays, by gender."""
    return questions.lab_stats(_load_graph_evidence(spark, data_dir)).orderBy(
        F.asc_nulls_last("gender")
    )


def reconcile_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the relational and graph results of the 24-hour sepsis query."""
    silver = Silver(spark, data_dir)
    return reconcile_sepsis(silver.evidence, derive_graph(silver).evidence())


def cohort_query_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare relational and graph results of the four cohort queries on nested cohorts of 100 to 5,000 patients."""
    silver = Silver(spark, data_dir)
    return compare_cohorts(
        silver.evidence,
        derive_graph(silver).evidence(),
        scratch_folder(spark, "cohort-report"),
    )


def patient_list_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full relational and graph results of the four cohort queries for each named patient list."""
    silver = Silver(spark, data_dir)
    return query_patient_lists(
        silver.evidence,
        derive_graph(silver).evidence(),
        silver.bronze.read("patient_lists"),
    )
