"""Check that every query with reference SQL returns exactly the same rows as its reference."""

import time

import pytest

from tests.support import FORCE_SALTING_CONF, assert_same_rows, run_reference_query
from wardlens.plans.catalog import QUERIES
from wardlens.plans.definitions import SQL_FOLDER

QUERIES_WITH_REFERENCE_SQL = [
    name for name in QUERIES if (SQL_FOLDER / f"{name}.sql").exists()
]

# The reference SQL cannot reproduce audit timestamps or node IDs, so they are tested separately.
IGNORED_COLUMNS = ("created_at", "updated_at", "node_id")

# Together, these exercise most of the other queries as upstream dependencies.
END_TO_END_QUERIES = [
    "load_rejects",
    "silver_build",
    "sepsis_candidates",
    "star_schema_build",
    "alert_outbox",
    "sofa_rise_onset",
    "dashboard_cube",
    "cohort_query_suite",
    "candidate_changes",
    "ward_infection_clusters",
]

# Reports that return rows even for empty input, and jobs that iterate or materialize intermediate results.
EMPTY_INPUT_QUERIES = [
    "silver_build",
    "alert_outbox",
    "shared_critical_profile",
    "graph_missing_labs",
    "graph_build",
    "cohort_query_suite",
    "null_key_counts",
    "orphan_references",
    "lab_cleaning_funnel",
    "dashboard_cube",
    "shared_profile_hops",
    "ward_infection_clusters",
    "alert_rule_backtest",
    "candidate_survival",
]

# Queries with their own salted, time-window or interval join, or a table that is bucketed for large inputs. Together
# they also cover the upstream salted join shared by all infection queries.
SIZE_SENSITIVE_QUERIES = [
    "diagnoses_clean",
    "labs_in_window",
    "first_day_sofa",
    "daily_sofa_trajectory",
    "sofa_rise_onset",
    "nearest_stay",
    "star_schema_build",
    "sofa_lab_analytics",
    "alert_rows",
    "infection_alerts",
    "sepsis_24h",
    "patient_list_report",
    "patient_list_answers",
    "graph_infections",
    "graph_labs",
    "graph_build",
    "graph_sepsis_24h",
    "alert_rule_backtest",
    "merge_labs",
    "incremental_star_refresh",
]


def assert_matches_reference(spark, name: str, data_dir: str) -> None:
    assert_same_rows(
        QUERIES[name](spark, data_dir).drop(*IGNORED_COLUMNS),
        run_reference_query(name, data_dir),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_reference_with_ties_conflicts_and_nulls(spark, messy_hospital, name):
    assert_matches_reference(spark, name, messy_hospital)


@pytest.mark.parametrize("name", SIZE_SENSITIVE_QUERIES)
def test_matches_reference_on_large_input_code_path(
    spark, messy_hospital, settings, name
):
    settings(FORCE_SALTING_CONF)
    assert_matches_reference(spark, name, messy_hospital)


@pytest.mark.parametrize("name", END_TO_END_QUERIES)
def test_matches_reference_on_sample_hospital(spark, sample_hospital, name):
    assert_matches_reference(spark, name, sample_hospital)


@pytest.mark.parametrize("name", ["dim_patient", "dim_lab_component"])
def test_audit_columns_equal_run_timestamp_in_all_rows(spark, messy_hospital, name):
    start_time = time.time()
    (timestamps,) = set(
        QUERIES[name](spark, messy_hospital)
        .select("created_at", "updated_at")
        .collect()
    )
    assert timestamps.created_at == timestamps.updated_at
    assert start_time <= timestamps.created_at.timestamp() <= time.time()


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_matches_reference_on_empty_tables(spark, empty_hospital, name):
    assert_matches_reference(spark, name, empty_hospital)
