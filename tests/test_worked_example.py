"""Tests that check queries against hand-calculated results for five stays and eight labs."""

import pytest

from tests.hospitals import build_worked_example, write_raw_tables
from tests.support import make_timestamp, bag
from wardlens.plans.catalog import QUERIES

EXPECTED = {
    # Lab 2 is at the end of stay 100's first day but nearer to 101. Lab 3 ties at minute precision. Lab 6 has no stay.
    "nearest_stay": (
        ["labevent_id", "stay_id"],
        [(1, 100), (2, 101), (3, 100), (4, 200), (5, 400), (6, None)],
    ),
    # "Septic shock" matches no infection keyword, so stay 400 is not a candidate despite its score.
    "sepsis_candidates": (
        ["stay_id", "total_sofa_score", "sepsis_candidate_flag"],
        [(100, 5, 1), (101, 5, 1), (200, 4, 1), (300, 0, 0), (400, 4, 0)],
    ),
    # Joining two infection diagnoses counts each lab twice. Lab 4 is one second past stay 200's 24-hour window.
    "sepsis_24h": (["stay_id", "total_24hr_sofa"], [(100, 10)]),
    "graph_sepsis_24h": (["stay_id", "total_24hr_sofa"], [(100, 2)]),
    "missing_labs": (["missing_labs"], [(1,)]),
    "graph_missing_labs": (["missing_labs"], [(2,)]),
    "shared_critical_profile": (["matched_patients"], [(1,)]),
    "graph_shared_profile": (["matched_patients"], [(1,)]),
    "top_infections_by_unit": (
        ["unit_rank", "icd_code", "stays"],
        [(1, "A", 3), (2, "B", 2)],
    ),
    # The feed corrects lab 1 to a normal value and adds the first result for patient 3.
    "candidate_changes": (
        ["stay_id", "old_score", "new_score", "change_type"],
        [
            (100, 5, 4, "score_only"),
            (101, 5, 4, "score_only"),
            (300, 0, 4, "new_candidate"),
        ],
    ),
    # Lab 2 is at the start of stay 100's second day. Stay 101 begins after all labs.
    "daily_sofa_trajectory": (
        ["stay_id", "icu_day", "day_score", "components_measured", "score_change"],
        [
            (100, 1, 1, 2, None),
            (100, 2, 4, 1, 3),
            (200, 2, 4, 1, None),
            (400, 1, 4, 1, None),
        ],
    ),
    # The admissions table contains only admission 10, code Z has no title, and d_labitems is empty.
    "orphan_references": (
        ["child_table", "parent_table", "child_rows", "orphan_rows"],
        [
            ("admissions", "patients", 1, 0),
            ("icustays", "admissions", 5, 3),
            ("diagnoses_icd", "admissions", 7, 5),
            ("labevents", "admissions", 8, 3),
            ("diagnoses_icd", "d_icd_diagnoses", 7, 1),
            ("labevents", "d_labitems", 8, 8),
        ],
    ),
    "lab_cleaning_funnel": (
        ["outcome", "share"],
        [
            ("other_item", 1 / 8),
            ("no_value", 1 / 8),
            ("scored_icu", 5 / 8),
            ("scored_outside_icu", 1 / 8),
        ],
    ),
}

EXPECTED_IN_ORDER = {
    "lab_stats_by_gender": (
        ["gender", "total_labs", "average_sofa"],
        [("F", 6, 5 / 3), ("M", 1, 4), (None, 1, 4)],
    ),
    "graph_lab_stats": (
        ["gender", "total_labs", "average_sofa"],
        [("F", 3, 5 / 3), ("M", 1, 4), (None, 1, 4)],
    ),
    "latest_alerts": (["labevent_id"], [(6,), (5,), (4,), (2,)]),
}

EXPECTED_DOWNSTREAM = {
    # Every stay lasts 30 hours, so it spans two dates; stay 101 begins on the second date.
    "candidate_census": (
        ["census_date", "stays", "candidates", "new_candidates"],
        [
            (make_timestamp().date(), 4, 2, 2),
            (make_timestamp(24).date(), 5, 3, 1),
            (make_timestamp(48).date(), 1, 1, 0),
        ],
    ),
    # Patient 2 is matched only on a list that also contains patient 1, whose three labs fan out across two
    # stays and two versions of the patient record.
    "patient_list_report": (
        [
            "list_name",
            "members",
            "icu_patients",
            "sepsis_24h_stays",
            "matched_patients",
            "missing_labs",
            "total_labs",
        ],
        [("low", 2, 2, 1, 1, 0, 13), ("high", 3, 2, 0, 0, 1, 1)],
    ),
    # Patient 1 dies at hour 70, 46 hours after a score of 4 and 70 hours after a score of 1. Patient 4, who has
    # no infection, dies 30 hours after a score of 4.
    "alert_rule_backtest": (
        [
            "min_score",
            "needs_infection",
            "alerts",
            "deaths_warned",
            "deaths_missed",
            "median_lead_hours",
        ],
        [(1, False, 4, 2, 0, 50), (1, True, 3, 1, 1, 70)]
        + [
            row
            for score in (2, 3, 4)
            for row in ((score, False, 3, 2, 0, 38), (score, True, 2, 1, 1, 46))
        ],
    ),
    # Follow-up ends on day 1. Patient 3 dies on day 0; patient 1 dies after follow-up ends and is censored.
    "candidate_survival": (
        [
            "sepsis_candidate_flag",
            "follow_up_day",
            "at_risk",
            "deaths",
            "censored",
            "survival",
        ],
        [(0, 0, 2, 1, 0, 0.5), (0, 1, 1, 0, 1, 0.5), (1, 1, 2, 0, 2, 1.0)],
    ),
    # Admission 21 begins exactly at discharge, and 22 wins the tie-break. Admission 30 begins after its own discharge.
    "candidate_readmissions": (
        [
            "hadm_id",
            "sepsis_candidate_flag",
            "next_hadm_id",
            "days_to_next",
            "readmitted_30d",
        ],
        [(20, 1, 22, 30, 1), (30, 0, 31, 31, 0)],
    ),
}


@pytest.fixture(scope="module")
def followed_hospital(tmp_path_factory) -> str:
    """Write the worked example extended with discharges, deaths, readmissions and two patient lists."""
    tables = build_worked_example()
    for row in tables["icustays"]:
        row["outtime"] = row["intime"] + (make_timestamp(30) - make_timestamp())
    tables["patients"] += [
        {"subject_id": 1, "dod": make_timestamp(70).date()},
        {"subject_id": 3, "dod": make_timestamp().date()},
    ]
    times_by_admission = {
        10: {"dischtime": make_timestamp(70), "deathtime": make_timestamp(70)},
        20: {"admittime": make_timestamp(), "dischtime": make_timestamp(47)},
        21: {"admittime": make_timestamp(47)},
        22: {"admittime": make_timestamp(days=31)},
        23: {"admittime": make_timestamp(days=31)},
        30: {"admittime": make_timestamp(5), "dischtime": make_timestamp(1)},
        31: {"admittime": make_timestamp(days=31)},
        40: {"deathtime": make_timestamp(31)},
    }
    tables["admissions"] = [
        {"subject_id": hadm_id // 10, "hadm_id": hadm_id} | times
        for hadm_id, times in times_by_admission.items()
    ]
    patient_lists = {"low": [1, 2, 2], "high": [2, 3, 9, None]}
    tables["patient_lists"] = [
        {"list_name": name, "subject_id": subject_id}
        for name in patient_lists
        for subject_id in patient_lists[name]
    ]
    return write_raw_tables(tmp_path_factory.mktemp("followed"), **tables)


@pytest.mark.parametrize("name", EXPECTED_DOWNSTREAM)
def test_downstream_query_returns_expected_rows(spark, followed_hospital, name):
    columns, expected_rows = EXPECTED_DOWNSTREAM[name]
    assert bag(QUERIES[name](spark, followed_hospital).select(columns)) == bag(
        expected_rows
    )


def test_dashboard_cube_candidate_flag_subtotals_and_grand_total(
    spark, worked_hospital
):
    cube_df = QUERIES["dashboard_cube"](spark, worked_hospital).filter(
        "rolled_up >= 14"
    )
    metrics_df = cube_df.select(
        "sepsis_candidate_flag", "stays", "patients", "mean_score"
    )
    assert bag(metrics_df) == bag(
        [(1, 3, 2, 14 / 3), (0, 2, 2, 2.0), (None, 5, 4, 3.6)]
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, worked_hospital, name):
    columns, expected_rows = EXPECTED[name]
    assert bag(QUERIES[name](spark, worked_hospital).select(columns)) == bag(
        expected_rows
    )


@pytest.mark.parametrize("name", EXPECTED_IN_ORDER)
def test_query_returns_expected_rows_in_order(spark, worked_hospital, name):
    columns, expected_rows = EXPECTED_IN_ORDER[name]
    assert (
        QUERIES[name](spark, worked_hospital).select(columns).collect() == expected_rows
    )
