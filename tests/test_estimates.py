"""Check that approximate results stay within their error bounds of the exact values."""

import math
import random
from collections import defaultdict

import pytest

from tests.support import bag, run_reference_query, create_df
from wardlens.operators.estimates import (
    estimate_alerted_patients,
    estimate_profile_partners,
    sample_patients,
)
from wardlens.plans import estimates


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize("hospital", ["messy_hospital", "large_hospital"])
def test_quantiles_are_observed_values_within_rank_error(spark, request, hospital):
    data_dir = request.getfixturevalue(hospital)
    groups = defaultdict(list)
    labs = run_reference_query("score_labs", data_dir).select(
        "sofa_component, charttime, valuenum"
    )
    for component, charttime, value in labs.fetchall():
        if not math.isnan(value):
            groups[component, charttime.date().replace(day=1)].append(value)

    rows = estimates.approx_lab_quantiles(spark, data_dir).collect()
    assert bag(row[:3] for row in rows) == bag(
        (*group, len(values)) for group, values in groups.items()
    )
    for component, month, count, *quantiles in rows:
        values = groups[component, month]
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(values)
        for probability, estimate in zip([0.05, 0.25, 0.5, 0.75, 0.95], quantiles):
            assert (
                sum(value < estimate for value in values)
                <= (probability + 0.01) * count
            )
            assert (
                sum(value <= estimate for value in values)
                >= (probability - 0.01) * count
            )


def test_counts_distinct_patients_in_every_grouping_set(spark, messy_hospital):
    groups = defaultdict(list)
    alerts = run_reference_query("score_labs", messy_hospital).filter("sofa_score >= 2")
    for component, charttime, patient in alerts.select(
        "sofa_component, charttime, subject_id"
    ).fetchall():
        month = charttime.date().replace(day=1)
        for group in [
            (month, component),
            (month, None),
            (None, component),
            (None, None),
        ]:
            groups[group].append(patient)

    rows = estimates.approx_alerted_patients(spark, messy_hospital).collect()
    assert bag(row[:3] for row in rows) == bag(
        (*group, len(patients)) for group, patients in groups.items()
    )
    assert all(
        is_within_tolerance(row.approx_patients, len(set(groups[row[:2]])))
        for row in rows
    )


def test_patient_count_sketches_are_within_tolerance_at_high_cardinality(spark):
    labs_df = spark.range(600_000).selectExpr(
        "id % 250000 AS subject_id",
        "make_timestamp_ntz(2150, int(id div 100000) + 1, 1, 0, 0, 0) AS charttime",
        "'resp_pao2' AS sofa_component",
        "2 AS sofa_score",
    )
    for row in estimate_alerted_patients(labs_df).collect():
        assert is_within_tolerance(
            row.approx_patients, 100_000 if row.chart_month else 250_000
        )


def test_partners_sharing_multiple_codes_are_counted_once(spark):
    rng = random.Random(0)
    patients_by_code = defaultdict(set)
    profiles = {
        patient: frozenset(str(int(rng.paretovariate(0.6))) for _ in range(2))
        for patient in range(20_000)
    }
    for patient, codes in profiles.items():
        for code in codes:
            patients_by_code[code].add(patient)
    partner_counts = {
        codes: len(set().union(*(patients_by_code[code] for code in codes))) - 1
        for codes in set(profiles.values())
    }

    pairs = [(patient, code) for patient, codes in profiles.items() for code in codes]
    rows = estimate_profile_partners(
        create_df(spark, pairs, "subject_id long, icd_code string")
    ).collect()
    assert bag(row[:2] for row in rows) == bag(
        (patient, len(codes)) for patient, codes in profiles.items()
    )
    assert all(
        is_within_tolerance(
            row.approx_partners, partner_counts[profiles[row.subject_id]]
        )
        for row in rows
    )


def test_partner_estimates_are_within_tolerance_on_messy_hospital(
    spark, messy_hospital
):
    partner_counts = bag(
        run_reference_query("profile_pairs", messy_hospital)
        .select("subject_id")
        .fetchall()
    )
    code_counts = bag(
        run_reference_query("critical_codes", messy_hospital)
        .select("subject_id")
        .fetchall()
    )
    rows = estimates.approx_profile_partners(spark, messy_hospital).collect()
    assert {row[:1]: row.code_count for row in rows} == code_counts
    assert all(
        is_within_tolerance(row.approx_partners, partner_counts[row[:1]])
        for row in rows
    )


def test_sample_contains_about_ten_percent_of_each_patient_group(spark, large_hospital):
    stays = run_reference_query("sepsis_analytics", large_hospital)
    patients = sorted(
        stays.aggregate(
            "subject_id, count(*), max(sepsis_candidate_flag)", "subject_id"
        ).fetchall()
    )
    sample = bag(estimates.cohort_sample(spark, large_hospital))
    midpoint = len(patients) // 2
    assert sample <= bag(patients)
    for group in (
        patients[:midpoint],
        patients[midpoint:],
        *([p for p in patients if p[2] == flag] for flag in (0, 1)),
    ):
        assert (
            abs(sum(patient in sample for patient in group) - len(group) / 10)
            <= 1.5 * math.sqrt(len(group)) + 1
        )


def test_sampling_is_independent_of_row_order_and_duplicates(spark):
    patients_df = spark.range(-500, 500).toDF("subject_id")
    sample = bag(sample_patients(patients_df, 0.1))
    assert (
        bag(sample_patients(patients_df.union(patients_df).repartition(3), 0.1))
        == sample + sample
    )
    assert bag(sample_patients(patients_df, 0.1, seed=1)) != sample
