import numpy as np
import pandas as pd
import pytest

from tests.hospitals import write_raw_tables
from tests.support import (
    make_timestamp,
    bag,
    run_reference_query,
    create_df,
    create_raw_df,
    create_scored_labs_df,
    stay,
)
from wardlens.operators.risk import RiskModel, first_day_features, compute_roc_auc
from wardlens.plans import models
from wardlens.rules import SCORE_COLUMNS
from wardlens.schemas import STAY_KEY

MODELS = {
    "sepsis_candidate_flag": models.early_sepsis_model,
    "died": models.mortality_risk_model,
}


def auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC from its definition by comparing all positive-negative pairs."""
    differences = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


def get_validated_predictions(spark, data_dir: str, outcome: str) -> pd.DataFrame:
    """Check the model's invariants and return its predictions joined with the baseline first-day SOFA score."""
    predictions = MODELS[outcome](spark, data_dir).toPandas()
    expected_stays = run_reference_query("sepsis_analytics", data_dir).select(
        *STAY_KEY, outcome
    )
    assert bag(predictions[[*STAY_KEY, outcome]].to_numpy()) == bag(
        expected_stays.fetchall()
    )
    assert predictions.is_test.equals(predictions.subject_id % 5 == 0)
    assert predictions.risk.between(0, 1).all()
    train_predictions = predictions[~predictions.is_test]
    assert train_predictions.risk.mean() == pytest.approx(
        train_predictions[outcome].mean(), abs=0.001
    )
    return predictions.merge(
        run_reference_query("first_day_sofa", data_dir).df(), on=STAY_KEY
    )


@pytest.mark.parametrize("outcome", MODELS)
def test_model_auc_exceeds_first_day_score_on_train_and_test_splits(
    spark, large_hospital, outcome
):
    for _, stays in get_validated_predictions(spark, large_hospital, outcome).groupby(
        "is_test"
    ):
        assert (
            auc(stays[outcome], stays.risk)
            > auc(stays[outcome], stays.first_day_score) + 0.02
        )


def test_predictions_on_messy_data_are_independent_of_partitioning(
    spark, messy_hospital, settings
):
    first_run = get_validated_predictions(spark, messy_hospital, "died")
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"}
    )
    second_run = get_validated_predictions(spark, messy_hospital, "died")
    assert bag(first_run[[*STAY_KEY, "risk"]].to_numpy()) == bag(
        second_run[[*STAY_KEY, "risk"]].to_numpy()
    )


@pytest.mark.parametrize("outcome", MODELS)
def test_models_handle_small_dataset_with_no_deaths(spark, worked_hospital, outcome):
    assert len(get_validated_predictions(spark, worked_hospital, outcome)) == 5


@pytest.mark.parametrize(("patients", "risk"), [([1, 2, 3, 4], 0.25), ([5, 10], 0.5)])
def test_uninformative_or_empty_training_set_yields_constant_risk(
    spark, tmp_path, patients, risk
):
    data_dir = write_raw_tables(
        tmp_path,
        icustays=[stay(subject_id, subject_id=subject_id) for subject_id in patients],
        admissions=[
            {"subject_id": patients[0], "hadm_id": 10, "deathtime": make_timestamp()}
        ],
    )
    risks = [row.risk for row in models.mortality_risk_model(spark, data_dir).collect()]
    assert risks == pytest.approx([risk] * len(patients), abs=1e-5)


def test_fallback_to_first_day_score_is_reported(spark, worked_hospital, caplog):
    report_df = models.mortality_model_quality(spark, worked_hospital)
    assert {row.model for row in report_df.collect()} == {"rescaled_first_day_score"}
    assert "rescaled first-day score" in caplog.text


def test_rare_care_unit_affects_predicted_risk(spark):
    units = ["rare"] * 10 + ["common"] * 1990
    stays_df = create_raw_df(
        spark,
        "icustays",
        [stay(stay_id, first_careunit=unit) for stay_id, unit in enumerate(units)],
    )
    constant_features = [
        "50 AS anchor_age",
        "'F' AS gender",
        "'URGENT' AS admission_type",
    ]
    stays_df = stays_df.selectExpr(
        "*", *constant_features, "int(stay_id < 10 OR stay_id % 10 = 0) AS died"
    )
    features_df = first_day_features(
        stays_df, stays_df, create_scored_labs_df(spark, [])
    )
    risk_by_unit = dict(
        features_df.select("first_careunit", RiskModel.fit(features_df, "died").risk())
        .distinct()
        .collect()
    )
    assert risk_by_unit["rare"] > risk_by_unit["common"]


def test_empty_input_returns_no_rows(spark, empty_hospital):
    assert models.mortality_risk_model(spark, empty_hospital).isEmpty()
    assert models.organ_failure_phenotypes(spark, empty_hospital).isEmpty()


def test_roc_auc_counts_ties_as_half(spark):
    rows = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.5), (1, 0.1), (0, 0.2), (0, 0.1)]
    expected = pd.DataFrame(rows)
    metrics_df = compute_roc_auc(
        create_df(spark, rows, "died int, risk double"), "died", ["risk"]
    )
    assert bag(metrics_df) == bag([("risk", 7, 3, auc(expected[0], expected[1]))])


def test_quality_report_matches_mortality_predictions(spark, sample_hospital):
    expected = [
        (
            "logistic_regression",
            is_test,
            score_column,
            len(stays),
            stays.died.sum(),
            auc(stays.died, stays[score_column]),
        )
        for is_test, stays in get_validated_predictions(
            spark, sample_hospital, "died"
        ).groupby("is_test")
        for score_column in ("risk", "first_day_score")
    ]
    assert bag(models.mortality_model_quality(spark, sample_hospital)) == bag(expected)


@pytest.mark.parametrize(
    "hospital", ["worked_hospital", "messy_hospital", "sample_hospital"]
)
def test_phenotype_inertia_does_not_exceed_severity_band_baseline(
    spark, request, hospital
):
    data_dir = request.getfixturevalue(hospital)
    candidates = (
        run_reference_query("sepsis_analytics", data_dir)
        .filter("sepsis_candidate_flag = 1")
        .df()
    )
    cluster_assignments = models.organ_failure_phenotypes(spark, data_dir).toPandas()
    stays = cluster_assignments.merge(candidates, "outer", STAY_KEY, validate="1:1")
    points = stays[SCORE_COLUMNS].astype(float).fillna(0)

    def compute_squared_distances(cluster_labels) -> pd.Series:
        return ((points - points.groupby(cluster_labels).transform("mean")) ** 2).sum(
            axis=1
        )

    assert len(stays) == len(candidates) and stays.phenotype.isin(range(4)).all()
    assert stays.phenotype.nunique() == min(4, len(points.drop_duplicates()))
    assert len(points.assign(phenotype=stays.phenotype).drop_duplicates()) == len(
        points.drop_duplicates()
    )
    assert np.allclose(
        stays.centre_distance,
        np.sqrt(compute_squared_distances(stays.phenotype)),
        atol=1e-9,
    )
    severity_bands = np.digitize(stays.total_sofa_score, [5, 8, 11])
    assert (stays.centre_distance**2).sum() <= compute_squared_distances(
        severity_bands
    ).sum() + 1e-9
