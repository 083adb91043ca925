"""Models trained on the screened stays."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.dashboards import stay_details
from wardlens.operators.phenotypes import assign_phenotypes
from wardlens.operators.risk import first_day_risk, compute_roc_auc
from wardlens.sources.silver import Silver


def _predict_mortality_risk(silver: Silver) -> DataFrame:
    return first_day_risk(
        stay_details(silver.cohort), silver.stays, silver.scored_labs, "died"
    )


def early_sepsis_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stay's probability of being a sepsis candidate from first-day features, excluding diagnoses."""
    silver = Silver(spark, data_dir)
    predictions = first_day_risk(
        silver.screened_stays, silver.stays, silver.scored_labs, "sepsis_candidate_flag"
    )
    return predictions.drop("first_day_score", "model")


def mortality_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stay's in-hospital mortality risk from first-day features."""
    return _predict_mortality_risk(Silver(spark, data_dir)).drop(
        "first_day_score", "model"
    )


def mortality_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mortality ROC AUC for the predicted risk and the first-day score, by model and train/test split."""
    predictions = _predict_mortality_risk(Silver(spark, data_dir))
    return compute_roc_auc(
        predictions, "died", ["risk", "first_day_score"], by=("model", "is_test")
    )


def organ_failure_phenotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sepsis candidates into four organ-failure phenotypes."""
    return assign_phenotypes(
        Silver(spark, data_dir).screened_stays.filter("sepsis_candidate_flag = 1")
    )
