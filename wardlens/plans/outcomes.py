"""Patient outcome analysis for sepsis screening and alerts."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import outcomes
from wardlens.sources.silver import Silver


def alert_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest eight alert rules of varying strictness on all labs: volume, deaths with a prior alert, and lead time."""
    silver = Silver(spark, data_dir)
    return outcomes.alert_rule_backtest(
        silver.read("admissions_clean"), silver.infections, silver.scored_labs
    )


def candidate_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily survival from first ICU arrival for sepsis candidates and others, including post-discharge deaths."""
    silver = Silver(spark, data_dir)
    return outcomes.survival_curves(
        silver.screened_stays, silver.read("patients_clean")
    )


def candidate_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ICU admission discharged alive, flag readmission within 30 days and readmission as a sepsis candidate."""
    silver = Silver(spark, data_dir)
    return outcomes.readmissions(silver.read("admissions_clean"), silver.screened_stays)
