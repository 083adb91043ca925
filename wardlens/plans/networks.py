"""Network analysis of patients and stays linked by shared infections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators import networks
from wardlens.operators.questions import critical_codes
from wardlens.sources.silver import Silver


def shared_profile_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of critically ill patients linked by shared infection codes."""
    return networks.profile_components(critical_codes(Silver(spark, data_dir).evidence))


def shared_profile_hops(
    spark: SparkSession, data_dir: str, list_name: str = "case_review"
) -> DataFrame:
    """Return each critically ill patient's hop distance from a named patient list, via shared infection codes."""
    silver = Silver(spark, data_dir)
    source_patients = silver.bronze.read("patient_lists").filter(
        F.col("list_name") == list_name
    )
    return networks.profile_hops(critical_codes(silver.evidence), source_patients)


def ward_infection_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of transitively overlapping stays with the same care unit and infection diagnosis."""
    silver = Silver(spark, data_dir)
    return networks.ward_clusters(silver.stays, silver.infections)
