"""Rebuild the gold layer.

``source_root`` is either a stored silver layer or a bronze layer that is cleaned on read.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import screening, star
from wardlens.operators.star import Dimensions
from wardlens.sources.silver import Silver
from wardlens.sources.tables import Layer

FACT_TABLE = "fact_sofa_lab"
GOLD_TABLES = [
    *Dimensions._fields,
    FACT_TABLE,
    "sofa_stay_summary",
    "sepsis_candidates",
]
STAY_VIEW = "v_sepsis_analytics"
LAB_VIEW = "v_sofa_lab_analytics"


def read_dimensions(gold: Layer) -> Dimensions:
    return Dimensions(*map(gold.read, Dimensions._fields))


def write_dimensions(
    cohort: DataFrame, labs: DataFrame, gold: Layer, as_of: datetime
) -> Dimensions:
    """Rebuild the four dimensions from the cohort and the cleaned labs, and return the stored tables."""
    return Dimensions(**gold.replace(**Dimensions.of(cohort, labs, as_of)._asdict()))


def build_star(
    spark: SparkSession, source_root: str, gold_root: str, as_of: datetime | None = None
) -> DataFrame:
    """Replace the four dimensions and then the fact table, and return the stored fact table."""
    silver = Silver(spark, source_root)
    gold = Layer(spark, gold_root)
    as_of = as_of or star.now()
    dimensions = write_dimensions(silver.cohort, silver.labs, gold, as_of)
    return gold.table(FACT_TABLE).replace(
        star.fact_sofa_lab(silver.scored_labs, dimensions, as_of)
    )


def build_screening(spark: SparkSession, source_root: str, gold_root: str) -> DataFrame:
    """Replace the stay summary and the sepsis candidates, and return the stored candidates."""
    silver = Silver(spark, source_root)
    gold = Layer(spark, gold_root)
    summary = gold.table("sofa_stay_summary").replace(
        screening.stay_summary(silver.cohort, silver.scored_labs)
    )
    candidates = screening.sepsis_candidates(summary, silver.cohort, silver.infections)
    return gold.table("sepsis_candidates").replace(candidates)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame as a temporary view. For persistent views, see :mod:`wardlens.jobs.publishing`."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
