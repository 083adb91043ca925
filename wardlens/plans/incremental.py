"""Schema evolution and incremental loads for the lab tables. Output is written to scratch directories."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.jobs import incremental
from wardlens.jobs.ingest import unify_lab_layouts
from wardlens.operators import merging
from wardlens.operators.star import FACT_KEYS
from wardlens.sources.bronze import Bronze
from wardlens.sources.scratch import scratch_folder
from wardlens.sources.silver import Silver
from wardlens.sources.tables import Layer, Table


def conform_lab_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine labs in the legacy and current schemas into one table with the current schema."""
    bronze = Bronze(spark, data_dir)
    target = Table(spark, scratch_folder(spark, "labevents"))
    return unify_lab_layouts(
        target, old=bronze.read("labevents_old"), current=bronze.read("labevents")
    )


def merge_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest version of each loaded lab, upsert the lab feed, and return the merged table."""
    bronze = Bronze(spark, data_dir)
    layer = Layer(spark, scratch_folder(spark, "silver"))
    for table in ("labevents", "lab_feed"):
        incremental.merge_labs(bronze.read(table), layer)
    return layer.read(incremental.MERGED_LABS).select(merging.CLEAN_LAB_COLUMNS)


def incremental_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table for the loaded labs, apply the lab feed, and return the facts with their change type."""
    silver = Silver(spark, data_dir)
    gold = Layer(spark, scratch_folder(spark, "gold"))
    incremental.start_star(silver.cohort, silver.bronze.read("labevents"), gold)
    return incremental.update_star_schema(silver.bronze.read("lab_feed"), gold).select(
        "labevent_id",
        *FACT_KEYS,
        "charttime",
        "valuenum",
        "sofa_score",
        "change_type",
        "created_at",
        "updated_at"
    )


def candidate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays whose score, and possibly screening result, changes when the lab feed is applied."""
    silver = Silver(spark, data_dir)
    existing, incoming = (
        merging.latest_versions(silver.bronze.read(table))
        for table in ("labevents", "lab_feed")
    )
    return merging.candidate_changes(
        silver.stays, silver.infections, existing, incoming
    )
