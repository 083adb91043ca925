"""Merge legacy-schema records, incremental batches and corrections with stored data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens import schemas
from wardlens.functions.scoring import total_score
from wardlens.operators.cleaning import clean_labs
from wardlens.operators.common import conform_to_schema
from wardlens.operators.joins import skew_join
from wardlens.operators.salting import is_large
from wardlens.operators.screening import (
    score_labs,
    with_infection_flag,
    worst_component_scores,
)
from wardlens.operators.sifting import split_by_bloom_filter
from wardlens.rules import SEPSIS_SCORE
from wardlens.schemas import ADMISSION_KEY, STAY_KEY

CLEAN_LAB_COLUMNS = [*schemas.LABEVENTS.names, "sofa_component"]

# Columns that order the versions of a result, highest precedence first. Null sorts as oldest, so on equal
# storetime a feed message supersedes a bulk-loaded row, whose arrived_at is null.
_RECENCY_COLUMNS = ["storetime", "arrived_at", "feed_id"]


def _keep_latest_per_id(versions: DataFrame) -> DataFrame:
    value_columns = [
        name
        for name in CLEAN_LAB_COLUMNS
        if name not in ("labevent_id", *_RECENCY_COLUMNS)
    ]
    latest = versions.groupBy("labevent_id").agg(
        F.max(F.struct(*_RECENCY_COLUMNS, *value_columns)).alias("newest")
    )
    return latest.select("labevent_id", "newest.*").select(versions.columns)


def latest_versions(labs: DataFrame) -> DataFrame:
    """Return the latest valid record for each lab id, from raw labs, feed messages or both.

    Ties on recency are broken by the value columns. The result keeps ``arrived_at`` and
    ``feed_id``, so that merging the feed is idempotent and order-independent.
    For large inputs only the ids are shuffled, plus the full rows of ids that may have multiple versions.
    """
    valid_labs = clean_labs(conform_to_schema(labs, schemas.LAB_FEED)).filter(
        "labevent_id IS NOT NULL"
    )
    valid_labs = valid_labs.select(*CLEAN_LAB_COLUMNS, "arrived_at", "feed_id")
    if not is_large(valid_labs):
        return _keep_latest_per_id(valid_labs)
    possible_duplicates, unique_labs = split_by_bloom_filter(
        valid_labs,
        valid_labs.groupBy("labevent_id").count().filter("count > 1").drop("count"),
    )
    return _keep_latest_per_id(possible_duplicates).unionByName(unique_labs)


def filter_newer_than_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming rows that are new or supersede the stored version. Both inputs must have one row per id."""
    stored_recency = stored.select(
        "labevent_id", F.struct(*_RECENCY_COLUMNS).alias("held")
    )
    is_newer = F.col("held").isNull() | (F.struct(*_RECENCY_COLUMNS) > F.col("held"))
    return (
        incoming.join(stored_recency, "labevent_id", "left")
        .filter(is_newer)
        .drop("held")
    )


def track_changes(
    rebuilt: DataFrame, stored: DataFrame, key: str, compare_columns: list[str]
) -> DataFrame:
    """Add ``change_type`` to rebuilt rows, preserving the stored ``created_at`` and, if unchanged, ``updated_at``."""
    content = F.struct(*compare_columns)
    stored_versions = stored.select(
        key,
        F.struct(content.alias("content"), "created_at", "updated_at").alias("held"),
    )
    is_unchanged = content == F.col("held.content")
    audit_columns = {
        "change_type": F.when(F.isnull("held"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated"),
        "created_at": F.coalesce("held.created_at", "created_at"),
        "updated_at": F.when(is_unchanged, F.col("held.updated_at")).otherwise(
            F.col("updated_at")
        ),
    }
    return (
        rebuilt.join(stored_versions, key, "left")
        .withColumns(audit_columns)
        .select(*rebuilt.columns, "change_type")
    )


def candidate_changes(
    stays: DataFrame, infections: DataFrame, stored: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return the stays whose total score changes when the incoming labs are upserted into the stored labs.

    Both lab inputs come from :func:`latest_versions`. Old and new admission scores are computed in a single pass.
    """
    version = F.struct(
        F.struct(*_RECENCY_COLUMNS).alias("recency"),
        F.struct(*ADMISSION_KEY, "sofa_component", "sofa_score").alias("lab"),
    )
    stored_versions = score_labs(stored).select("labevent_id", version.alias("held"))
    incoming_versions = score_labs(incoming).select(
        "labevent_id", version.alias("sent")
    )
    labs = (
        stored_versions.join(incoming_versions, "labevent_id", "full")
        .withColumn(
            "winner",
            F.expr(
                "if(held IS NULL OR sent.recency > held.recency, sent.lab, held.lab)"
            ),
        )
        .selectExpr(
            "stack(2, 'old_score', held.lab, 'new_score', winner) AS (side, lab)"
        )
        .filter("lab IS NOT NULL")
        .select("side", "lab.*")
    )
    changed_totals = (
        worst_component_scores(labs, [*ADMISSION_KEY, "side"])
        .withColumn("total", total_score())
        .groupBy(ADMISSION_KEY)
        .agg(
            *(
                F.expr(f"max(if(side = '{side}', total, 0)) AS {side}")
                for side in ("old_score", "new_score")
            )
        )
        .filter("old_score != new_score")
    )
    was_candidate, is_candidate = (
        F.expr(f"infection_flag = 1 AND {side} >= {SEPSIS_SCORE}")
        for side in ("old_score", "new_score")
    )
    change_type = (
        F.when(is_candidate & ~was_candidate, "new_candidate")
        .when(was_candidate & ~is_candidate, "cleared")
        .otherwise("score_only")
    )
    changed_stays = skew_join(
        stays.select(STAY_KEY).distinct(),
        with_infection_flag(changed_totals, infections),
        ADMISSION_KEY,
    )
    return changed_stays.select(
        *STAY_KEY, "old_score", "new_score", change_type.alias("change_type")
    )
