"""Apply new and corrected labs to stored tables incrementally, writing only changed rows.

These tables hold only the latest version of each lab id, whereas a full rebuild keeps every version.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.jobs.gold import FACT_TABLE, read_dimensions, write_dimensions
from wardlens.operators import star
from wardlens.operators.common import union_by_name
from wardlens.operators.merging import (
    latest_versions,
    filter_newer_than_stored,
    track_changes,
)
from wardlens.operators.screening import score_labs
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import Layer

MERGED_LABS = "labevents_sofa_merged"
_LAB_KEY = ["labevent_id"]


def merge_labs(labs: DataFrame, layer: Layer) -> None:
    """Upsert raw labs or feed messages into the layer's merged lab table, creating it on the first call.

    Versions that are no newer than the stored one are skipped, so replays are idempotent.
    """
    table = layer.table(MERGED_LABS)
    incoming = latest_versions(labs)
    if table.exists():
        incoming = filter_newer_than_stored(
            incoming, table.read(matching=labs.select(_LAB_KEY))
        )
    table.upsert(incoming, _LAB_KEY)


def start_star(
    cohort: DataFrame, labevents: DataFrame, gold: Layer, as_of: datetime | None = None
) -> None:
    """Initialize the merged lab table and the star schema that :func:`update_star_schema` maintains.

    Neither the lab table nor the fact table is bucketed by lab id. Bucketing would shuffle the facts with their
    hashed keys and scatter each admission's labs, whose keys compress well only when colocated.
    """
    as_of = as_of or star.now()
    labs = gold.table(MERGED_LABS).replace(latest_versions(labevents))
    dimensions = write_dimensions(materialize(cohort, "cohort"), labs, gold, as_of)
    facts = star.fact_of_latest_labs(score_labs(labs), dimensions, as_of)
    gold.table(FACT_TABLE).replace(facts.withColumn("change_type", F.lit("unchanged")))


def _update_components(
    old_labs: DataFrame, new_labs: DataFrame, gold: Layer, as_of: datetime
) -> None:
    """Update the lab component dimension from the old and new versions of the affected labs.

    All labs are rescanned only if a correction may have removed the last row with an item's unit of measure.
    """
    unit_columns = [*star.COMPONENT_KEY, "valueuom"]
    table = gold.table("dim_lab_component")
    existing_dim = table.read()
    removed_units = (
        existing_dim.select(unit_columns)
        .intersect(old_labs.select(unit_columns))
        .subtract(new_labs.select(unit_columns))
    )
    units = (
        union_by_name([existing_dim, new_labs])
        if removed_units.isEmpty()
        else gold.read(MERGED_LABS)
    )
    # Safe to broadcast: one row per scored item id, and the scoring rules define a fixed set of ids.
    updated_dim = track_changes(
        star.dim_lab_component(units, as_of),
        F.broadcast(existing_dim),
        "lab_component_sk",
        ["valueuom"],
    )
    table.replace(updated_dim.drop("change_type"))


def update_star_schema(
    feed: DataFrame, gold: Layer, as_of: datetime | None = None
) -> DataFrame:
    """Apply feed messages to the fact table and return it. ``change_type`` records each row's last change.

    Facts are compared with the merged labs for every id in the feed, not just those merged by this call, and
    the fact table is written last. A run interrupted at any point can therefore be completed by rerunning it.
    """
    if not gold.table(MERGED_LABS).exists():
        raise FileNotFoundError(f"{gold.root} holds no star schema made by start_star")
    as_of = as_of or star.now()
    merge_labs(feed, gold)
    lab_ids = feed.select(_LAB_KEY)
    fact_table = gold.table(FACT_TABLE)
    affected_labs = materialize(
        score_labs(gold.table(MERGED_LABS).read(matching=lab_ids)).select(
            star.FACT_MEASURES
        ),
        "labs",
    )
    existing_facts = materialize(
        fact_table.read(matching=lab_ids).drop(*star.FACT_KEYS), "facts"
    )
    _update_components(existing_facts, affected_labs, gold, as_of)

    # The hashed keys are several times as wide as the rest of a fact row, so add them after change detection.
    tracked_facts = track_changes(
        star.with_audit_columns(affected_labs, as_of),
        existing_facts,
        "labevent_id",
        star.FACT_MEASURES,
    )
    changed_facts = materialize(
        tracked_facts.filter("change_type != 'unchanged'"), "changes"
    )
    fact_table.upsert(
        star.fact_of_latest_labs(changed_facts, read_dimensions(gold), tracked=True),
        _LAB_KEY,
    )
    return fact_table.read()
