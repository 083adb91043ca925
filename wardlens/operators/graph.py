"""The patient graph::

    Patient -ADMITTED_TO-> ICUStay -HAS_INFECTION-> InfectionDiagnosis
                                   -HAS_LAB_EVENT-> LabEvent

Each infection or lab node belongs to exactly one stay and stores its ``stay_id``, so traversing that edge
requires no join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.times import truncate_to_second
from wardlens.operators.joins import salted_join, skew_join
from wardlens.operators.questions import Evidence

_COPIES_PER_TASK = 100_000


def _build_nodes(df: DataFrame, key: str, **properties: Column) -> DataFrame:
    """Deduplicate to one node per non-null key, taking the minimum property struct so row order does not matter."""
    property_struct = F.struct(
        *(value.alias(name) for name, value in properties.items())
    )
    valid_rows = df.filter(F.col(key).isNotNull())
    return (
        valid_rows.groupBy(key)
        .agg(F.min(property_struct).alias("chosen"))
        .select(key, "chosen.*")
    )


def patient_nodes(cohort: DataFrame) -> DataFrame:
    """Build one node per patient in the cohort."""
    return _build_nodes(
        cohort,
        "subject_id",
        gender=F.col("gender"),
        age=F.col("anchor_age").cast("double"),
    )


def stay_nodes(cohort: DataFrame) -> DataFrame:
    """Build one node per stay id, even if it is recorded under two patients. Timestamps are truncated to seconds."""
    return _build_nodes(
        cohort,
        "stay_id",
        hadm_id=F.col("hadm_id"),
        intime=truncate_to_second("intime"),
        outtime=truncate_to_second("outtime"),
    )


def admitted_to_edges(cohort: DataFrame) -> DataFrame:
    """Build one ADMITTED_TO edge per distinct patient-stay pair."""
    return (
        cohort.select("subject_id", "stay_id")
        .filter("subject_id IS NOT NULL AND stay_id IS NOT NULL")
        .distinct()
    )


def infection_nodes(infections: DataFrame, stays: DataFrame) -> DataFrame:
    """Build one node per infection row and stay node in the same admission. Rows with no matching stay are dropped."""
    stay_infections = salted_join(
        infections, stays.select("hadm_id", "stay_id"), ["hadm_id"]
    )
    return stay_infections.select(
        "stay_id", "icd_code", F.col("diagnosis_title").alias("title")
    )


def lab_nodes(labs: DataFrame) -> DataFrame:
    """Build one node per lab row with a non-null ``stay_id``, keeping ``labevent_id`` if the source has it."""
    columns = [
        name
        for name in ("stay_id", "labevent_id", "charttime", "sofa_score")
        if name in labs.columns
    ]
    return (
        labs.filter("stay_id IS NOT NULL")
        .withColumn("charttime", truncate_to_second("charttime"))
        .select(columns)
    )


def with_node_ids(
    nodes: DataFrame, copies_per_task: int = _COPIES_PER_TASK
) -> DataFrame:
    """Add a unique ``node_id`` that is deterministic across runs and task retries.

    The id hashes the node's values and its index among duplicates. Duplicates are counted and then exploded
    rather than numbered with a window function, so a very large group is distributed across tasks.
    """
    node_counts = nodes.groupBy(nodes.columns).agg(F.count("*").alias("copies"))
    chunks = node_counts.withColumn(
        "first", F.expr(f"explode(sequence(1, copies, {copies_per_task}))")
    )
    is_skewed = F.col("copies") > copies_per_task
    rebalanced = chunks.filter(~is_skewed).unionByName(
        chunks.filter(is_skewed).repartition(*nodes.columns, "first")
    )
    numbered = rebalanced.withColumn(
        "copy",
        F.expr(
            f"explode(sequence(first, least(first + {copies_per_task} - 1, copies)))"
        ),
    )
    return numbered.select(
        F.sha2(F.to_json(F.struct(*nodes.columns, "copy")), 256).alias("node_id"),
        *nodes.columns,
    )


def build_admission_triplets(
    admitted_to: DataFrame, patients: DataFrame, stays: DataFrame
) -> DataFrame:
    """Join each ADMITTED_TO edge to the properties of its patient and stay nodes."""
    joined = skew_join(
        skew_join(admitted_to, patients, ["subject_id"], "left"),
        stays,
        ["stay_id"],
        "left",
    )
    return joined.select(
        "subject_id", *(name for name in joined.columns if name != "subject_id")
    )


@dataclass(frozen=True)
class Graph:
    """The four node tables and the patient-to-stay edge table.

    A persisted graph also has ``tallied_admissions``: each edge with its endpoint properties and per-stay totals.
    """

    patients: DataFrame
    stays: DataFrame
    admitted_to: DataFrame
    infections: DataFrame
    labs: DataFrame
    tallied_admissions: DataFrame | None = None

    def evidence(self) -> Evidence:
        """Return the graph as the ``Evidence`` input for cohort queries."""
        admissions = self.tallied_admissions
        if admissions is None:
            admissions = build_admission_triplets(
                self.admitted_to, self.patients, self.stays
            )
        return Evidence(admissions, self.infections, self.labs, link="stay_id")
