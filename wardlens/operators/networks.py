"""Connected components and shortest paths over patient and stay networks.

Patients who share a code or a ward form a clique, but its pairs are never generated: a sparse edge set
with the same connectivity is used instead. The algorithms run eagerly and write each iteration to the
checkpoint directory, so losing an executor requires recomputing at most one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.times import DAY, period_number
from wardlens.operators.common import union_by_name
from wardlens.operators.joins import skew_join
from wardlens.schemas import ADMISSION_KEY, DIAGNOSIS_KEY
from wardlens.sources.scratch import materialize, materialize_with_metrics

_HOPS_PER_TABLE = 16


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's ``leader``: its min-hash neighbour or that node's own, whichever has the lower hash."""
    min_neighbours = (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(F.expr(f"min_by(neighbour, xxhash64(neighbour, {seed})) AS neighbour"))
    )
    return skew_join(
        min_neighbours, min_neighbours.toDF("neighbour", "onward"), ["neighbour"]
    ).selectExpr(
        "node",
        f"if(xxhash64(onward, {seed}) < xxhash64(neighbour, {seed}), onward, neighbour) AS leader",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` in the undirected edges ``(a, b)``, ignoring self-loops.

    Uses randomised contraction, based on Bögeholz, Brand and Todor (2020): in each iteration every node picks a nearby
    representative by hash, and nodes with the same representative merge. The graph shrinks by a constant factor each
    time, so even a long chain needs only a logarithmic number of iterations. The label is a node of the component.
    """
    contractions = []
    for iteration in count():
        canonical_edges = (
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges, metrics = materialize_with_metrics(
            canonical_edges, "links", links=F.count("*")
        )
        if not metrics["links"]:
            break
        representatives = materialize(
            _find_representatives(edges, seed=iteration), "leaders"
        )
        contractions.append(representatives)
        for endpoint in ("a", "b"):
            joined = skew_join(
                edges, representatives.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)

    labels = edges.toDF("node", "component")
    for representatives in reversed(contractions):
        labelled = skew_join(
            representatives,
            labels.withColumnRenamed("node", "leader"),
            ["leader"],
            "left",
        )
        labels = labelled.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _label_components(
    members: DataFrame, edges: DataFrame, id_column: str, prefix: str
) -> DataFrame:
    """Label each member with the id (minimum member id) and member count of the component containing its ``node``."""
    labelled = skew_join(members, connected_components(edges), ["node"], "left")
    assignments = materialize(
        labelled.select(id_column, F.coalesce("component", "node").alias("component")),
        "members",
    )
    components = assignments.groupBy("component").agg(
        F.min(id_column).alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    return skew_join(assignments, components, ["component"]).drop("component")


def profile_components(patient_codes: DataFrame) -> DataFrame:
    """Find connected components of patients linked by shared codes, from ``(subject_id, icd_code)`` pairs.

    A patient connects all of their codes, so the algorithm runs on the much smaller graph of codes.
    """
    patient_codes = materialize(patient_codes, "holders")
    representative_codes = patient_codes.groupBy("subject_id").agg(
        F.min("icd_code").alias("node")
    )
    edges = patient_codes.join(representative_codes, "subject_id").selectExpr(
        "node AS a", "icd_code AS b"
    )
    return _label_components(representative_codes, edges, "subject_id", "component")


def profile_hops(patient_codes: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each patient's minimum shared-code ``hops`` from any source, given ``(subject_id, icd_code)`` pairs.

    ``source_id`` is the smallest source patient id at that distance; both columns are null for unreachable patients.
    The breadth-first search runs over codes, so each iteration writes only its frontier of newly visited codes.
    """
    patient_codes = materialize(patient_codes, "holders")
    seeds = (
        sources.select("subject_id")
        .distinct()
        .withColumn("source_id", F.col("subject_id"))
    )
    patients, visited = seeds, []
    for hops in count(1):
        codes = (
            patient_codes.join(patients, "subject_id")
            .groupBy("icd_code")
            .agg(F.min("source_id").alias("source_id"))
        )
        if visited:
            codes = codes.join(union_by_name(visited), "icd_code", "left_anti")
        frontier, metrics = materialize_with_metrics(
            codes.withColumn("hops", F.lit(hops)), "frontier", codes=F.count("*")
        )
        visited.append(frontier)
        if not metrics["codes"]:
            break
        if len(visited) > _HOPS_PER_TABLE:
            visited = [materialize(union_by_name(visited), "reached")]
        frontier_matches = skew_join(patient_codes, frontier, ["icd_code"])
        patients = frontier_matches.groupBy("subject_id").agg(
            F.min("source_id").alias("source_id")
        )

    source_distances = seeds.join(patient_codes, "subject_id", "left_semi").withColumn(
        "hops", F.lit(0)
    )
    return (
        union_by_name(
            [
                skew_join(patient_codes, union_by_name(visited), ["icd_code"], "left"),
                source_distances,
            ]
        )
        .groupBy("subject_id")
        .agg(
            F.expr(
                "min(struct(hops, source_id)) FILTER (WHERE hops IS NOT NULL) AS nearest"
            )
        )
        .select("subject_id", "nearest.*")
    )


def _overlap_links(exposures: DataFrame, ward_keys: list[str]) -> DataFrame:
    """Link each exposure to the earlier exposure in its ward with the latest ``outtime``, if the two overlap.

    Any other exposure that covers its start also overlaps that one, so one edge per exposure is enough. The
    running maximum is computed within each day and then across days, to avoid partition skew from a busy ward.
    """
    ward_day_keys = [*ward_keys, "day"]
    preceding_frame = (Window.unboundedPreceding, -1)
    binned_exposures = exposures.filter(
        "first_careunit IS NOT NULL AND intime <= outtime"
    ).withColumns(
        {"day": period_number("intime", DAY), "reach": F.struct("outtime", "stay_id")}
    )
    prior_days_window = (
        Window.partitionBy(ward_keys).orderBy("day").rowsBetween(*preceding_frame)
    )
    prior_days_max = (
        binned_exposures.groupBy(ward_day_keys)
        .agg(F.max("reach").alias("reach"))
        .select(*ward_day_keys, F.max("reach").over(prior_days_window).alias("carried"))
    )
    intraday_window = (
        Window.partitionBy(ward_day_keys)
        .orderBy("intime", "reach")
        .rowsBetween(*preceding_frame)
    )
    return (
        binned_exposures.join(prior_days_max, ward_day_keys)
        .withColumn(
            "longest", F.greatest(F.max("reach").over(intraday_window), "carried")
        )
        .filter("intime <= longest.outtime")
        .selectExpr("stay_id AS a", "longest.stay_id AS b")
    )


def ward_clusters(stays: DataFrame, infections: DataFrame) -> DataFrame:
    """Cluster infected stays that share a care unit and diagnosis and overlap in time, directly or transitively."""
    ward_keys = ["first_careunit", *DIAGNOSIS_KEY]
    diagnoses = infections.select(*ADMISSION_KEY, *DIAGNOSIS_KEY).distinct()
    infected_stays = skew_join(stays, diagnoses, ADMISSION_KEY).select(
        "stay_id", *ward_keys, "intime", "outtime"
    )
    exposures = materialize(infected_stays, "exposures")
    members = exposures.selectExpr("stay_id", "stay_id AS node").distinct()
    return _label_components(
        members, _overlap_links(exposures, ward_keys), "stay_id", "cluster"
    )
