"""Export, load and extend the stored patient graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.jobs.checks import require_no_violations
from wardlens.operators import graph
from wardlens.operators.common import union_by_name
from wardlens.operators.graph import Graph
from wardlens.operators.joins import salted_join
from wardlens.operators.quality import find_duplicate_keys
from wardlens.operators.questions import STAY_TOTAL_COLUMNS, with_stay_totals
from wardlens.session import run_concurrently
from wardlens.sources.extracts import EXTRACTS, read_extract, write_extract
from wardlens.sources.scratch import materialize
from wardlens.sources.silver import Silver
from wardlens.sources.tables import Layer

# Table name for each node label. Edge tables use the lowercased edge type.
_NODE_TABLES = {
    "Patient": "patient",
    "ICUStay": "icu_stay",
    "InfectionDiagnosis": "infection_diagnosis",
    "LabEvent": "lab_event",
}
_EDGE_TYPES = ("ADMITTED_TO", "HAS_INFECTION", "HAS_LAB_EVENT")
_GRAPH_TABLES = (
    "patient",
    "icu_stay",
    "admitted_to",
    "infection_diagnosis",
    "lab_event",
)
_COHORT_KEYS = {
    "patient": ["subject_id"],
    "icu_stay": ["stay_id"],
    "admitted_to": ["subject_id", "stay_id"],
}


def export_extracts(spark: SparkSession, source_root: str, extract_folder: str) -> None:
    """Replace the three CSV extracts: the cohort, its infections, and the scored labs with their nearest stay."""
    silver = Silver(spark, source_root)
    extracts = {
        "icu_cohort": silver.cohort,
        "infections": silver.infections,
        "sofa_labs": silver.placed_labs,
    }
    run_concurrently(
        spark,
        lambda name: write_extract(extracts[name], extract_folder, name),
        EXTRACTS,
    )


def _build_cohort_tables(cohort: DataFrame, load: int) -> dict[str, DataFrame]:
    """Build a cohort's node and edge tables, tagged with the load number."""
    return {
        "patient": graph.patient_nodes(cohort).withColumn("patient_load", F.lit(load)),
        "icu_stay": graph.stay_nodes(cohort).withColumn("stay_load", F.lit(load)),
        "admitted_to": graph.admitted_to_edges(cohort).withColumn(
            "edge_load", F.lit(load)
        ),
    }


def _require_unique_nodes(layer: Layer) -> None:
    keys = {"patient": "subject_id", "icu_stay": "stay_id"}
    duplicates = (
        find_duplicate_keys(layer.read(name), key).withColumn("key", F.lit(key))
        for name, key in keys.items()
    )
    require_no_violations(
        union_by_name(duplicates), "the graph holds several nodes with one key"
    )


def load_graph(spark: SparkSession, extract_folder: str, graph_root: str) -> DataFrame:
    """Rebuild the four node tables and three edge tables from the extracts, and return their row counts."""
    return _replace_graph(
        Layer(spark, graph_root),
        *(read_extract(spark, extract_folder, name) for name in EXTRACTS),
    )


def store_graph(spark: SparkSession, source_root: str, graph_root: str) -> DataFrame:
    """Rebuild the graph like :func:`load_graph`, but directly from the silver tables.

    Unlike the CSV extracts, this preserves the distinction between empty strings and nulls.
    """
    silver = Silver(spark, source_root)
    labs = materialize(
        graph.lab_nodes(silver.placed_labs.drop("labevent_id")), "lab-nodes"
    )
    return _replace_graph(
        Layer(spark, graph_root), silver.cohort, silver.infections, labs
    )


def _replace_graph(
    layer: Layer, cohort: DataFrame, infections: DataFrame, labs: DataFrame
) -> DataFrame:
    stays = layer.replace(**_build_cohort_tables(cohort, load=1))["icu_stay"]
    _require_unique_nodes(layer)

    leaf_nodes = layer.replace(
        infection_diagnosis=graph.with_node_ids(
            graph.infection_nodes(infections, stays)
        ),
        lab_event=graph.with_node_ids(
            salted_join(graph.lab_nodes(labs), stays, ["stay_id"], "left_semi")
        ),
    )
    layer.replace(
        has_infection=leaf_nodes["infection_diagnosis"].select("stay_id", "node_id"),
        has_lab_event=leaf_nodes["lab_event"].select("stay_id", "node_id"),
        tallied_admission=with_stay_totals(
            Graph(*map(layer.read, _GRAPH_TABLES)).evidence()
        ),
    )
    return count_graph_elements(layer.spark, layer.root)


def count_graph_elements(spark: SparkSession, graph_root: str) -> DataFrame:
    """Count the stored nodes by label and edges by type."""
    layer = Layer(spark, graph_root)
    elements = [(label, "node", table) for label, table in _NODE_TABLES.items()]
    elements += [(label, "edge", label.lower()) for label in _EDGE_TYPES]
    return union_by_name(
        layer.read(table).selectExpr(
            f"'{label}' AS label",
            f"'{kind}' AS element_kind",
            "count(*) AS element_count",
        )
        for label, kind, table in elements
    )


def merge_cohort(cohort: DataFrame, graph_root: str, load: int) -> DataFrame:
    """Insert a cohort's new patients, stays and edges into the graph, leaving existing records unchanged.

    Returns every stored edge with its two endpoint nodes, and the load number of the edge and of each node.
    """
    layer = Layer(cohort.sparkSession, graph_root)
    tables = _build_cohort_tables(cohort, load)
    run_concurrently(
        layer.spark,
        lambda name: layer.table(name).insert_absent(tables[name], _COHORT_KEYS[name]),
        tables,
    )
    _require_unique_nodes(layer)
    edges = graph.build_admission_triplets(
        *map(layer.read, ("admitted_to", "patient", "icu_stay"))
    )
    if (totals_table := layer.table("tallied_admission")).exists():
        totals = totals_table.read().select("stay_id", *STAY_TOTAL_COLUMNS).distinct()
        totals_table.insert_absent(
            edges.join(totals, "stay_id", "left"), _COHORT_KEYS["admitted_to"]
        )
    load_columns = ["patient_load", "stay_load", "edge_load"]
    return edges.select(*edges.drop(*load_columns).columns, *load_columns)


def derive_graph(silver: Silver) -> Graph:
    """Build the graph from the silver tables without storing it. Only the expensive lab nodes are materialized."""
    stays = graph.stay_nodes(silver.stays)
    return Graph(
        patients=graph.patient_nodes(silver.cohort),
        stays=stays,
        admitted_to=graph.admitted_to_edges(silver.stays),
        infections=graph.infection_nodes(silver.infections, stays),
        labs=materialize(
            graph.lab_nodes(silver.placed_labs.drop("labevent_id")), "lab-nodes"
        ),
    )


def read_graph(spark: SparkSession, graph_root: str) -> Graph:
    """Read the graph written by :func:`load_graph`."""
    layer = Layer(spark, graph_root)
    return Graph(*map(layer.read, (*_GRAPH_TABLES, "tallied_admission")))
