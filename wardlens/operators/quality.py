"""Data quality reports. These only report problems; the jobs decide which ones fail a run."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.scoring import get_lab_component
from wardlens.operators.common import union_by_name
from wardlens.rules import ALERT_SCORE
from wardlens.schemas import ADMISSION_KEY, DIAGNOSIS_KEY, STAY_KEY

# The key column that is expected to be unique in each raw table.
UNIQUE_KEYS = {
    "patients": "subject_id",
    "admissions": "hadm_id",
    "icustays": "stay_id",
    "labevents": "labevent_id",
}

# (child table, parent table, foreign key columns)
FOREIGN_KEYS = (
    ("admissions", "patients", ["subject_id"]),
    ("icustays", "admissions", ADMISSION_KEY),
    ("diagnoses_icd", "admissions", ADMISSION_KEY),
    ("labevents", "admissions", ADMISSION_KEY),
    ("diagnoses_icd", "d_icd_diagnoses", DIAGNOSIS_KEY),
    ("labevents", "d_labitems", ["itemid"]),
)

# Reasons a raw lab row is excluded from scoring. The first null column determines the reason.
_DROP_REASONS = {
    "other_item": "sofa_component",
    "no_subject": "subject_id",
    "no_admission": "hadm_id",
    "no_charttime": "charttime",
    "no_value": "valuenum",
    "no_lab_id": "labevent_id",
}


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table, labeled with its upper-case name."""
    return union_by_name(
        df.agg(F.lit(name.upper()).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def null_key_counts(
    patients: DataFrame, admissions: DataFrame, stays: DataFrame
) -> DataFrame:
    """Return a single row counting the patients, admissions and stays with a null primary key."""
    tables = dict(zip(STAY_KEY, (patients, admissions, stays)))
    null_keys = union_by_name(
        df.filter(f"{key} IS NULL").select(F.lit(key).alias("key"))
        for key, df in tables.items()
    )
    return null_keys.agg(
        *(F.count_if(F.col("key") == key).alias(f"null_{key}s") for key in tables)
    )


def table_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows, distinct patients, and rows with a null patient, admission or stay id."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        has_null_key = " OR ".join(
            f"{key} IS NULL" for key in STAY_KEY if key in df.columns
        )
        return df.agg(
            F.lit(name.upper()).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("subject_id").alias("patient_count"),
            F.expr(f"count_if({has_null_key}) AS null_key_rows"),
        )

    return union_by_name(profile_table(name, df) for name, df in tables.items())


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicated non-null keys. ``version_count`` is 1 for exact duplicates and higher for conflicting rows."""
    versions = (
        df.filter(f"{key} IS NOT NULL")
        .groupBy(df.columns)
        .agg(F.count("*").alias("copies"))
    )
    return (
        versions.groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("version_count"))
        .filter("row_count > 1")
    )


def key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run :func:`find_duplicate_keys` on every raw table that is expected to have a unique key."""
    return union_by_name(
        find_duplicate_keys(tables[name], key).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, key in UNIQUE_KEYS.items()
    )


def count_orphans(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a single row counting all child rows, those with a null foreign key, and those with a missing parent."""
    child_key_counts = child.groupBy(*keys).agg(F.count("*").alias("copies"))
    parent_keys = parent.select(*keys).distinct().withColumn("found", F.lit(True))
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    counts = child_key_counts.join(parent_keys, list(keys), "left").selectExpr(
        "sum(copies) AS child_rows",
        f"sum(copies) FILTER (WHERE {has_null_key}) AS null_key_rows",
        f"sum(copies) FILTER (WHERE found IS NULL AND NOT ({has_null_key})) AS orphan_rows",
    )
    return counts.fillna(0)


def orphan_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run :func:`count_orphans` for every foreign key between the raw tables."""
    return union_by_name(
        count_orphans(tables[child], tables[parent], keys).select(
            F.lit(child).alias("child_table"), F.lit(parent).alias("parent_table"), "*"
        )
        for child, parent, keys in FOREIGN_KEYS
    )


def reconcile(
    table_result: DataFrame,
    graph_result: DataFrame,
    keys: Sequence[str],
    value_column: str,
) -> DataFrame:
    """Compare the table and graph results, each with one row per key, and return a single summary row."""
    left = table_result.select(*keys, F.struct(value_column).alias("table_side"))
    right = graph_result.select(*keys, F.struct(value_column).alias("graph_side"))
    return left.join(right, list(keys), "full").selectExpr(
        "count(table_side) AS table_rows",
        "count(graph_side) AS graph_rows",
        "count_if(graph_side IS NULL) AS only_table",
        "count_if(table_side IS NULL) AS only_graph",
        "count_if(table_side != graph_side) AS different_totals",
        "count(table_side) = count(graph_side) AS counts_match",
    )


def lab_funnel(labevents: DataFrame, stays: DataFrame) -> DataFrame:
    """Count all raw lab rows by outcome: the drop reason or, if scored, whether the admission has an ICU stay."""
    drop_reason = F.coalesce(
        *(F.when(F.isnull(column), name) for name, column in _DROP_REASONS.items())
    )
    lab_counts = (
        labevents.withColumn("sofa_component", get_lab_component("itemid"))
        .groupBy(*ADMISSION_KEY, drop_reason.alias("reason"))
        .agg(F.count("*").alias("labs"))
    )
    icu_admissions = (
        stays.select(ADMISSION_KEY).distinct().withColumn("reach", F.lit("scored_icu"))
    )
    outcome = F.coalesce("reason", "reach", F.lit("scored_outside_icu"))
    outcomes = [*_DROP_REASONS, "scored_outside_icu", "scored_icu"]
    return (
        lab_counts.join(icu_admissions, ADMISSION_KEY, "left")
        .withColumn("outcome", outcome)
        .selectExpr(
            "sum(labs) AS total",
            *(f"sum(labs) FILTER (WHERE outcome = '{o}') AS {o}" for o in outcomes),
        )
        .unpivot("total", outcomes, "outcome", "row_count")
        .filter("row_count IS NOT NULL")
        .selectExpr("outcome", "row_count", "row_count / total AS share")
    )


def unit_audit(labs: DataFrame, lab_items: DataFrame) -> DataFrame:
    """Summarize each scored lab item by unit. Scoring ignores units, so an unexpected unit raises false alerts."""
    unit_stats = labs.groupBy("itemid", "valueuom").agg(
        F.count("*").alias("lab_count"),
        F.count_if(F.col("sofa_score") >= ALERT_SCORE).alias("alert_count"),
        F.min("valuenum").alias("min_value"),
        F.max("valuenum").alias("max_value"),
    )
    labels = lab_items.groupBy("itemid").agg(F.max("label").alias("label"))
    return (
        unit_stats.withColumn(
            "item_share",
            F.col("lab_count") / F.sum("lab_count").over(Window.partitionBy("itemid")),
        )
        .join(labels, "itemid", "left")
        .select(
            "itemid",
            "valueuom",
            "label",
            "lab_count",
            "alert_count",
            "item_share",
            "min_value",
            "max_value",
        )
    )
