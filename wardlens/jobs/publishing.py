"""Register the stored tables in the catalog, along with two live dashboard views.

The session catalog is shared by all sessions of an application, and across applications that share a metastore.
A catalog entry is updated whenever its table is replaced, and the views are defined over the catalog entries.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from wardlens.jobs.gold import (
    GOLD_TABLES,
    LAB_VIEW,
    STAY_VIEW,
    build_screening,
    build_star,
)
from wardlens.jobs.silver import build_silver
from wardlens.operators.common import union_by_name
from wardlens.operators.dashboards import STAY_ATTRIBUTES
from wardlens.operators.screening import FLAGS, SCORES
from wardlens.session import run_concurrently
from wardlens.sources.silver import SILVER_TABLES
from wardlens.sources.tables import Layer

LAYERS = {"silver": list(SILVER_TABLES), "gold": GOLD_TABLES}

_STAY_VIEW_SQL = f"""
SELECT subject_id, hadm_id, stay_id, {", ".join([*STAY_ATTRIBUTES, *SCORES, *FLAGS])}, died
FROM (
    SELECT
        subject_id, hadm_id, stay_id,
        {", ".join(f"max({name}) AS {name}" for name in STAY_ATTRIBUTES)},
        max(int(deathtime IS NOT NULL)) AS died
    FROM {{database}}.icu_cohort_clean
    GROUP BY subject_id, hadm_id, stay_id
)
JOIN (SELECT DISTINCT subject_id, hadm_id, stay_id, {", ".join([*SCORES, *FLAGS])} FROM {{database}}.sepsis_candidates)
USING (subject_id, hadm_id, stay_id)
"""

_LAB_DETAILS = [
    "gender",
    "anchor_age",
    "race",
    "admission_type",
    "admission_location",
    "insurance",
    "stay_id",
    "first_careunit",
    "intime",
]

# The dimensions are joined to the fact table's distinct keys, so the facts are shuffled once, in a join that Spark can
# split for skewed admissions. The lab components are safe to broadcast: one row per item id in the scoring rules.
# Both lookups are grouped by their join keys, so Spark knows they cannot fan out fact rows and eliminates the join
# when a query reads none of their columns. The route key preserves skew join splitting; see salting.routed.
_LAB_VIEW_SQL = f"""
WITH facts AS (
    SELECT *, coalesce(stay_sk, '') AS stay_key, hadm_id % 2 AS route FROM {{database}}.fact_sofa_lab
), stays AS (
    SELECT stay_sk AS stay_key, max(stay_id) AS stay_id, max(first_careunit) AS first_careunit, max(intime) AS intime
    FROM {{database}}.dim_stay
    GROUP BY stay_sk
), details AS (
    SELECT
        subject_id, hadm_id, stay_key, hadm_id % 2 AS route,
        {", ".join(f"max({name}) AS {name}" for name in _LAB_DETAILS)}
    FROM (SELECT DISTINCT subject_id, hadm_id, stay_key FROM facts)
    LEFT JOIN stays USING (stay_key)
    LEFT JOIN {{database}}.dim_patient USING (subject_id)
    LEFT JOIN {{database}}.dim_admission USING (hadm_id)
    GROUP BY subject_id, hadm_id, stay_key
), items AS (
    SELECT itemid, max(valueuom) AS component_uom FROM {{database}}.dim_lab_component GROUP BY itemid
)
SELECT /*+ BROADCAST(items) */
    labevent_id, subject_id, hadm_id, itemid, sofa_component, charttime, valuenum, sofa_score,
    {", ".join(_LAB_DETAILS)}, component_uom
FROM facts
LEFT JOIN details USING (subject_id, hadm_id, stay_key, route)
LEFT JOIN items USING (itemid)
"""

_VIEWS = {STAY_VIEW: _STAY_VIEW_SQL, LAB_VIEW: _LAB_VIEW_SQL}


def publish_warehouse(
    spark: SparkSession,
    bronze_root: str,
    warehouse_root: str,
    database: str,
    appended: Mapping[str, DataFrame] | None = None,
) -> None:
    """Rebuild ``silver`` and ``gold`` under a root, and register their fourteen tables and both views in a database.

    Existing views are left unchanged. A session that caches table metadata needs ``REFRESH TABLE`` to see a
    rebuild; sessions from :func:`wardlens.session.build_session` do not cache it.
    For ``appended``, see :func:`wardlens.jobs.silver.build_silver`.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"{database!r} is not a database name")
    silver_root, gold_root = (f"{warehouse_root}/{layer}" for layer in LAYERS)
    build_silver(spark, bronze_root, silver_root, appended)
    run_concurrently(
        spark,
        lambda build: build(spark, silver_root, gold_root),
        [build_star, build_screening],
    )
    for layer, tables in LAYERS.items():
        for table in tables:
            Layer(spark, f"{warehouse_root}/{layer}").table(table).publish_as(
                f"{database}.{table}"
            )
    for view, statement in _VIEWS.items():
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {database}.{view} AS {statement.format(database=database)}"
        )


def _compute_table_stats(
    spark: SparkSession, database: str, layer: str, names: Iterable[str]
) -> Iterable[DataFrame]:
    for name in names:
        spark.catalog.refreshTable(f"{database}.{name}")
        df = spark.table(f"{database}.{name}")
        score_col = next(
            (
                column
                for column in ("sofa_score", "total_sofa_score")
                if column in df.columns
            ),
            None,
        )
        yield df.selectExpr(
            f"'{layer}' AS layer",
            f"'{name.upper()}' AS object_name",
            "count(*) AS row_count",
            f"{f'coalesce(sum({score_col}), 0)' if score_col else 'bigint(NULL)'} AS score_sum",
        )


def published_figures(spark: SparkSession, database: str) -> DataFrame:
    """Return the current row count and score sum of each published table and view, read through the catalog."""
    objects = LAYERS | {"views": list(_VIEWS)}
    return union_by_name(
        stats
        for layer, names in objects.items()
        for stats in _compute_table_stats(spark, database, layer, names)
    )
