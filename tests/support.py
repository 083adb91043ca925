"""Test helpers for building small DataFrames and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.operators.cleaning import clean_labs
from wardlens.operators.screening import score_labs
from wardlens.plans.definitions import sql_definition
from wardlens.schemas import RAW_TABLES
from wardlens.session import LARGE_INPUT_SETTING

CREATININE = 50912
BILIRUBIN = 50885
PLATELETS = 51265
OXYGEN = 50821

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Force the large-input code path regardless of input size.
FORCE_SALTING_CONF = NO_BROADCAST_CONF | {LARGE_INPUT_SETTING: "0"}
FORCE_SALTING_NO_AQE_CONF = FORCE_SALTING_CONF | {"spark.sql.adaptive.enabled": "false"}

# Map DuckDB type names to Spark type names where they differ.
_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def make_timestamp(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from 2150-01-01."""
    return datetime(2150, 1, 1) + timedelta(hours=hours, **timedelta_kwargs)


def lab(
    labevent_id: int | None, valuenum: float | None = 2.0, hours: float = 0, **columns
) -> dict:
    """Build a creatinine result for patient 1, admission 10. `columns` overrides the defaults."""
    defaults = {
        "subject_id": 1,
        "hadm_id": 10,
        "itemid": CREATININE,
        "charttime": make_timestamp(hours),
        "storetime": make_timestamp(hours),
    }
    return defaults | {"labevent_id": labevent_id, "valuenum": valuenum} | columns


def message(feed_id: int, lab_result: dict, delay_hours: float = 1) -> dict:
    """Build a feed message that arrives `delay_hours` after the lab result's charttime."""
    return lab_result | {
        "feed_id": feed_id,
        "arrived_at": lab_result["charttime"] + timedelta(hours=delay_hours),
    }


def stay(stay_id: int, hours: float | None = 0, **columns) -> dict:
    """Build a stay for patient 1, admission 10. `columns` overrides the defaults."""
    intime = None if hours is None else make_timestamp(hours)
    return {
        "subject_id": 1,
        "hadm_id": 10,
        "stay_id": stay_id,
        "intime": intime,
    } | columns


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table with a raw table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(RAW_TABLES[table_name]))


def create_raw_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), RAW_TABLES[table_name]
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], columns: str) -> DataFrame:
    schema = StructType.fromDDL(columns)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)


def inject_task_failure(rows: DataFrame) -> DataFrame:
    """Add a filter that fails any task evaluating the DataFrame."""
    return rows.repartition(2).where(
        "if(spark_partition_id() >= 0, raise_error('stopped on purpose'), true)"
    )


def create_scored_labs_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return score_labs(clean_labs(create_raw_df(spark, "labevents", rows)))


def bag(rows: DataFrame | Iterable) -> Counter:
    """Return rows as a multiset, treating NaNs as equal and rounding floats to nine decimal places."""

    def normalize(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else round(value, 9)
        return value

    return Counter(
        tuple(map(normalize, row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def get_shuffle_stats(rows: DataFrame) -> list[tuple[set[str], int]]:
    """Return each shuffle's columns and number of records written so far. The plan must be built with AQE disabled."""
    stack = [rows._jdf.queryExecution().executedPlan()]
    stats = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            stats.append(
                (
                    set(node.schema().fieldNames()),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
        stack += map(node.children().apply, range(node.children().size()))
    return stats


def run_sql(statement: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB against the raw tables in `data_dir`."""
    connection = duckdb.connect()
    for table_name in RAW_TABLES:
        connection.read_parquet(
            str(Path(data_dir, f"{table_name}.parquet"))
        ).create_view(table_name)
    return connection.sql(statement)


def run_reference_query(name: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run the named query's reference SQL in DuckDB."""
    return run_sql(sql_definition(name), data_dir)


def assert_same_rows(actual: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    expected_types = (str(dtype).lower() for dtype in expected.types)
    assert actual.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, expected_types)
    ]
    actual_rows = bag(actual)
    expected_rows = bag(expected.fetchall())
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"
