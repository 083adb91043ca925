"""CSV exports with headers for external tools, mainly the three extracts used to load the graph."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.times import truncate_to_second
from wardlens.sources.tables import FULL, VersionedFolder

# The columns of each extract, and the types they are cast to on read.
EXTRACTS = {
    "icu_cohort": {
        "subject_id": "bigint",
        "gender": "string",
        "anchor_age": "double",
        "stay_id": "bigint",
        "hadm_id": "bigint",
        "intime": "timestamp_ntz",
        "outtime": "timestamp_ntz",
    },
    "infections": {
        "hadm_id": "bigint",
        "icd_code": "string",
        "diagnosis_title": "string",
    },
    "sofa_labs": {
        "stay_id": "bigint",
        "charttime": "timestamp_ntz",
        "sofa_score": "int",
    },
}


def export_csv(df: DataFrame, root: str) -> str:
    """Publish ``df`` as CSV with a header, replacing any previous export, and return the output folder."""
    writer = df.write.mode("overwrite").options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    )
    return VersionedFolder(df.sparkSession, root).publish(FULL, writer.csv).path


def write_extract(df: DataFrame, folder: str, name: str) -> None:
    """Export the columns of the named extract with uppercase headers."""
    export_csv(
        df.selectExpr(*(f"{column} AS {column.upper()}" for column in EXTRACTS[name])),
        f"{folder}/{name}",
    )


def _cast_column(column: str, data_type: str) -> Column:
    if data_type == "timestamp_ntz":
        return truncate_to_second(f"try_cast({column} AS timestamp_ntz)")
    # Cast ints via double, because other tools often write a score as "2.0".
    source_expr = f"try_cast({column} AS double)" if data_type == "int" else column
    return F.expr(f"try_cast({source_expr} AS {data_type})")


def read_extract_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read an extract produced by any tool, matching columns by header name.

    Invalid numbers and timestamps become null, and timestamps are truncated to the second. Columns may be
    in any order, but the order must be the same in all part files of an extract.
    """
    columns = EXTRACTS[name]
    # Only string columns can contain line breaks. The lab extract has none, so its large files stay splittable.
    raw_df = spark.read.csv(
        path,
        header=True,
        escape='"',
        multiLine="string" in columns.values(),
        enforceSchema=False,
    )
    return raw_df.select(
        *(
            _cast_column(column, data_type).alias(column)
            for column, data_type in columns.items()
        )
    )


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest version of an extract published to a folder by :func:`write_extract`."""
    return read_extract_files(
        spark, VersionedFolder(spark, f"{folder}/{name}").current()[-1].path, name
    )
