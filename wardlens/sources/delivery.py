"""Route delivered CSV files to their target tables, and parse and validate their records.

A *record* is a row with ``file_name`` and ``line_text``, the raw text, which may span multiple lines.
Where headers are included, ``line_no`` orders the records of a file and the first is its header.
"""

import fnmatch
import logging
from collections.abc import Iterator, Sequence
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.functions.fields import has_bad_type, has_long_text
from wardlens.operators.common import union_by_name
from wardlens.schemas import BRONZE_TABLES
from wardlens.session import (
    large_input_bytes,
    add_import_root_to_workers,
    shuffle_partitions,
)
from wardlens.sources.csv_files import (
    COMPRESSED_SUFFIXES,
    FileListingDataSource,
    read_record_batches,
    inspect_file,
    list_files,
)
from wardlens.sources.filesystem import Location
from wardlens.sources.scratch import materialize

log = logging.getLogger(__name__)

# Files whose name contains this marker are routed to labevents. All others are routed by table name prefix.
_LAB_FILE_MARKER = "labevents_part_"
_PREFIX_MATCHED_TABLES = [table for table in BRONZE_TABLES if table != "labevents"]

_RAW_RECORD_SCHEMA = "file_name string, line_no long, line_text binary"

# Quotes are escaped by doubling them, so a backslash is a literal character.
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "_misfit"}
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
# Spark's CSV parser throws on more than 20,480 fields. Records up to this size cannot reach that limit.
_SAFE_RECORD_BYTES = 20_000


def target_table() -> Column:
    """Return an expression that maps ``file_name`` to its raw table, or to null if the file should be ignored."""
    cases = " ".join(
        f"WHEN startswith(file_name, '{table}_') THEN '{table}'"
        for table in _PREFIX_MATCHED_TABLES
    )
    return F.expr(
        f"CASE WHEN contains(file_name, '{_LAB_FILE_MARKER}') THEN 'labevents' {cases} END"
    )


def route_files_to_tables(
    listing: DataFrame, tables: Sequence[str], pattern: str | None = None
) -> DataFrame:
    """Return the files for ``tables``, deduplicated by name, with the target table in ``tbl``.

    A glob ``pattern`` overrides the default routing and assigns matching files to the first table.
    """
    table = target_table()
    if pattern:
        table = F.when(
            F.col("file_name").rlike(f"^{fnmatch.translate(pattern)}"), tables[0]
        )
    files = listing.filter(table.isin(*tables)).groupBy(
        "file_name", F.upper(table).alias("tbl")
    )
    return files.agg(
        F.min("path").alias("path"), F.min_by("size", "path").alias("size")
    )


def _inspect_files(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [inspect_file(folder_uri, path) for path in batch["path"].to_pylist()]
        statuses = pa.array(
            ["damaged" if is_damaged else "loaded" for is_damaged, _ in results],
            pa.string(),
        )
        remarks = pa.array([remark for _, remark in results], pa.string())
        yield batch.append_column("status", statuses).append_column("remark", remarks)


def _read_file_splits(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        line_no = split["start"] or 0
        byte_range = None if split["start"] is None else (split["start"], split["end"])
        for records in filter(
            None, read_record_batches(folder_uri, split["path"], byte_range)
        ):
            yield pa.record_batch(
                {
                    "file_name": pa.repeat(split["file_name"], len(records)),
                    "line_no": pa.array(
                        range(line_no, line_no + len(records)), pa.int64()
                    ),
                    "line_text": pa.array(records, pa.binary()),
                }
            )
            line_no += len(records)


class Delivery:
    """A folder of plain and compressed CSV files.

    Compressed files and files whose quoted fields may contain line breaks are not splittable, so one task reads each.
    If the supplier guarantees single-line records, pass ``multiline=False`` to split large uncompressed files.
    """

    def __init__(self, spark: SparkSession, folder: str, multiline: bool = True):
        add_import_root_to_workers(spark)
        self._spark = spark
        self._uri = Location(spark, folder).uri()
        self._multiline = multiline

    def listing(self) -> DataFrame:
        return self._spark.createDataFrame(list_files(self._uri))

    def arrivals(self) -> DataFrame:
        """Return :meth:`listing` as a stream, with a micro-batch whenever a file arrives or changes."""
        self._spark.dataSource.register(FileListingDataSource)
        return (
            self._spark.readStream.format(FileListingDataSource.name())
            .option("folder", self._uri)
            .load()
        )

    def inspected(self, files: DataFrame) -> DataFrame:
        """Check each listed file's integrity, adding its expected load ``status`` and a ``remark`` on any problem."""
        schema = f"{files.schema.toDDL()}, status string, remark string"
        repartitioned = files.repartition(self._spark.sparkContext.defaultParallelism)
        return repartitioned.mapInArrow(
            partial(_inspect_files, folder_uri=self._uri), schema
        )

    def records(self, files: DataFrame) -> DataFrame:
        """Read the records of the listed files, which must be intact. Headers are included with ``line_no`` 0.

        If one unsplittable file is much larger than the rest, the records are repartitioned to avoid downstream skew.
        """
        max_bytes = (
            self._spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        is_compressed = F.exists(
            F.lit(list(COMPRESSED_SUFFIXES)), lambda suffix: F.endswith("path", suffix)
        )
        offsets = F.when(
            ~is_compressed & F.lit(not self._multiline),
            F.sequence(F.lit(0), "size", F.lit(max_bytes)),
        )
        splits = files.withColumn("start", F.explode_outer(offsets)).withColumn(
            "end", F.col("start") + max_bytes
        )
        split_bytes = F.coalesce(F.least("size", "end") - F.col("start"), "size")
        count, largest, total = (
            splits.agg(F.count("*"), F.max(split_bytes), F.sum(split_bytes))
            .fillna(0)
            .first()
        )

        parallelism = self._spark.sparkContext.defaultParallelism
        splits = splits.repartition(
            max(min(count, max(parallelism, total // max_bytes)), 1)
        )
        records = splits.mapInArrow(
            partial(_read_file_splits, folder_uri=self._uri), _RAW_RECORD_SCHEMA
        )
        if largest > max(large_input_bytes(self._spark), 2 * total / parallelism):
            records = records.repartition(shuffle_partitions(self._spark))
        return records.withColumn("line_text", F.col("line_text").cast("string"))

    def data_records(self, files: DataFrame) -> DataFrame:
        """Return the non-empty data records. Each file's first record is always treated as a header and dropped."""
        return (
            self.records(files)
            .filter("line_no > 0 AND line_text != ''")
            .drop("line_no")
        )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all readable files under a folder, including headers, for inspection before a load."""
    delivery = Delivery(spark, folder)
    files = materialize(delivery.inspected(delivery.listing()), "files")
    for file in files.filter("status = 'damaged'").toLocalIterator():
        log.warning("%s is damaged: %s", file.file_name, file.remark)
    return delivery.records(files.filter("status = 'loaded'"))


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse records into the schema's columns by position, and add a rejection ``reason`` (null if valid)."""
    string_schema = ", ".join(f"{name} string" for name in (*schema.names, "_misfit"))
    line = F.col("line_text")
    has_expected_field_count = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(schema) - 1}}}\z"
    )
    is_safe_to_parse = (
        F.octet_length(line) <= _SAFE_RECORD_BYTES
    ) | has_expected_field_count
    # The generator blocks predicate pushdown, so each record is parsed once rather than once per field.
    parsed = F.from_csv(
        F.when(is_safe_to_parse, line).otherwise("one field"),
        string_schema,
        _CSV_OPTIONS,
    )
    fields = records.select("*", F.inline(F.array(parsed)))
    reason = (
        F.when(F.isnotnull("_misfit"), "field_count")
        .when(has_bad_type(schema), "bad_type")
        .when(has_long_text(schema), "too_long")
        .when(~F.is_valid_utf8(line), "bad_encoding")
    )
    cast_exprs = (
        f"try_cast({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return fields.withColumn("reason", reason).selectExpr(
        *cast_exprs, *records.columns, "reason"
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that a load would reject, with their table and reason. ``records`` must include headers."""
    routed = records.filter("line_text != ''").withColumn("tbl", target_table())
    rejected = union_by_name(
        parse_records(routed.filter(F.col("tbl") == table), schema).select(
            *routed.columns, "reason"
        )
        for table, schema in BRONZE_TABLES.items()
    ).filter("reason IS NOT NULL")
    headers = records.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    return rejected.join(headers, ["file_name", "line_no"], "left_anti").select(
        F.upper("tbl").alias("tbl"), "file_name", "line_text", "reason"
    )


def check_headers(records: DataFrame) -> DataFrame:
    """Validate each file's header against its table schema. Loading is positional and does not detect mismatches."""
    files = records.groupBy("file_name").agg(
        F.min_by("line_text", "line_no").alias("header"),
        F.expr("count_if(line_text != '') AS filled"),
    )
    normalized_header = F.translate("header", ascii_uppercase + '"', ascii_lowercase)
    actual_columns = F.transform(
        F.split(normalized_header, ","), lambda name: F.trim(name)
    )
    expected_columns = F.coalesce(
        *(
            F.when(F.col("tbl") == table, F.lit(schema.names))
            for table, schema in BRONZE_TABLES.items()
        )
    )
    status = (
        F.when(F.isnull("tbl"), "ignored")
        .when(actual_columns == expected_columns, "ok")
        .when(
            F.sort_array(actual_columns) == F.sort_array(expected_columns), "reordered"
        )
        .otherwise("different")
    )
    return files.withColumn("tbl", target_table()).select(
        "file_name",
        F.upper("tbl").alias("tbl"),
        status.alias("status"),
        F.expr("filled - int(header != '') AS record_count"),
    )
