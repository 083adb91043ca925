"""The bronze layer: raw tables, as delivered.

::

    <root>/labevents.parquet                        bulk-loaded rows, if any
    <root>/deliveries/labevents/slot-0000/records   one load's records; those with a rejection reason are quarantined
    <root>/deliveries/labevents/slot-0000/files     one audit row per file in that load

Any folder of ``<table>.parquet`` files is therefore a valid bronze layer.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlens.operators.common import conform_to_schema, union_by_name
from wardlens.schemas import BRONZE_TABLES, RAW_TABLES
from wardlens.session import run_concurrently
from wardlens.sources.delivery import Delivery, parse_records, route_files_to_tables
from wardlens.sources.filesystem import Location
from wardlens.sources.scratch import materialize
from wardlens.sources.streams import start_stream
from wardlens.sources.tables import VersionedFolder

log = logging.getLogger(__name__)

_LOAD_AUDIT_SCHEMA = "file_name string, tbl string, status string, loaded_rows long, rejected_rows long, remark string"


def _record_schema(table: str) -> str:
    return f"{BRONZE_TABLES[table].toDDL()}, file_name string, line_text string, reason string"


class Bronze:
    """Reads the raw tables under a root path and ingests deliveries into them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def bulk_path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def _loads(self, table: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/deliveries/{table}")

    def _read_loads(
        self, tables: Iterable[str], subfolder: str, schema: str
    ) -> DataFrame:
        paths = [
            f"{load.path}/{subfolder}"
            for table in tables
            for load in self._loads(table).finished()
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, table: str) -> DataFrame:
        """Read all rows of a table using its declared schema."""
        dfs = []
        if Location(self.spark, self.bulk_path(table)).exists():
            dfs.append(
                self.spark.read.schema(RAW_TABLES[table]).parquet(self.bulk_path(table))
            )
        if Location(self.spark, self._loads(table).root).exists():
            dfs.append(self.accepted(table).drop("file_name"))
        if not dfs:
            raise FileNotFoundError(f"there is no table {table} at {self.root}")
        return union_by_name(dfs)

    def read_all(self, tables: Iterable[str] = BRONZE_TABLES) -> dict[str, DataFrame]:
        return {table: self.read(table) for table in tables}

    def records(self, table: str) -> DataFrame:
        """Return all records delivered for a table so far, with a ``reason`` on those that were rejected."""
        return self._read_loads([table], "records", _record_schema(table))

    def accepted(self, table: str) -> DataFrame:
        """Return the valid rows from delivered files, with their source ``file_name``."""
        return (
            self.records(table)
            .filter("reason IS NULL")
            .select(*BRONZE_TABLES[table].names, "file_name")
        )

    def quarantine(self, tables: Iterable[str] = BRONZE_TABLES) -> DataFrame:
        """Return the raw rejected records with their table, source file and rejection reason."""
        return union_by_name(
            self.records(table)
            .filter("reason IS NOT NULL")
            .select(
                F.lit(table.upper()).alias("tbl"), "file_name", "line_text", "reason"
            )
            for table in tables
        )

    def receipts(self, tables: Iterable[str] = BRONZE_TABLES) -> DataFrame:
        """Return one audit row per file load attempt (``loaded`` or ``damaged``), with counts and any ``remark``."""
        return self._read_loads(tables, "files", _LOAD_AUDIT_SCHEMA)

    def _append(self, delivery: Delivery, table: str, files: DataFrame) -> DataFrame:
        """Write the records and audit rows for a table's new files in one commit, and return the audit rows."""

        def write_load(path: str) -> None:
            parsed = parse_records(
                delivery.data_records(files.filter("status = 'loaded'")),
                BRONZE_TABLES[table],
            )
            parsed = parsed.withColumn(
                "line_text",
                F.expr("if(reason IS NULL, NULL, make_valid_utf8(line_text))"),
            )
            parsed.write.parquet(f"{path}/records", "overwrite")
            stored = self.spark.read.schema(_record_schema(table)).parquet(
                f"{path}/records"
            )
            counts = stored.groupBy("file_name").agg(
                F.expr("count_if(reason IS NULL) AS loaded_rows"),
                F.expr("count(reason) AS rejected_rows"),
            )
            audit_rows = files.select("file_name", "tbl", "status", "remark").join(
                counts, "file_name", "left"
            )
            audit_rows.fillna(0).write.parquet(f"{path}/files", "overwrite")

        return self.spark.read.schema(_LOAD_AUDIT_SCHEMA).parquet(
            f"{self._loads(table).publish('load', write_load).path}/files"
        )

    def _take_in(
        self,
        delivery: Delivery,
        listing: DataFrame,
        tables: list[str],
        pattern: str | None,
    ) -> DataFrame:
        for table in tables:
            Location(self.spark, self._loads(table).root).make_folder()
        routed_files = route_files_to_tables(listing, tables, pattern)
        loaded_files = self.receipts(tables).filter("status = 'loaded'")
        new_files = materialize(
            delivery.inspected(
                routed_files.join(loaded_files, "file_name", "left_anti")
            ),
            "files",
        )
        targets, damaged_count = new_files.selectExpr(
            "collect_set(tbl)", "count_if(status = 'damaged')"
        ).first()
        if damaged_count:
            log.warning(
                "%d files are damaged and were not loaded; see the receipts",
                damaged_count,
            )
        audit_by_table = run_concurrently(
            self.spark,
            lambda tbl: self._append(
                delivery, tbl.lower(), new_files.filter(F.col("tbl") == tbl)
            ),
            targets,
        )
        skipped_files = routed_files.join(
            loaded_files, "file_name", "left_semi"
        ).withColumn("status", F.lit("skipped"))
        return union_by_name(
            [
                conform_to_schema(skipped_files, loaded_files.schema).fillna(0),
                *audit_by_table.values(),
            ]
        )

    def load(
        self, folder: str, tables: Iterable[str] = BRONZE_TABLES, multiline: bool = True
    ) -> DataFrame:
        """Incrementally load the new files under a folder, and return an audit row for each file.

        Files are identified by name and ``skipped`` if already loaded. A file that cannot be fully read is marked
        ``damaged``: it adds no rows, does not block other files, and is loaded once redelivered intact. A table's
        accepted, rejected and audit rows are committed atomically, so an interruption causes no loss or duplicates.
        """
        delivery = Delivery(self.spark, folder, multiline)
        return self._take_in(delivery, delivery.listing(), list(tables), pattern=None)

    def watch(
        self,
        folder: str,
        table: str,
        interval: str | None = None,
        multiline: bool = True,
        pattern: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that ingests one table's files as they arrive, in the same way as :meth:`load`.

        File names are matched against the glob ``pattern`` if given, and the default naming convention otherwise.
        """
        delivery = Delivery(self.spark, folder, multiline)

        def ingest_batch(listing: DataFrame, _: int) -> None:
            self._take_in(delivery, materialize(listing, "listing"), [table], pattern)

        writer = delivery.arrivals().writeStream.foreachBatch(ingest_batch)
        return start_stream(writer, f"{self._loads(table).root}/checkpoint", interval)
