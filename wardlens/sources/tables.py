"""Versioned Parquet tables that stay readable while they are being replaced.

Overwriting a Parquet directory deletes its contents first, so an interrupted job would lose the table. Instead, each
write goes to a slot (a subdirectory) that no reader needs, and becomes visible only once its commit marker exists::

    icu_cohort_clean/slot-0000/_FINISHED-00000004-full    <- current
    icu_cohort_clean/slot-0001/                           <- uncommitted, never read
    icu_cohort_clean/slot-0002/_FINISHED-00000003-full    <- retained for in-flight readers

The last ``spark.wardlens.keptVersions`` (default 2) snapshots of a table stay readable. A process reuses the slots of
expired versions that it wrote itself, so repeated rebuilds do not increase its storage use. Versions written by other
processes are never deleted; :meth:`VersionedFolder.superseded` lists the expired ones. Concurrent writers to a table
are not supported.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.functions.text import to_sql_literal
from wardlens.operators.common import union_by_name
from wardlens.operators.salting import is_large
from wardlens.operators.sifting import split_by_bloom_filter
from wardlens.session import shuffle_partitions, run_concurrently
from wardlens.sources.filesystem import Location

RETAINED_VERSIONS_SETTING = "spark.wardlens.keptVersions"

# Hashed keys are hex strings, which zstd compresses by half and Spark's default, Snappy, cannot compress at all.
COMPRESSION = "zstd"

FULL = "full"
_CHANGES = "changes"
_COMPACTED = "compacted"  # supersedes all deltas since the last full version
_COMMIT_MARKER = "_FINISHED"
_COMPACTION_THRESHOLD = 96  # one day of micro-batches at a 15-minute trigger interval
_REWRITE_FRACTION = 0.25

# Maps each slot path created by this process to the number of the last version it started writing there.
_own_slots: dict[str, int] = {}


class Version(NamedTuple):
    number: int
    label: str
    path: str

    @classmethod
    def marked_by(cls, marker_path: str) -> "Version":
        path, _, suffix = marker_path.rpartition(f"/{_COMMIT_MARKER}-")
        number, _, label = suffix.partition("-")
        return cls(int(number), label, path)

    @property
    def marker(self) -> str:
        return f"{self.path}/{_COMMIT_MARKER}-{self.number:08d}-{self.label}"

    @property
    def slot(self) -> str:
        return self.path.rpartition("/")[2]


def version_slot_column() -> Column:
    """Extract the :attr:`Version.slot` from each row's source file path."""
    return F.regexp_extract("_metadata.file_path", r".*/(slot-\d+)/", 1)


def _active_versions(versions: Sequence[Version]) -> list[Version]:
    """Return the versions that make up the latest snapshot of the given commit history."""
    snapshot = []
    for version in versions:
        if version.label in (FULL, _COMPACTED):
            snapshot = [
                base
                for base in snapshot[:1]
                if version.label == _COMPACTED and base.label == FULL
            ]
        snapshot.append(version)
    return snapshot


class VersionedFolder:
    """A directory of numbered versions, each visible to readers only once committed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def finished(self) -> list[Version]:
        return sorted(
            map(
                Version.marked_by,
                Location(
                    self.spark, f"{self.root}/slot-*/{_COMMIT_MARKER}-*"
                ).matches(),
            )
        )

    def exists(self) -> bool:
        return bool(self.finished())

    def current(self) -> list[Version]:
        """Return the current snapshot: the last full version, if any, and the active deltas after it."""
        versions = self.finished()
        if not versions:
            raise FileNotFoundError(f"nothing has been published at {self.root}")
        return _active_versions(versions)

    def _expired(self, versions: Sequence[Version]) -> list[Version]:
        num_retained = max(int(self.spark.conf.get(RETAINED_VERSIONS_SETTING, "2")), 1)
        snapshot_ends = range(len(versions), max(len(versions) - num_retained, 0), -1)
        retained = {
            version
            for end in snapshot_ends
            for version in _active_versions(versions[:end])
        }
        return [version for version in versions if version not in retained]

    def superseded(self) -> list[str]:
        """Return the paths of expired versions, oldest first."""
        return [version.path for version in self._expired(self.finished())]

    def begin(self, label: str) -> Version:
        """Allocate the next version, which must be written in overwrite mode.

        Its slot is either new or reused from an uncommitted or expired version started by this process.
        """
        versions = self.finished()
        slot_paths = Location(self.spark, f"{self.root}/slot-*").matches()
        uncommitted = sorted(
            set(filter(_own_slots.get, slot_paths))
            - {version.path for version in versions}
        )
        expired = [
            old.path
            for old in self._expired(versions)
            if _own_slots.get(old.path) == old.number
        ]
        root = Location(self.spark, self.root).qualified()
        used_slots = {path.rpartition("/")[2] for path in slot_paths}
        unused = (
            f"{root}/{slot}"
            for slot in map("slot-{:04d}".format, count())
            if slot not in used_slots
        )
        version = Version(
            versions[-1].number + 1 if versions else 1,
            label,
            next(chain(uncommitted, expired, unused)),
        )
        _own_slots[version.path] = version.number
        return version

    def finish(self, version: Version, metadata: str = "") -> Version:
        """Commit a written version, storing ``metadata`` in its commit marker."""
        temp_marker = Location(self.spark, f"{version.path}/_DRAFT-{uuid.uuid4().hex}")
        temp_marker.write_text(metadata)
        temp_marker.move_to(version.marker)
        return version

    def publish(
        self, label: str, write_fn: Callable[[str], None], metadata: str = ""
    ) -> Version:
        """Call ``write_fn`` to overwrite the next slot, then commit the version."""
        version = self.begin(label)
        write_fn(version.path)
        return self.finish(version, metadata)

    def note(self, version: Version) -> str:
        return Location(self.spark, version.marker).read_text()


class _Layout(NamedTuple):
    """Schema and file layout stored in a commit marker. If ``buckets`` is nonzero, files are bucketed by ``key``."""

    schema: StructType
    key: list[str]
    buckets: int
    partitioned: bool


class Table(VersionedFolder):
    """A merge-on-read table that supports full replacement, inserts and upserts.

    Corrections are spread across a table's history, so rewriting the affected partitions would rewrite nearly
    the whole table. An upsert therefore writes only a delta, whose rows supersede older rows with the same key at
    read time. A large base written with a key is bucketed by that key, so neither merges nor reads shuffle it.
    A large base written without one preserves its row order, and only rows that may match a changed or requested key
    are shuffled. Once there are ``fold_after`` active versions, the deltas are compacted into one, or merged into the
    base if they have reached a quarter of its size. The new base is written with a key only if the old one was.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: Sequence[str] = (),
        fold_after: int = _COMPACTION_THRESHOLD,
    ):
        super().__init__(spark, root)
        self.partition_by = partition_by
        self.fold_after = fold_after

    @contextmanager
    def _passing_name(self) -> Iterator[str]:
        """Yield a temporary catalog table name and drop the table on exit.

        Spark supports bucketing only through the catalog. The table is external, so dropping it keeps the files.
        """
        name = f"wardlens_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write(
        self,
        label: str,
        df: DataFrame,
        key: Sequence[str] = (),
        unless_empty: bool = False,
    ) -> Version:
        version = self.begin(label)
        num_buckets = (
            shuffle_partitions(self.spark)
            if label == FULL and key and is_large(df)
            else 0
        )
        if num_buckets:
            writer = (
                df.repartition(num_buckets, *key)
                .write.bucketBy(num_buckets, *key)
                .sortBy(*key)
            )
            path = Location(self.spark, version.path).qualified()
            with self._passing_name() as temp_table:
                writer.saveAsTable(
                    temp_table,
                    "parquet",
                    "overwrite",
                    path=path,
                    compression=COMPRESSION,
                )
        else:
            output_df = (
                df.hint("rebalance", *self.partition_by) if self.partition_by else df
            )
            output_df.write.parquet(
                version.path, "overwrite", list(self.partition_by), COMPRESSION
            )
        if (
            unless_empty
            and self.spark.read.schema(df.schema).parquet(version.path).isEmpty()
        ):
            return version
        return self.finish(
            version,
            json.dumps(
                [df.schema.jsonValue(), list(key), num_buckets, bool(self.partition_by)]
            ),
        )

    def _layout(self, version: Version) -> _Layout:
        schema_json, *layout_fields = json.loads(self.note(version))
        return _Layout(StructType.fromJson(schema_json), *layout_fields)

    def _definition(self, version: Version, layout: _Layout) -> str:
        """Build the DDL that follows ``CREATE TABLE <name>`` for an external table over a version's files."""
        bucket_clause = (
            f"CLUSTERED BY ({', '.join(layout.key)}) INTO {layout.buckets} BUCKETS"
            if layout.buckets
            else ""
        )
        location = to_sql_literal(Location(self.spark, version.path).qualified())
        return f"({layout.schema.toNullable().toDDL()}) USING parquet {bucket_clause} LOCATION {location}"

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        layout = self._layout(versions[-1])
        if layout.buckets:
            with self._passing_name() as temp_table:
                self.spark.sql(
                    f"CREATE TABLE {temp_table} {self._definition(versions[-1], layout)}"
                )
                return self.spark.table(temp_table).select("*")
        reader = self.spark.read.schema(layout.schema)
        if layout.partitioned:
            return union_by_name(reader.parquet(version.path) for version in versions)
        return reader.parquet(*(version.path for version in versions))

    def _additions(
        self, versions: Sequence[Version], filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read delta versions. If they are keyed, keep only the rows from the latest version containing each key."""
        key = self._layout(versions[-1]).key
        df = self._scan(versions)
        if not key or len(versions) == 1:
            return filter_fn(df)
        slot_order = F.lit([version.slot for version in versions])
        versioned_df = filter_fn(
            df.withColumn(
                "_version", F.array_position(slot_order, version_slot_column())
            )
        )
        latest_versions = versioned_df.groupBy(key).agg(
            F.max("_version").alias("_version")
        )
        return versioned_df.join(
            latest_versions, [*key, "_version"], "left_semi"
        ).select(df.columns)

    def _fold_if_due(self, key: Sequence[str] = ()) -> None:
        versions = _active_versions(self.finished())
        if len(versions) < max(self.fold_after, 2):
            return
        base_size, *delta_sizes = (
            Location(self.spark, version.path).size() for version in versions
        )
        if (
            versions[0].label == FULL
            and sum(delta_sizes) < _REWRITE_FRACTION * base_size
        ):
            self._write(_COMPACTED, self._additions(versions[1:], lambda df: df), key)
        else:
            self._write(FULL, self.read(), self._layout(versions[0]).key)

    def _extend(self, label: str, df: DataFrame, key: Sequence[str] = ()) -> Version:
        """Write ``df`` as a new version. It is read together with the existing data, so the schemas must match."""
        if name := self._catalog_name():
            raise ValueError(
                f"{self.root} is published as {name}, so it can only be replaced as a whole"
            )
        if versions := self.finished():
            stored_dtypes = [
                (field.name, field.dataType.simpleString())
                for field in self._layout(versions[-1]).schema
            ]
            if mismatched := set(stored_dtypes) ^ set(df.dtypes):
                raise ValueError(
                    f"the rows do not fit {self.root}; these columns differ: {sorted(mismatched)}"
                )
        return self._write(label, df, key, unless_empty=label == _CHANGES)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. If ``matching`` is given, filter to its keys before merging deltas."""

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if matching is None:
                return df
            return df.join(matching.distinct(), matching.columns, "left_semi").select(
                df.columns
            )

        base_version, *deltas = self.current()
        base = self._scan([base_version])
        use_bloom_filter = (
            bool(deltas or matching is not None)
            and not self._layout(base_version).buckets
            and is_large(base)
        )
        if matching is not None:
            base = filter_by_keys(
                split_by_bloom_filter(base, matching)[0] if use_bloom_filter else base
            )
        if not deltas:
            return base
        unchanged_dfs = []
        if key := self._layout(deltas[-1]).key:
            changed_keys = filter_by_keys(self._scan(deltas)).select(key)
            if use_bloom_filter and matching is None:
                base, *unchanged_dfs = split_by_bloom_filter(base, changed_keys)
            base = base.join(changed_keys, key, "left_anti").select(base.columns)
        return union_by_name(
            [base, *unchanged_dfs, self._additions(deltas, filter_by_keys)]
        )

    def replace(self, df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Replace the table with ``df`` and return the stored rows. A large table is bucketed by ``key``, if given."""
        version = self._write(FULL, df, key)
        if name := self._catalog_name():
            self._point_catalog(name, version)
        return self._scan([version])

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``df``, replacing all stored rows for each key it contains.

        The key columns must be non-null and the same on every call. An empty upsert into an existing table
        commits no delta.
        """
        self._extend(_CHANGES if self.exists() else FULL, df, key)
        self._fold_if_due(key)

    def insert_absent(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert rows whose key is not yet in the table, leaving existing rows unchanged."""
        self.upsert(
            df.join(self.read(), list(key), "left_anti") if self.exists() else df, key
        )

    def _catalog_name(self) -> str | None:
        name_file = Location(self.spark, f"{self.root}/_NAME")
        return name_file.read_text() if name_file.exists() else None

    def _point_catalog(self, name: str, version: Version) -> None:
        layout = self._layout(version)._replace(buckets=0)
        db_path = Location(
            self.spark, f"{self.root.rpartition('/')[0]}/_database"
        ).qualified()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name.rpartition('.')[0]} LOCATION {to_sql_literal(db_path)}"
        )
        if (
            self.spark.catalog.tableExists(name)
            and self.spark.table(name).dtypes != self._scan([version]).dtypes
        ):
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} {self._definition(version, layout)}"
        )
        self.spark.sql(
            f"ALTER TABLE {name} SET LOCATION {to_sql_literal(Location(self.spark, version.path).qualified())}"
        )

    def publish_as(self, name: str) -> None:
        """Register the table in the session catalog as ``database.table``. Later replacements update its location.

        A catalog entry points to a single directory, so a table with upserted or appended deltas cannot be registered.
        """
        version, *deltas = self.current()
        if (
            deltas
            or self._layout(version).partitioned
            or self._catalog_name() not in (None, name)
        ):
            raise ValueError(
                f"{self.root} is not one plain folder, or has another name already"
            )
        if self._catalog_name() is None:
            if self.spark.catalog.tableExists(name):
                raise ValueError(f"{name} is taken by another table")
            Location(self.spark, f"{self.root}/_NAME").write_text(name)
        self._point_catalog(name, version)


class BatchLog(Table):
    """A table that appends each micro-batch of a single stream exactly once."""

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch unless it was already committed before a restart, and return its stored rows."""
        label = f"batch{batch_id}"
        latest = self.finished()[-1:]
        if not latest or latest[0].label != label:
            self._fold_if_due()
            latest = [self._extend(label, df)]
        return self._scan(latest)


class Layer:
    """A directory of named tables, such as the silver or gold layer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}")

    def batch_log(self, name: str, partition_by: Sequence[str] = ()) -> BatchLog:
        return BatchLog(self.spark, f"{self.root}/{name}", partition_by)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def replace(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Replace independent tables concurrently and return the stored DataFrames by table name."""
        return run_concurrently(
            self.spark, lambda name: self.table(name).replace(tables[name]), tables
        )
