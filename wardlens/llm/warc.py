"""Writer and reader for WARC archives of web pages.

Output is deterministic: the same pages always produce byte-identical files. Records are range-partitioned and sorted
by page id using splitters that depend only on the data, and all headers are derived from the pages. Each file is
written under a temporary name and renamed when complete, so task retries are idempotent. An archive exists only once
its manifest is committed, and readers open only the files listed in the manifest.
"""

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm import warc_format
from wardlens.llm.support.batches import Columns, map_batches, iter_batch_slices
from wardlens.llm.support.rows import PassthroughTable, nulls_last_rank, utf8
from wardlens.llm.support.splitters import Splitters, fit_splitters, target_range_size
from wardlens.operators.common import union_by_name
from wardlens.operators.joins import salted_join
from wardlens.session import shuffle_partitions
from wardlens.sources.filesystem import Location
from wardlens.sources.scratch import Workspace, workspace

_MANIFEST_SCHEMA = "file_name string, records long, bytes long, sha256 string"
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary, file_name string"
)
_FILE_INFO = b"software: wardlens\r\nformat: WARC File Format 1.1\r\n"
_HEADER_BYTES = 512
_BUFFER_BYTES = 1 << 22


@dataclass(frozen=True)
class _Writer:
    """Executor-side writer that turns a task's sorted ranges into WARC files."""

    folder: str
    file_bytes: int
    revisit_bytes: int
    date: str
    level: int

    def _record_id(self, *id_parts: object) -> str:
        return (
            f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr((self.date, *id_parts)))}>"
        )

    def _page_record(self, page: dict, original: dict | None, copy_idx: int) -> bytes:
        payload = page["payload"]
        digest = warc_format.format_digest(hashlib.sha256(payload).digest())
        uri = warc_format.escape_header_uri(page["url"])
        headers = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": self._record_id(page["key"], digest, copy_idx),
            "WARC-Date": self.date,
            "WARC-Target-URI": uri,
            "WARC-Page-ID": page["page_id"],
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http; msgtype=response",
        }
        if original:
            headers |= {
                "WARC-Profile": warc_format.REVISIT_PROFILE,
                "WARC-Refers-To": self._record_id(original["key"], digest, 0),
                "WARC-Refers-To-Target-URI": warc_format.escape_header_uri(
                    original["url"]
                ),
                "WARC-Refers-To-Date": self.date,
                "WARC-Refers-To-Page-ID": original["page_id"],
            }
        block = warc_format.build_http_header(len(payload)) + (
            b"" if original else payload
        )
        return warc_format.compress_record(headers, block, self.level)

    def _page_records(self, rows: Iterator[dict]) -> Iterator[bytes]:
        """Yield one record per page copy. Within each key, the revisit marker (if any) must precede the page rows."""
        for _, key_rows in groupby(rows, itemgetter("key")):
            original, copy_idx = None, 0
            for row in key_rows:
                if row["original"]:
                    original = row["original"]
                    continue
                for _ in range(row["copies"]):
                    yield self._page_record(row, original, copy_idx)
                    copy_idx += 1
                    if len(row["payload"]) >= self.revisit_bytes:
                        original = original or row

    def _info_record(self, file_name: str) -> bytes:
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": self._record_id(file_name),
            "WARC-Date": self.date,
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        return warc_format.compress_record(headers, _FILE_INFO, self.level)

    def _write_range(
        self, range_id: int, records: Iterator[bytes]
    ) -> Iterator[Columns]:
        fs, folder = FileSystem.from_uri(self.folder)
        record, part = next(records, None), 0
        while record:
            file_name = f"pages-{range_id:05d}-{part:05d}.warc.gz"
            temp_path = f"{folder}/.{file_name}.{uuid.uuid4().hex}.open"
            info_record = self._info_record(file_name)
            digest = hashlib.sha256(info_record)
            size = len(info_record)
            count = 0
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as file:
                file.write(info_record)
                while record and (not count or size + len(record) <= self.file_bytes):
                    file.write(record)
                    digest.update(record)
                    size, count, record = (
                        size + len(record),
                        count + 1,
                        next(records, None),
                    )
            fs.move(temp_path, f"{folder}/{file_name}")
            yield [file_name], [count], [size], [digest.hexdigest()]
            part += 1

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        slices = (
            batch[span]
            for batch in batches
            for span in iter_batch_slices(_BUFFER_BYTES, batch["payload"])
        )
        rows = (row for batch_slice in slices for row in batch_slice.to_pylist())
        for range_id, range_rows in groupby(rows, itemgetter("range")):
            yield from self._write_range(range_id, self._page_records(range_rows))


def _extract_record_metadata(keyed: DataFrame) -> DataFrame:
    """Replace each payload with its digest, its length and the ``size`` that the row contributes to a range."""
    size = (F.length("payload").cast("long") + _HEADER_BYTES) * F.col("copies")
    metadata_cols = {
        "digest": F.unhex(F.sha2("payload", 256)),
        "payload_bytes": F.length("payload"),
        "size": size,
    }
    return keyed.withColumns(metadata_cols).drop("payload")


def _run_length_encode(
    keyed: DataFrame, metadata: DataFrame, run_bytes: float, work: Workspace
) -> DataFrame:
    """Collapse each hot key's duplicate rows into runs, each a single row with its own key and a ``copies`` count."""
    run_count = F.least(F.count("*"), F.ceil(F.sum("size") / run_bytes))
    hot_keys = (
        metadata.groupBy("key")
        .agg(F.count("*").alias("total"), run_count.alias("runs"))
        .filter("runs > 1")
    )
    # Safe to broadcast: each hot key is larger than a range, so their count is below the bounded number of ranges.
    hot_keys = F.broadcast(work.table(hot_keys))
    runs = (
        keyed.join(hot_keys, "key")
        .distinct()
        .withColumn("run", F.explode(F.expr("sequence(0L, runs - 1)")))
    )
    runs = runs.withColumn("key", F.col("key").withField("run", F.col("run")))
    runs = runs.withColumn("copies", F.expr("(total + run) DIV runs"))
    return keyed.join(hot_keys, "key", "left_anti").unionByName(
        runs.select(keyed.columns)
    )


def _plan_range_partitions(
    keyed: DataFrame, least_ranges: int, range_bytes: int, work: Workspace
) -> tuple[DataFrame, DataFrame, Splitters]:
    """Return the rows to write, their metadata and splitters, run-length encoding hot keys so they can be split."""
    metadata = work.table(_extract_record_metadata(keyed))
    splitters, ranges = fit_splitters(
        metadata.select("key", "size"), least_ranges, range_bytes
    )
    target_size = target_range_size(
        sum(stats.size for stats in ranges), least_ranges, range_bytes
    )
    if any(
        stats.rows > 1 and stats.size > target_size and not stats.divisible
        for stats in ranges
    ):
        keyed = _run_length_encode(keyed, metadata, target_size, work)
        metadata = work.table(_extract_record_metadata(keyed))
        splitters, _ = fit_splitters(
            metadata.select("key", "size"), least_ranges, range_bytes
        )
    return keyed, metadata, splitters


def _find_revisits(metadata: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the ``key`` of each page with a duplicate payload, with the first occurrence as its ``original``."""
    candidates = metadata.filter(F.col("payload_bytes") >= min_revisit_bytes)
    originals = (
        candidates.groupBy("digest")
        .agg(
            F.min(F.struct("key", "page_id", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .filter("pages > 1")
    )
    joined = salted_join(
        candidates.select("digest", "key"),
        originals,
        ["digest"],
        spread=F.col("key.page"),
    )
    return joined.filter("key != original.key").select("key", "original")


def write_archive(
    pages: DataFrame,
    folder: str,
    file_bytes: int = 1 << 30,
    range_bytes: int = 1 << 32,
    least_ranges: int = 32,
    min_revisit_bytes: int = 100,
    date: str = "1970-01-01T00:00:00Z",
    compression_level: int = 6,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new archive and return its manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a response
    and the others as revisit records that refer to it and omit the payload. Pages are partitioned into at least
    ``least_ranges`` ranges of up to roughly ``range_bytes``, and a range rolls over to a new file before the compressed
    size would exceed ``file_bytes``. ``folder`` must be accessible to Arrow on every executor: a shared mount, HDFS or
    an object store.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Null ids sort last, and ties
    are broken by row hash. Each duplicate row gets its own record. Other columns are ignored. Empty input produces an
    empty manifest. Raises FileExistsError if ``folder`` already contains a manifest.
    """
    spark = pages.sparkSession
    if Location(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds an archive")
    location = Location(spark, folder)
    location.make_folder()
    writer = _Writer(
        location.uri(), file_bytes, min_revisit_bytes, date, compression_level
    )

    page_hash = F.xxhash64("page_id", "url", utf8("html"))
    keyed = PassthroughTable(pages, "page_id", "url", "html").rows.select(
        F.struct(
            nulls_last_rank("page_id").alias("id"),
            page_hash.alias("page"),
            F.lit(0).cast("long").alias("run"),
        ).alias("key"),
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        utf8("html").alias("payload"),
        F.lit(1).cast("long").alias("copies"),
    )
    with workspace(spark, "warc") as work:
        keyed, metadata, splitters = _plan_range_partitions(
            keyed, least_ranges, range_bytes, work
        )

        # Union the revisit markers with the pages and sort them together, so payloads are shuffled only once.
        rows = union_by_name(
            [keyed, _find_revisits(metadata, min_revisit_bytes)]
        ).withColumn("range", splitters.range_number())
        sorted_rows = rows.repartitionById(
            len(splitters.boundaries) + 1, "range"
        ).sortWithinPartitions(
            "range", "key.id", "key.page", "key.run", F.isnull("original")
        )
        staging_path = f"{folder}/.manifest.{uuid.uuid4().hex}.open"
        map_batches(sorted_rows, writer.write, _MANIFEST_SCHEMA).write.json(
            staging_path
        )
    Location(spark, staging_path).move_to(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed manifest: ``file_name``, ``records`` (page count), ``bytes`` and ``sha256`` for each file."""
    return spark.read.schema(_MANIFEST_SCHEMA).json(
        f"{folder}/manifest", mode="FAILFAST"
    )


def _parse_page_record(headers: dict[str, str], block: bytes, file_name: str) -> tuple:
    http_headers, payload = warc_format.split_http(block)
    page_id, refers_to = (
        text and int(text)
        for text in map(headers.get, ("warc-page-id", "warc-refers-to-page-id"))
    )
    size = int(http_headers["content-length"])
    digest = warc_format.digest_to_hex(headers["warc-payload-digest"])
    if headers["warc-type"] == "revisit":
        payload = None
    elif (size, digest) != (len(payload), hashlib.sha256(payload).hexdigest()):
        raise ValueError(
            f"the payload of {headers['warc-record-id']} does not match its headers"
        )
    return (
        page_id,
        headers["warc-target-uri"],
        headers["warc-type"],
        refers_to,
        size,
        digest,
        payload,
        file_name,
    )


def _read_file(folder: str, entry: dict) -> Iterator[Columns]:
    fs, path = FileSystem.from_uri(folder)
    pages, buffered_bytes, count = [], 0, 0
    with fs.open_input_stream(
        f"{path}/{entry['file_name']}", compression=None, buffer_size=1 << 20
    ) as file:
        for headers, block in warc_format.read_records(
            io.BufferedReader(gzip.GzipFile(fileobj=file, mode="rb"))
        ):
            if headers["warc-type"] != "warcinfo":
                pages.append(_parse_page_record(headers, block, entry["file_name"]))
                buffered_bytes, count = (
                    buffered_bytes + len(block) + _HEADER_BYTES,
                    count + 1,
                )
            if buffered_bytes > _BUFFER_BYTES:
                yield list(zip(*pages))
                pages, buffered_bytes = [], 0
    if count != entry["records"]:
        raise ValueError(
            f"{entry['file_name']} holds {count} records; the manifest lists {entry['records']}"
        )
    if pages:
        yield list(zip(*pages))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive as one row per page record, verifying digests and record counts while streaming each file.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-256) describe the full payload. A revisit has a null ``payload``,
    and its ``refers_to`` is the id of the original page. A corrupt or truncated file fails the read.
    """
    uri = Location(spark, folder).uri()
    manifest = read_manifest(spark, folder)
    num_partitions = max(1, min(manifest.count(), shuffle_partitions(spark)))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(uri, entry)

    return map_batches(manifest.repartition(num_partitions), read_files, _RECORD_SCHEMA)
