import gzip
import hashlib
import io
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.llm.corpora import (
    TextGenerator,
    id_order,
    table_rows,
    with_conflicting_columns,
)
from tests.support import bag, create_df
from wardlens.llm.queries import warc_round_trip
from wardlens.llm.warc import read_archive, write_archive
from wardlens.llm.warc_format import read_records

PAGES_SCHEMA = "page_id long, url string, html string"
METADATA_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]
SMALL_FILE_OPTIONS = {"file_bytes": 4000, "least_ranges": 3}


def expected_records(rows: list[tuple]) -> Counter:
    responses, records = {}, Counter()
    for page_id, _, html in sorted(rows, key=lambda row: id_order(row[0])):
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", responses[payload])
            if payload in responses
            else ("response", None)
        )
        records[
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *type_and_reference,
        ] += 1
        if len(payload) >= 100:
            responses.setdefault(payload, page_id)
    return records


def read_files(directory: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in directory.iterdir() if path.is_file()
    }


@pytest.fixture(scope="module")
def rows():
    generator = TextGenerator(1)
    # Synthetic pages, some containing WARC headers and record delimiters.
    bodies = [f"<p>{generator.text(150)}</p>" for _ in range(25)]
    bodies += [
        "x" * 99,
        "é" * 50,
        "",
        None,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 4,
    ]
    urls = [
        "https://example.org/a?b=c",
        "http://example.org/ü ber\r\nWARC-Type: forged",
        None,
        "",
    ]
    rows = [
        (page_id, generator.chance.choice(urls), body)
        for page_id, body in enumerate(bodies * 3)
    ]
    rows += [rows[0], rows[40], rows[25]]
    return rows + [
        (0, "other", bodies[0]),
        (None, None, bodies[1]),
        (None, "u", "y" * 200),
    ]


@pytest.fixture(scope="module")
def archive(spark, rows, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("web archive")
    write_archive(
        with_conflicting_columns(create_df(spark, rows, PAGES_SCHEMA)),
        str(archive_dir),
        **SMALL_FILE_OPTIONS,
    )
    return archive_dir


def test_records_round_trip(spark, rows, archive):
    records_df = read_archive(spark, str(archive))
    assert bag(records_df.select(METADATA_COLUMNS)) == expected_records(rows)
    assert {row.payload for row in records_df.collect()} == {
        (html or "").encode() for _, _, html in rows
    } | {None}


def test_manifest_matches_rolled_files_with_no_orphans(spark, archive):
    files = read_files(archive)
    manifest_df = spark.read.json(str(archive / "manifest")).select(
        "file_name", "bytes", "sha256"
    )
    assert bag(manifest_df) == bag(
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    )
    assert max(map(len, files.values())) <= 4000 and any(
        name.endswith("-00002.warc.gz") for name in files
    )


def test_revisits_reference_earlier_response_and_record_ids_are_unique(archive):
    seen = {}
    for name in sorted(read_files(archive)):
        with gzip.open(archive / name) as stream:
            for headers, _ in read_records(stream):
                assert headers["warc-record-id"] not in seen
                if headers["warc-type"] == "revisit":
                    assert seen[headers["warc-refers-to"]] == (
                        "response",
                        headers["warc-payload-digest"],
                    )
                seen[headers["warc-record-id"]] = headers["warc-type"], headers.get(
                    "warc-payload-digest"
                )


def test_archive_bytes_are_deterministic(spark, rows, archive, tmp_path):
    write_archive(
        create_df(spark, rows[::-1], PAGES_SCHEMA).repartition(5),
        str(tmp_path),
        **SMALL_FILE_OPTIONS,
    )
    assert read_files(tmp_path) == read_files(archive)


@pytest.mark.parametrize(
    "html", ["<p>short</p>", "<p>long</p>" * 20], ids=["responses", "revisits"]
)
def test_heavily_duplicated_rows_are_split_across_write_tasks(spark, tmp_path, html):
    rows = [(page_id, "u", f"<p>{page_id}</p>") for page_id in range(4000)] + [
        (1234, "u", html)
    ] * 2003
    manifest_df = write_archive(
        create_df(spark, rows, PAGES_SCHEMA), str(tmp_path), least_ranges=16
    )
    assert max(entry.records for entry in manifest_df.collect()) < 1000
    assert bag(
        read_archive(spark, str(tmp_path)).select(METADATA_COLUMNS)
    ) == expected_records(rows)

    files = (
        io.BytesIO(gzip.decompress(data)) for data in read_files(tmp_path).values()
    )
    records = [headers for file in files for headers, _ in read_records(file)]
    record_types = {
        headers["warc-record-id"]: headers["warc-type"] for headers in records
    }
    assert len(record_types) == len(records)
    assert all(
        record_types[headers["warc-refers-to"]] == "response"
        for headers in records
        if "warc-refers-to" in headers
    )


def test_committed_archive_is_not_overwritten(spark, rows, archive):
    with pytest.raises(FileExistsError):
        write_archive(create_df(spark, rows, PAGES_SCHEMA), str(archive))


def test_large_page_round_trips_and_corruption_is_detected(spark, tmp_path):
    html = TextGenerator(2).text(700_000)
    (manifest_entry,) = write_archive(
        create_df(spark, [(1, "u", html)], PAGES_SCHEMA),
        str(tmp_path),
        **SMALL_FILE_OPTIONS,
    ).collect()
    assert read_archive(spark, str(tmp_path)).first().payload == html.encode()
    # Deliberately corrupt the file.
    file = tmp_path / manifest_entry.file_name
    file.write_bytes(
        gzip.compress(
            gzip.decompress(file.read_bytes()).replace(b"kalo", b"kilo", 1), 1
        )
    )
    with pytest.raises(PythonException, match="damaged"):
        read_archive(spark, str(tmp_path)).collect()


def test_sample_pages_round_trip(spark, sample_corpus):
    expected = expected_records(
        table_rows(sample_corpus, "pages", "page_id", "url", "html")
    )
    assert (
        bag(warc_round_trip(spark, sample_corpus).select(METADATA_COLUMNS)) == expected
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        write_archive(create_df(spark, [], PAGES_SCHEMA), str(tmp_path)).collect() == []
    )
    assert read_archive(spark, str(tmp_path)).collect() == []
