"""Tests for CSV ingestion. All records, including the malformed ones, are synthetic."""

import bz2
import gzip
import os
from datetime import datetime

import pytest

from tests.hospitals import (
    EDGE_CASE_STRINGS,
    RandomHospitalGenerator,
    csv_record,
    write_delivery,
    write_file,
)
from tests.support import bag, run_reference_query, create_df, lab, create_raw_df
from wardlens.jobs.ingest import load_delivery, unify_lab_layouts
from wardlens.schemas import LABEVENTS, PATIENTS, max_length
from wardlens.session import LARGE_INPUT_SETTING
from wardlens.sources import csv_files
from wardlens.sources.bronze import Bronze
from wardlens.sources.delivery import (
    check_headers,
    parse_records,
    read_records,
    rejected_records,
)
from wardlens.sources.tables import Table

FIELD_CASES = [
    ("labevent_id", "9223372036854775807", None),
    ("labevent_id", "-007", None),
    ("labevent_id", "9223372036854775808", "bad_type"),
    ("labevent_id", "1.5", "bad_type"),
    ("labevent_id", "12\n", "bad_type"),
    ("valuenum", "-1.5E+3", None),
    ("valuenum", "NaN", "bad_type"),
    ("valuenum", "1d", "bad_type"),
    ("valuenum", "1,5", "bad_type"),
    ("charttime", "2152-02-29 23:59:59.123456", None),
    ("charttime", "2150-03-08 02:30:00", None),
    ("charttime", "2150-02-29 00:00:00", "bad_type"),
    ("charttime", "2150-01-01 24:00:00", "bad_type"),
    ("charttime", "2150", "bad_type"),
    ("flag", "🧪" * 10, None),
    ("flag", "x" * 10 + " ", "too_long"),
]


def make_lab_csv_record(**fields) -> str:
    return csv_record([fields.get(name) for name in LABEVENTS.names])


def test_parse_records_validates_field_type_length_and_count(spark):
    cases = [
        (make_lab_csv_record(**{column: text}), reason)
        for column, text, reason in FIELD_CASES
    ]
    cases += [
        (make_lab_csv_record(), None),
        (make_lab_csv_record()[1:], "field_count"),
        (make_lab_csv_record(itemid="x") + ",", "field_count"),
        (make_lab_csv_record(itemid="x", flag="y" * 11), "bad_type"),
    ]
    records_df = create_df(spark, [(text,) for text, _ in cases], "line_text string")
    assert bag(
        parse_records(records_df, LABEVENTS).select("line_text", "reason")
    ) == bag(cases)


@pytest.mark.parametrize(
    "name", ["labevents_part_1.csv", "my labevents_part_+%20.csv.gz"]
)
def test_values_round_trip_through_csv(spark, tmp_path, name):
    charttime = datetime(2150, 3, 8, 2, 30, 0, 250)
    texts = [*EDGE_CASE_STRINGS, '"', '""', ",", "\\", '\\"', "ends\r\n"]
    rows = [
        lab(lab_id, -1e-7, charttime=charttime, value=text, order_provider_id=text)
        for lab_id, text in enumerate(texts)
    ]
    records = [
        csv_record([row.get(column) for column in LABEVENTS.names], quoted)
        for row in rows
        for quoted in (0, 1)
    ]
    write_file(tmp_path / "in" / name, ["any header", *records])

    bronze = Bronze(spark, str(tmp_path / "bronze"))
    bronze.load(str(tmp_path / "in"), ["labevents"])
    normalized_rows = [
        {column: value for column, value in row.items() if value != ""} for row in rows
    ]
    expected = [(*map(row.get, LABEVENTS.names), name) for row in normalized_rows]
    assert bag(bronze.accepted("labevents")) == bag(expected * 2)


def test_every_record_is_loaded_or_quarantined_exactly_once(
    spark, tmp_path, messy_hospital
):
    input_dir = write_delivery(
        tmp_path / "in", RandomHospitalGenerator(seed=1).tables()["stage_lines"]
    )
    bronze_dir = str(tmp_path / "bronze")
    reference_records = run_reference_query("staged_records", messy_hospital)
    accepted_expr = "count(*) - count(reason)"
    expected_counts = reference_records.aggregate(
        f"tbl, {accepted_expr}, count(reason), {accepted_expr}", "tbl"
    ).fetchall()
    for _ in range(2):
        assert bag(load_delivery(spark, input_dir, bronze_dir)) == bag(
            [*expected_counts, ("D_ITEMS", 0, 0, 0)]
        )
    assert bag(Bronze(spark, bronze_dir).quarantine()) == bag(
        run_reference_query("load_rejects", messy_hospital).fetchall()
    )
    headers_df = check_headers(read_records(spark, input_dir))
    assert bag(headers_df) == bag(
        run_reference_query("check_file_headers", messy_hospital).fetchall()
    )


def test_files_are_deduplicated_by_name_only(spark, tmp_path):
    bronze = Bronze(spark, str(tmp_path / "bronze"))
    header = ",".join(PATIENTS.names)
    create_raw_df(spark, "patients", [{"subject_id": 0}]).write.parquet(
        bronze.bulk_path("patients")
    )
    write_file(tmp_path / "monday" / "patients_1.csv", [header, "1,F,,,,"])
    bronze.load(str(tmp_path / "monday"), ["patients"])

    write_file(tmp_path / "tuesday" / "patients_1.csv", [header, "9,F,,,,"])
    write_file(tmp_path / "tuesday" / "patients_1_resent.csv", [header, "1,F,,,,"])
    os.utime(tmp_path / "tuesday" / "patients_1_resent.csv", (1, 1))
    bronze.load(str(tmp_path / "tuesday"), ["patients"])
    assert bag(bronze.read("patients").select("subject_id")) == bag([(0,), (1,), (1,)])


def test_custom_glob_overrides_default_file_pattern(spark, tmp_path):
    write_file(tmp_path / "in" / "export" / "patients.csv.gz", ["header", "1,F,,,,"])
    write_file(tmp_path / "in" / "patients_1.csv", ["header", "2,F,,,,"])
    bronze = Bronze(spark, str(tmp_path / "bronze"))
    bronze.watch(
        str(tmp_path / "in"), "patients", pattern="patients.csv*"
    ).awaitTermination()
    assert bronze.read("patients").select("subject_id").collect() == [(1,)]


def test_special_file_names_empty_headers_and_wide_records_cause_no_data_loss(
    spark, tmp_path
):
    wide_records = ["," * 21_000, '"a,"b' + "," * 21_000 + '"']
    too_long_record = make_lab_csv_record(comments="," * 21_000)
    files = {
        "_labevents_part_1.csv": ["header", make_lab_csv_record(labevent_id=1)],
        ".labevents_part_2.csv.gz": [
            "",
            make_lab_csv_record(labevent_id=2),
            "",
            make_lab_csv_record(labevent_id=3),
        ],
        "labevents_part_[3]{*}.csv": [
            wide_records[0],
            *wide_records,
            too_long_record,
            make_lab_csv_record(labevent_id=4),
        ],
    }
    for name, records in files.items():
        write_file(tmp_path / "in" / "_sub" / name, records)
    expected_rejects = bag(
        [
            *((record, "field_count") for record in wide_records),
            (too_long_record, "too_long"),
        ]
    )

    batch_bronze, streaming_bronze = (
        Bronze(spark, str(tmp_path / name)) for name in ("loaded", "watched")
    )
    batch_bronze.load(str(tmp_path / "in"))
    streaming_bronze.watch(str(tmp_path / "in"), "labevents").awaitTermination()
    for bronze in (batch_bronze, streaming_bronze):
        assert sorted(
            row.labevent_id for row in bronze.read("labevents").collect()
        ) == [1, 2, 3, 4]
        assert (
            bag(bronze.quarantine(["labevents"]).select("line_text", "reason"))
            == expected_rejects
        )
    staged_records = [
        (name, line_no, text)
        for name, records in files.items()
        for line_no, text in enumerate(records)
    ]
    staged_records = create_df(
        spark, staged_records, "file_name string, line_no long, line_text string"
    )
    assert (
        bag(rejected_records(staged_records).select("line_text", "reason"))
        == expected_rejects
    )


def test_corrupt_files_are_reported_and_loaded_once_after_repair(spark, tmp_path):
    valid_gzip = gzip.compress(
        b"header\n"
        + b"".join(b"%d,F,,,,\n" % subject_id for subject_id in range(100, 5100))
    )
    contents = {
        "patients_cut.csv.gz": valid_gzip[: len(valid_gzip) // 2],
        "patients_plain.csv.gz": b"header\n1,F,,,,\n",
        "patients_plain.bz2": b"header\r\n2,F,,,,\r\n",
        "patients_packed.bz2": bz2.compress(b"header\n3,F,,,,"),
        "patients_header.csv": b'"subject_id,gender\n4,"F",,,,\n',
        "patients_stray.csv": b'header\n5,"F,,,,\n6,"F",,,,\n7,\xff,,,,\n',
        "patients_empty.csv": b"",
    }
    input_dir = tmp_path / "in"
    bronze = Bronze(spark, str(tmp_path / "bronze"))
    input_dir.mkdir()
    for name, content in contents.items():
        (input_dir / name).write_bytes(content)

    def load_files() -> dict:
        load_results = bronze.load(str(input_dir)).collect()
        return {
            row.file_name: (
                row.status,
                row.loaded_rows,
                row.rejected_rows,
                bool(row.remark),
            )
            for row in load_results
        }

    corrupt_result = ("damaged", 0, 0, True)
    one_row_result = ("loaded", 1, 0, False)
    expected_initial = (
        [corrupt_result] * 2
        + [one_row_result] * 2
        + [("loaded", 1, 0, True), ("loaded", 1, 2, False), ("loaded", 0, 0, False)]
    )
    assert load_files() == dict(zip(contents, expected_initial))
    (input_dir / "patients_cut.csv.gz").write_bytes(valid_gzip)
    expected_retry = {
        "patients_cut.csv.gz": ("loaded", 5000, 0, False),
        "patients_plain.csv.gz": corrupt_result,
    }
    assert (
        load_files()
        == dict.fromkeys(contents, ("skipped", 0, 0, False)) | expected_retry
    )
    assert sorted(row.subject_id for row in bronze.read("patients").collect()) == [
        2,
        3,
        4,
        6,
        *range(100, 5100),
    ]


def test_record_parsing_is_independent_of_chunk_boundaries(tmp_path, monkeypatch):
    records = [
        csv_record([index, text, "x"])
        for index, text in enumerate([*EDGE_CASE_STRINGS, '",\n"', "\n\n"] * 3)
    ]
    write_file(tmp_path / "file.csv", records)
    monkeypatch.setattr(csv_files, "_LONGEST_QUOTED_FIELD", 20)
    for chunk_bytes in (1, 7, 64):
        monkeypatch.setattr(csv_files, "_CHUNK_BYTES", chunk_bytes)
        batches = csv_files.read_record_batches(
            tmp_path.as_uri(), str(tmp_path / "file.csv")
        )
        assert [
            record.decode() for batch in batches for record in batch if record
        ] == records


def test_fully_quoted_line_is_parsed_as_one_field(spark, tmp_path):
    write_file(tmp_path / "in" / "patients_1.csv", ["header", '"1,F,,,,"', '""'])
    bronze = Bronze(spark, str(tmp_path / "bronze"))
    bronze.load(str(tmp_path / "in"), ["patients"])
    assert bag(bronze.quarantine(["patients"]).select("line_text")) == bag(
        [('"1,F,,,,"',), ('""',)]
    )


@pytest.mark.parametrize(
    ("name", "multiline", "limit"),
    [
        ("patients_1.csv", False, "spark.sql.files.maxPartitionBytes"),
        ("patients_1.csv.gz", True, LARGE_INPUT_SETTING),
    ],
)
def test_large_file_is_split_across_tasks(
    spark, tmp_path, settings, name, multiline, limit
):
    settings({limit: "2000"})
    write_file(
        tmp_path / "in" / name,
        ["header", *(f"{subject_id},F,40,,," for subject_id in range(2000)), "bad,"],
    )
    bronze = Bronze(spark, str(tmp_path / "bronze"))
    bronze.load(str(tmp_path / "in"), ["patients"], multiline)
    assert bag(bronze.read("patients").select("subject_id")) == bag(
        (subject_id,) for subject_id in range(2000)
    )
    assert bronze.quarantine(["patients"]).select("line_text").collect() == [("bad,",)]
    assert len(bronze.read("patients").inputFiles()) > 4


def test_legacy_labs_are_stored_with_current_length_limits(spark, tmp_path):
    legacy_df = spark.sql("SELECT 'kept' AS COMMENTS, 7 AS labevent_id")
    unified_df = unify_lab_layouts(Table(spark, str(tmp_path)), old=legacy_df)
    assert unified_df.select(
        "labevent_id", "comments", "order_provider_id"
    ).collect() == [(7, "kept", None)]
    assert max_length(Table(spark, str(tmp_path)).read().schema["comments"]) == 600
