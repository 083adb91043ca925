import csv
import logging
import shutil
from collections import Counter
from dataclasses import replace
from datetime import datetime

import pytest

from tests.hospitals import EDGE_CASE_STRINGS, write_file
from tests.support import make_timestamp, bag, run_reference_query, create_df
from wardlens.cli import main
from wardlens.jobs.checks import DataQualityError
from wardlens.jobs.comparison import compare_cohorts, reconcile_sepsis
from wardlens.jobs.graph import (
    derive_graph,
    export_extracts,
    load_graph,
    merge_cohort,
    read_graph,
)
from wardlens.operators.graph import with_node_ids
from wardlens.operators.questions import QUESTIONS, answer_question, sepsis_24h
from wardlens.sources.extracts import read_extract, read_extract_files, write_extract
from wardlens.sources.silver import Silver
from wardlens.sources.tables import Layer

COHORT_SCHEMA = (
    "subject_id long, stay_id long, hadm_id long, gender string, anchor_age long,"
    " intime timestamp_ntz, outtime timestamp_ntz"
)


@pytest.fixture(scope="module")
def stored_graph(spark, messy_hospital, tmp_path_factory) -> str:
    extracts_dir, graph_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("extracts", "graph")
    )
    export_extracts(spark, messy_hospital, extracts_dir)
    load_graph(spark, extracts_dir, graph_dir)
    return graph_dir


def test_stored_edges_reference_existing_nodes(spark, stored_graph):
    def collect_keys(table: str, key: str) -> list:
        return sorted(
            row[key] for row in Layer(spark, stored_graph).read(table).collect()
        )

    assert set(collect_keys("admitted_to", "subject_id")) == set(
        collect_keys("patient", "subject_id")
    )
    for edge_table in ("admitted_to", "has_infection", "has_lab_event"):
        assert set(collect_keys(edge_table, "stay_id")) <= set(
            collect_keys("icu_stay", "stay_id")
        )
    for edge_table, node_table in {
        "has_infection": "infection_diagnosis",
        "has_lab_event": "lab_event",
    }.items():
        assert collect_keys(edge_table, "node_id") == sorted(
            set(collect_keys(node_table, "node_id"))
        )


def test_stored_graph_sepsis_query_matches_reference(
    spark, messy_hospital, stored_graph
):
    sepsis_df = sepsis_24h(read_graph(spark, stored_graph).evidence())
    assert bag(sepsis_df) == bag(
        run_reference_query("graph_sepsis_24h", messy_hospital).fetchall()
    )


@pytest.mark.parametrize("side", ["table", "graph"])
def test_ask_command_matches_reference_for_patient_list(
    spark, messy_hospital, tmp_path, side
):
    root = messy_hospital
    if side == "graph":
        main(["store-graph", messy_hospital, root := str(tmp_path / "graph")])
    list_rows = Silver(spark, messy_hospital).bronze.read("patient_lists").collect()
    list_name = Counter(row.list_name for row in list_rows).most_common(1)[0][0]
    patients_file = tmp_path / "patients.txt"
    patients_file.write_text(
        "\n".join(
            [
                "subject_id",
                *(
                    str(row.subject_id)
                    for row in list_rows
                    if row.list_name == list_name
                ),
            ]
        )
    )
    expected = run_reference_query("patient_list_answers", messy_hospital).filter(
        f"list_name = '{list_name}' AND side = '{side}'"
    )
    for question in QUESTIONS:
        output_dir = str(tmp_path / question)
        main(["ask", question, side, root, str(patients_file), "--output", output_dir])
        actual_df = spark.read.parquet(output_dir)
        assert bag(actual_df) == bag(
            expected.filter(f"question = '{question}'")
            .select(*actual_df.columns)
            .fetchall()
        )


def test_precomputed_aggregates_stay_consistent_after_cohort_merge(
    spark, stored_graph, tmp_path
):
    graph_dir = str(shutil.copytree(stored_graph, tmp_path / "graph"))
    stay_ids = [
        -1,
        *(row.stay_id for row in read_graph(spark, graph_dir).stays.collect()),
    ]
    merge_cohort(
        create_df(
            spark,
            [(-1, stay_id, 1, "X", 40, make_timestamp(), None) for stay_id in stay_ids],
            COHORT_SCHEMA,
        ),
        graph_dir,
        load=2,
    )
    graph = read_graph(spark, graph_dir)
    for question in ("missing_labs", "lab_stats"):
        unaggregated_graph = replace(graph, tallied_admissions=None)
        assert bag(answer_question(graph.evidence(), question)) == bag(
            answer_question(unaggregated_graph.evidence(), question)
        )


def test_node_ids_are_unique_and_independent_of_partitioning(spark):
    rows = [(1, "a", None)] * 25 + [(1, None, "a")] * 4 + [(2, "a", "b")]
    nodes_df = create_df(spark, rows, "stay_id long, code string, title string")
    rows_with_ids = with_node_ids(nodes_df, copies_per_task=4).collect()
    assert bag(row[1:] for row in rows_with_ids) == bag(rows)
    assert len({row.node_id for row in rows_with_ids}) == len(rows)
    assert bag(with_node_ids(nodes_df.repartition(3))) == bag(rows_with_ids)


def test_extract_round_trips_strings_and_overwrites_previous_export(spark, tmp_path):
    texts = [
        *EDGE_CASE_STRINGS,
        None,
        "\r",
        "ends\r",
        "\r\n",
        "\n\n",
        '"',
        '""',
        "\\",
        '\\"',
        "\t",
        "\0",
        "\ufeffx",
        "null",
    ]
    for rows in ([(0, "old", "old")], [(None, text, text) for text in texts]):
        infections_df = create_df(
            spark, rows, "hadm_id long, icd_code string, diagnosis_title string"
        )
        write_extract(infections_df, str(tmp_path), "infections")
    expected = [(None, text or None, text or None) for text in texts]
    assert bag(read_extract(spark, str(tmp_path), "infections")) == bag(expected)


def test_extracts_are_read_by_header_name_and_malformed_values_become_null(
    spark, tmp_path
):
    # Synthetic records; the last one has deliberately malformed values.
    records = [
        "Sofa_Score,EXTRA,CHARTTIME,STAY_ID",
        "2.0,x,2150-03-08 02:30:59.900,9007199254740993",
        "high,x,soon,7",
    ]
    write_file(tmp_path / "labs.csv", records)
    labs_df = read_extract_files(spark, str(tmp_path / "labs.csv"), "sofa_labs")
    assert bag(labs_df) == bag(
        [(9007199254740993, datetime(2150, 3, 8, 2, 30, 59), 2), (7, None, None)]
    )


def test_merge_cohort_inserts_only_new_records(spark, tmp_path):
    merge_cohort(
        create_df(
            spark, [(1, 100, 10, None, 40, make_timestamp(), None)], COHORT_SCHEMA
        ),
        str(tmp_path),
        load=1,
    )
    incoming_rows = [
        (1, 100, 10, "F", 41, make_timestamp(5), make_timestamp(6)),
        (2, 100, 20, "M", 50, None, None),
        (1, 101, 10, "F", 41, None, None),
    ]
    for load_id in (2, 3):
        assert bag(
            merge_cohort(
                create_df(spark, incoming_rows, COHORT_SCHEMA), str(tmp_path), load_id
            )
        ) == bag(
            [
                (1, 100, None, 40.0, 10, make_timestamp(), None, 1, 1, 1),
                (2, 100, "M", 50.0, 10, make_timestamp(), None, 2, 1, 2),
                (1, 101, None, 40.0, 10, None, None, 1, 2, 2),
            ]
        )

    patient_table = Layer(spark, str(tmp_path)).table("patient")
    patient_table.replace(patient_table.read().unionByName(patient_table.read()))
    with pytest.raises(DataQualityError, match="subject_id"):
        merge_cohort(
            create_df(spark, incoming_rows, COHORT_SCHEMA), str(tmp_path), load=4
        )


def test_mismatches_are_logged_and_written_to_csv(
    spark, worked_hospital, tmp_path, caplog
):
    silver = Silver(spark, worked_hospital)
    with caplog.at_level(logging.WARNING, "wardlens"):
        report_df = compare_cohorts(
            silver.evidence,
            derive_graph(silver).evidence(),
            str(tmp_path),
            sizes=[3, 1],
        )
    assert (
        "cohort of 3, missing_labs: the tables give 1 and the graph 2"
        in caplog.messages
    )
    assert bag(
        report_df.filter("NOT values_match").select("cohort_size", "question")
    ) == bag([(1, "lab_stats"), (3, "lab_stats"), (3, "missing_labs")])
    csv_rows = [
        row
        for part_file in tmp_path.glob("*/*.csv")
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert len(csv_rows) == 8 and list(csv_rows[0]) == report_df.columns


def test_stay_count_mismatch_warns_without_failing(spark, worked_hospital, caplog):
    table_evidence = Silver(spark, worked_hospital).evidence
    with caplog.at_level(logging.WARNING, "wardlens"):
        report_df = reconcile_sepsis(
            table_evidence,
            table_evidence.of_patients(create_df(spark, [(2,)], "subject_id long")),
        )
    assert report_df.collect() == [(1, 0, 1, 0, 0, False)]
    assert caplog.messages == ["the tables find 1 septic stays and the graph 0"]
