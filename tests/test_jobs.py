"""Tests for batch job outputs, failure recovery and idempotency."""

import shutil
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.hospitals import write_file
from tests.support import (
    assert_same_rows,
    make_timestamp,
    bag,
    run_reference_query,
    inject_task_failure,
    lab,
    message,
    create_raw_df,
)
from wardlens.jobs import gold, incremental, publishing, refresh, silver
from wardlens.jobs.checks import DataQualityError
from wardlens.operators.merging import CLEAN_LAB_COLUMNS
from wardlens.operators.star import Dimensions
from wardlens.sources.bronze import Bronze
from wardlens.sources.outbox import Outbox
from wardlens.sources.silver import BASE_TABLES, Silver
from wardlens.sources.tables import Layer

MONDAY, TUESDAY, WEDNESDAY = (
    datetime(2030, 1, day, tzinfo=timezone.utc) for day in (7, 8, 9)
)


def stop(*_):
    raise RuntimeError("stopped on purpose")


def select_audit_timestamps(df, *columns):
    return df.select(
        *columns, F.unix_seconds("created_at"), F.unix_seconds("updated_at")
    )


def test_rebuild_from_stored_silver_layer_creates_no_duplicates(
    spark, messy_hospital, tmp_path
):
    silver_dir = str(tmp_path / "silver")
    gold_layer = Layer(spark, str(tmp_path / "gold"))
    for as_of in (MONDAY, TUESDAY):
        report_df = silver.build_silver(spark, messy_hospital, silver_dir)
        gold.build_star(spark, silver_dir, gold_layer.root, as_of)
    assert bag(report_df) == bag(
        run_reference_query("silver_build", messy_hospital).fetchall()
    )
    for table, query_name in {
        "fact_sofa_lab": "star_schema_build",
        **{n: n for n in Dimensions._fields},
    }.items():
        stored_df = gold_layer.read(table).drop("created_at", "updated_at")
        assert bag(stored_df) == bag(
            run_reference_query(query_name, messy_hospital).fetchall()
        )
        assert set(select_audit_timestamps(gold_layer.read(table)).collect()) == {
            (TUESDAY.timestamp(), TUESDAY.timestamp())
        }


def test_published_views_are_visible_across_sessions_and_reflect_rebuilds(
    spark, messy_hospital, tmp_path
):
    publishing.publish_warehouse(spark, messy_hospital, str(tmp_path), "live")
    dashboard_session = spark.newSession()
    for view, query_name in {
        gold.STAY_VIEW: "sepsis_analytics",
        gold.LAB_VIEW: "sofa_lab_analytics",
    }.items():
        assert_same_rows(
            dashboard_session.table(f"live.{view}"),
            run_reference_query(query_name, messy_hospital),
        )
    assert_same_rows(
        publishing.published_figures(dashboard_session, "live"),
        run_reference_query("published_figures", messy_hospital),
    )

    refresh.refresh_and_alert(
        create_raw_df(spark, "labevents", [lab(7)]),
        str(tmp_path / "silver"),
        str(tmp_path / "gold"),
        None,
    )
    assert dashboard_session.sql(
        f"SELECT labevent_id FROM live.{gold.LAB_VIEW}"
    ).collect() == [(7,)]


def test_silver_build_fails_on_null_key(spark, worked_hospital, tmp_path, monkeypatch):
    monkeypatch.setitem(
        BASE_TABLES, "patients_clean", (lambda patients: patients, ["patients"])
    )
    with pytest.raises(DataQualityError, match="PATIENTS_CLEAN"):
        silver.build_silver(spark, worked_hospital, str(tmp_path))


def test_silver_build_fails_on_written_row_count_mismatch(
    spark, worked_hospital, tmp_path, monkeypatch
):
    original_replace = Layer.replace

    def replace_and_drop_rows(layer, **tables):
        return {
            name: df.filter("subject_id != 3")
            for name, df in original_replace(layer, **tables).items()
        }

    monkeypatch.setattr(Layer, "replace", replace_and_drop_rows)
    with pytest.raises(DataQualityError, match="rows written"):
        silver.build_silver(spark, worked_hospital, str(tmp_path))


def test_refresh_all_resumes_after_failure(
    spark, worked_hospital, tmp_path, monkeypatch
):
    shutil.copytree(worked_hospital, tmp_path / "bronze")
    write_file(
        tmp_path / "in" / "d_icd_diagnoses_1.csv.gz",
        ["header", 'Z,9,"Infection, newly listed"', "made,up,bad"],
    )
    write_file(
        tmp_path / "in" / "labevents_part_1.csv",
        ["header", "9,3,30,,50912,2150-01-01 05:00:00,,,2.5,,,,,,,"],
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr(publishing, "build_star", stop)
        refresh.refresh_all(spark, str(tmp_path / "in"), str(tmp_path))

    stays_df = refresh.refresh_all(spark, str(tmp_path / "in"), str(tmp_path))
    assert sorted(
        row.stay_id for row in stays_df.collect() if row.sepsis_candidate_flag
    ) == [100, 101, 200, 300, 400]
    assert spark.sql(
        f"SELECT stay_id FROM wardlens.{gold.LAB_VIEW} WHERE labevent_id = 9"
    ).collect() == [(300,)]


def test_alerts_are_posted_only_after_successful_refresh(
    spark, worked_hospital, tmp_path
):
    source = Silver(spark, worked_hospital)
    outbox = Outbox(spark, str(tmp_path / "outbox"))
    silver_layer = Layer(spark, str(tmp_path / "silver"))
    gold_layer = Layer(spark, str(tmp_path / "gold"))
    silver_layer.replace(icu_cohort_clean=source.cohort)
    labs_df = source.bronze.read("labevents")

    assert (
        refresh.refresh_and_alert(labs_df, silver_layer.root, gold_layer.root, None)
        is None
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        refresh.refresh_and_alert(
            inject_task_failure(labs_df),
            silver_layer.root,
            gold_layer.root,
            outbox.root,
        )
    assert not outbox.exists()
    assert gold_layer.read("fact_sofa_lab").count() == 6

    for _ in range(2):
        refresh.refresh_and_alert(
            labs_df, silver_layer.root, gold_layer.root, outbox.root
        )
    assert sorted(row.labevent_id for row in outbox.read().collect()) == [
        2,
        2,
        4,
        4,
        5,
        5,
        6,
        6,
    ]
    assert len(silver_layer.table("icu_cohort_clean").finished()) == 1


def test_merge_labs_is_idempotent_and_independent_of_batch_order(
    spark, messy_hospital, tmp_path
):
    bronze = Bronze(spark, messy_hospital)
    layer = Layer(spark, str(tmp_path))
    feed_df = bronze.read("lab_feed")
    table = layer.table(incremental.MERGED_LABS)
    for batch_df in (
        bronze.read("labevents"),
        feed_df.filter("feed_id % 2 = 0"),
        feed_df.filter("feed_id % 2 = 1"),
        feed_df,
    ):
        incremental.merge_labs(batch_df, layer)
    with pytest.raises(Exception, match="stopped on purpose"):
        incremental.merge_labs(inject_task_failure(feed_df), layer)
    assert bag(table.read().select(CLEAN_LAB_COLUMNS)) == bag(
        run_reference_query("merge_labs", messy_hospital).fetchall()
    )
    assert len(table.current()) == 3


def test_star_schema_update_upserts_only_changed_rows_and_recovers_from_failure(
    spark, worked_hospital, tmp_path, monkeypatch
):
    layer = Layer(spark, str(tmp_path))
    labs = [lab(1, valueuom="mg"), lab(2, valueuom="zz"), lab(3), lab(4)]
    incremental.start_star(
        Silver(spark, worked_hospital).cohort,
        create_raw_df(spark, "labevents", labs),
        layer,
        MONDAY,
    )
    messages = [
        message(1, lab(1, valueuom="mg", comments="not a part of the fact")),
        message(2, lab(2, hours=30, valueuom="mg")),
        message(3, lab(3, 9.0, storetime=make_timestamp(-1))),
        message(4, lab(4, None, hours=1)),
        message(5, lab(5, itemid=52546)),
    ]
    feed_df = create_raw_df(spark, "lab_feed", messages)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr(incremental, "read_dimensions", stop)
        incremental.update_star_schema(feed_df, layer, TUESDAY)
    assert layer.read(gold.FACT_TABLE).count() == 4

    monday = MONDAY.timestamp()
    tuesday = TUESDAY.timestamp()
    expected = [(lab_id, "unchanged", monday, monday) for lab_id in (1, 3, 4)]
    expected += [(2, "updated", monday, tuesday), (5, "inserted", tuesday, tuesday)]
    for as_of in (TUESDAY, WEDNESDAY):
        fact_df = incremental.update_star_schema(feed_df, layer, as_of)
        assert bag(
            select_audit_timestamps(fact_df, "labevent_id", "change_type")
        ) == bag(expected)
    components_df = select_audit_timestamps(
        layer.read("dim_lab_component"), "itemid", "valueuom"
    )
    assert bag(components_df) == bag(
        [(50912, "mg", monday, tuesday), (52546, None, tuesday, tuesday)]
    )


def test_star_schema_update_requires_initial_load(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="start_star"):
        incremental.update_star_schema(
            create_raw_df(spark, "lab_feed", []), Layer(spark, str(tmp_path))
        )
    assert not list(tmp_path.iterdir())
