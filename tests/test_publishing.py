"""Tests for the data copied when publishing the warehouse and the shuffles in its lab view."""

from pathlib import Path

import pytest

from tests.support import (
    NO_BROADCAST_CONF,
    bag,
    run_reference_query,
    lab,
    create_raw_df,
    get_shuffle_stats,
)
from wardlens.jobs.gold import LAB_VIEW
from wardlens.jobs.publishing import publish_warehouse
from wardlens.jobs.silver import build_silver
from wardlens.sources.silver import Silver


def test_lab_view_shuffles_fact_table_only_for_dimension_columns(
    spark, worked_hospital, tmp_path, settings
):
    publish_warehouse(spark, worked_hospital, str(tmp_path), "thrifty")
    settings(NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"})
    for column, expected_fact_shuffles in {"sofa_score": 0, "gender": 1}.items():
        view_df = spark.table(f"thrifty.{LAB_VIEW}").select("labevent_id", column)
        assert bag(view_df) == bag(
            run_reference_query("sofa_lab_analytics", worked_hospital)
            .select("labevent_id", column)
            .fetchall()
        )
        assert (
            sum("labevent_id" in columns for columns, _ in get_shuffle_stats(view_df))
            == expected_fact_shuffles
        )


def test_build_silver_cleans_appended_rows_without_modifying_source(
    spark, worked_hospital, tmp_path
):
    source_files = set(Path(worked_hospital).rglob("*"))
    labs_df = create_raw_df(
        spark, "labevents", [lab(2), lab(77), lab(77), lab(78, None)]
    )
    build_silver(spark, worked_hospital, str(tmp_path), {"labevents": labs_df})
    before, after = (
        bag(Silver(spark, root).labs.select("labevent_id"))
        for root in (worked_hospital, str(tmp_path))
    )
    assert after == before + bag([(2,), (77,), (77,)])
    assert set(Path(worked_hospital).rglob("*")) == source_files
    with pytest.raises(ValueError, match="lab_feed"):
        build_silver(spark, worked_hospital, str(tmp_path), {"lab_feed": labs_df})
