"""Tests for shuffle behavior during incremental updates to a large star schema."""

from tests.support import (
    FORCE_SALTING_NO_AQE_CONF,
    bag,
    create_df,
    lab,
    message,
    create_raw_df,
    get_shuffle_stats,
)
from wardlens.jobs.incremental import start_star, update_star_schema
from wardlens.operators.merging import latest_versions
from wardlens.operators.star import FACT_KEYS
from wardlens.sources.silver import Silver
from wardlens.sources.tables import Layer, Table


def test_fact_writes_do_not_shuffle_hashed_keys(
    spark, worked_hospital, tmp_path, settings, monkeypatch
):
    settings(FORCE_SALTING_NO_AQE_CONF)
    original_write = Table._write
    shuffled_columns = set()

    def spy_write(table, label, rows, *args, **kwargs):
        shuffled_columns.update(*(columns for columns, _ in get_shuffle_stats(rows)))
        return original_write(table, label, rows, *args, **kwargs)

    monkeypatch.setattr(Table, "_write", spy_write)
    layer = Layer(spark, str(tmp_path))
    start_star(
        Silver(spark, worked_hospital).cohort,
        create_raw_df(spark, "labevents", [lab(1), lab(2)]),
        layer,
    )
    feed_df = create_raw_df(
        spark,
        "lab_feed",
        [message(1, lab(1)), message(2, lab(2, 5.0, hours=1)), message(3, lab(3))],
    )
    fact_df = update_star_schema(feed_df, layer).select(
        "labevent_id", "valuenum", "change_type"
    )
    assert bag(fact_df) == bag(
        [(1, 2.0, "unchanged"), (2, 5.0, "updated"), (3, 2.0, "inserted")]
    )
    assert "valuenum" in shuffled_columns and shuffled_columns.isdisjoint(FACT_KEYS)


def test_latest_versions_shuffles_full_rows_only_for_duplicate_ids(spark, settings):
    settings(FORCE_SALTING_NO_AQE_CONF)
    labs = [*map(lab, range(500)), lab(7, 5.0, hours=1), lab(None)]
    latest_df = latest_versions(create_raw_df(spark, "labevents", labs)).select(
        "labevent_id", "valuenum"
    )
    assert bag(latest_df) == bag(
        (lab_id, 5.0 if lab_id == 7 else 2.0) for lab_id in range(500)
    )
    assert (
        1
        <= sum(
            count
            for columns, count in get_shuffle_stats(latest_df)
            if columns - {"labevent_id", "count", "_block"}
        )
        <= 2
    )


def test_unbucketed_table_read_shuffles_only_changed_keys(spark, tmp_path, settings):
    settings(FORCE_SALTING_NO_AQE_CONF)
    table = Table(spark, str(tmp_path))
    schema = "key long, value string"
    unchanged_rows = [(key, "old") for key in (None, 2, *range(2, 500))]
    table.replace(create_df(spark, [(1, "old"), *unchanged_rows], schema))
    table.upsert(create_df(spark, [(0, "new"), (1, "new")], schema), ["key"])
    result_df = table.read()
    assert bag(result_df) == bag([(0, "new"), (1, "new"), *unchanged_rows])
    assert (
        sum(
            count
            for columns, count in get_shuffle_stats(result_df)
            if "value" in columns
        )
        == 1
    )
    for key_type in ("long", "int"):
        matched_df = table.read(
            matching=create_df(spark, [(1,), (2,), (2,), (None,)], f"key {key_type}")
        )
        assert bag(matched_df) == bag([(1, "new"), (2, "old"), (2, "old")])


def test_unbucketed_table_compaction_preserves_order_of_unchanged_rows(
    spark, tmp_path, settings
):
    settings(FORCE_SALTING_NO_AQE_CONF)
    table = Table(spark, str(tmp_path), fold_after=2)
    table.replace(
        spark.range(400, numPartitions=1).selectExpr("id AS key", "'old' AS value")
    )
    table.upsert(
        spark.range(200, 600).selectExpr("id AS key", "'new' AS value"), ["key"]
    )
    assert [version.label for version in table.current()] == ["full"]
    rows = table.read().collect()
    assert bag(rows) == bag((key, "old" if key < 200 else "new") for key in range(600))
    assert [row.key for row in rows if row.value == "old"] == list(range(200))
