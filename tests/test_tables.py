from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import FORCE_SALTING_CONF, bag, inject_task_failure, create_df
from wardlens.cli import main
from wardlens.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_folder,
    workspace,
)
from wardlens.sources.tables import BatchLog, Table


def create_key_value_df(spark, *rows):
    return create_df(spark, rows, "key long, value string")


def test_failed_write_preserves_previous_version_and_rerun_replaces_it(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a table"))
    table.replace(create_key_value_df(spark, (1, "old")))
    with pytest.raises(Exception, match="stopped on purpose"):
        table.replace(inject_task_failure(create_key_value_df(spark, (1, "half"))))
    assert table.read().collect() == [(1, "old")]
    assert table.superseded() == []

    table.replace(table.read().withColumn("value", F.lit("new")))
    assert table.read().collect() == [(1, "new")]
    assert table.superseded() == []


def test_rebuilds_reuse_three_directories_and_keep_last_two_versions_readable(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path))
    *_, previous_df, latest_df = [
        table.replace(create_key_value_df(spark, (key, "built"))) for key in range(10)
    ]
    assert previous_df.collect() == [
        (8, "built")
    ] and latest_df.collect() == table.read().collect() == [(9, "built")]
    assert len(list(tmp_path.iterdir())) == 3
    assert [Path(path).name for path in table.superseded()] == ["slot-0001"]
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path))


def test_run_preserves_files_from_previous_runs_and_lists_superseded_versions(
    spark, tmp_path, monkeypatch, capsys
):
    table = Table(spark, str(tmp_path / "a table"))
    table.replace(create_key_value_df(spark, (0, "earlier")))
    create_key_value_df(spark, (0, "unfinished")).write.parquet(
        table.begin("full").path
    )
    previous_run_files = set(tmp_path.rglob("*"))

    monkeypatch.setattr("wardlens.sources.tables._own_slots", {})
    for key in range(1, 7):
        table.replace(create_key_value_df(spark, (key, "later")))
    assert table.read().collect() == [(6, "later")]
    assert (
        previous_run_files <= set(tmp_path.rglob("*"))
        and len(list(tmp_path.glob("*/slot-*"))) == 2 + 3
    )
    main(["superseded", table.root])
    assert [Path(line).name for line in capsys.readouterr().out.splitlines()] == [
        "slot-0000",
        "slot-0002",
    ]


def test_read_ignores_files_without_commit_marker(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    create_key_value_df(spark, (1, "unfinished")).write.parquet(
        str(tmp_path / "slot-0000")
    )
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(create_key_value_df(spark))
    assert (
        table.read().dtypes == [("key", "bigint"), ("value", "string")]
        and table.read().isEmpty()
    )


def test_insert_absent_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.insert_absent(create_key_value_df(spark, (1, None)), ["key"])
    for _ in range(2):
        table.insert_absent(
            create_key_value_df(spark, (1, "later"), (2, "new")), ["key"]
        )
    assert bag(table.read()) == bag([(1, None), (2, "new")])


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(spark, tmp_path):
    table, expected = Table(spark, str(tmp_path), fold_after=4), []
    batches = [
        [(1, "a"), (1, "b"), (2, "a"), (3, "a")],
        [(1, "c")],
        [],
        [(1, "d"), (1, "d"), (4, None)],
        [(2, "e")],
        [(4, "f")],
    ]
    for batch in batches:
        table.upsert(create_key_value_df(spark, *batch), ["key"])
        expected = [row for row in expected if row[0] not in dict(batch)] + batch
        assert bag(table.read()) == bag(expected)
    assert [version.label for version in table.current()] == ["full", "changes"]
    keys_df = create_df(spark, [(3,), (4,), (4,), (None,)], "key long")
    assert bag(Table(spark, str(tmp_path)).read(matching=keys_df)) == bag(
        [(3, "a"), (4, "f")]
    )


def test_small_upserts_compact_without_rewriting_base_and_empty_upsert_is_noop(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), fold_after=3)
    table.replace(
        spark.range(20_000).selectExpr("id AS key", "md5(string(id)) AS value"), ["key"]
    )
    (base_version,) = table.current()
    for i in range(6):
        table.upsert(
            create_key_value_df(spark, (0, f"take {i}"), (-i, "new")).dropDuplicates(
                ["key"]
            ),
            ["key"],
        )
    versions = table.current()
    table.upsert(create_key_value_df(spark), ["key"])
    assert table.current() == versions and versions[0] == base_version
    assert [version.label for version in versions] == ["full", "compacted"]
    assert bag(table.read().filter("key < 1")) == bag(
        [(0, "take 5"), *((-i, "new") for i in range(1, 6))]
    )
    assert table.read().count() == 20_005


def test_full_read_and_key_lookup_do_not_shuffle_large_base_version(
    spark, tmp_path, settings
):
    settings(FORCE_SALTING_CONF | {"spark.sql.adaptive.enabled": "false"})
    table = Table(spark, str(tmp_path / "a table's folder"))
    table.upsert(
        create_key_value_df(spark, *((key, "old") for key in range(100))), ["key"]
    )
    table.upsert(create_key_value_df(spark, (1, "new")), ["key"])
    matched_df = table.read(matching=create_df(spark, [(1,), (2,)], "key long"))
    assert bag(matched_df) == bag([(1, "new"), (2, "old")])
    for df in (table.read(), matched_df):
        plan_node = df._jdf.queryExecution().executedPlan()
        node_names = []
        while not plan_node.children().isEmpty():
            plan_node = plan_node.children().head()
            node_names.append(plan_node.nodeName())
        assert plan_node.bucketedScan() and "Exchange" not in node_names


def test_published_table_has_unique_name_and_requires_full_replace(spark, tmp_path):
    table, other_table = (
        Table(spark, str(tmp_path / name)) for name in ("one", "other")
    )
    table.replace(other_table.replace(create_key_value_df(spark, (1, "a"))))
    table.publish_as("named.pairs")
    with pytest.raises(ValueError, match="taken"):
        other_table.publish_as("named.pairs")
    with pytest.raises(ValueError, match="as a whole"):
        table.upsert(create_key_value_df(spark, (1, "b")), ["key"])
    table.replace(spark.sql("SELECT 2.5D AS another_column"))
    assert spark.table("named.pairs").collect() == [(2.5,)]


def test_upsert_rejects_schema_mismatch_without_modifying_table(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    stored_df = table.replace(create_key_value_df(spark, (1, "a")))
    with pytest.raises(ValueError, match="extra"):
        table.upsert(stored_df.withColumn("extra", F.lit(1)), ["key"])
    assert table.read().collect() == [(1, "a")]


def test_batch_log_append_is_idempotent_before_and_after_compaction(spark, tmp_path):
    batch_log = BatchLog(spark, str(tmp_path), partition_by=["value"], fold_after=3)
    for batch_id, rows in enumerate([[], [(1, "a")], [(1, "a"), (2, "b")], [(3, "a")]]):
        for _ in range(2):
            assert bag(
                batch_log.append(create_key_value_df(spark, *rows), batch_id)
            ) == bag(rows)
    assert bag(batch_log.read()) == bag([(1, "a"), (1, "a"), (2, "b"), (3, "a")])
    assert [version.label for version in batch_log.current()] == ["full", "batch3"]


def test_materialize_writes_to_checkpoint_directory(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


def test_workspace_deletes_only_its_own_tables(spark):
    with workspace(spark, "steps") as temp_workspace:
        temp_df, row_count = temp_workspace.counted(spark.range(3))
        materialized_df, (temp_file, *_) = (
            materialize(temp_df, "numbers"),
            temp_df.inputFiles(),
        )
    assert (
        materialized_df.count() == row_count == 3
        and not Path(temp_file.removeprefix("file:")).exists()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://somewhere:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_directory(master):
    unconfigured_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(unconfigured_spark, "anything")
