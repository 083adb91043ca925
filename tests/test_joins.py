"""Tests that the join operators match a plain join and spread hot keys across tasks when neither side can be broadcast."""

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    FORCE_SALTING_CONF,
    NO_BROADCAST_CONF,
    make_timestamp,
    bag,
    inject_task_failure,
    create_df,
    create_raw_df,
    stay,
)
from wardlens.operators.joins import salted_join, skew_join, span_join, window_join
from wardlens.operators.questions import (
    lab_stats,
    missing_labs,
    sepsis_24h,
    shared_critical_profile,
)
from wardlens.operators.salting import find_hot_keys
from wardlens.operators.star import with_nearest_stay
from wardlens.plans.catalog import QUERIES
from wardlens.session import LARGE_INPUT_SETTING
from wardlens.sources.silver import Silver

MANY_PARTITIONS_NO_AQE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def events(spark) -> DataFrame:
    """Skewed events: a third of the rows have key 0, spread over 300 days. Some keys are null or have no lookup match."""
    return spark.range(0, 90_000, numPartitions=24).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 != 1 THEN id % 1009 END AS key",
        "TIMESTAMP_NTZ '2150-01-01 00:00:00' + id * INTERVAL 5 MINUTES AS time",
    )


@pytest.fixture
def lookup(spark) -> DataFrame:
    """Lookup table aggregated by the join key, which prevents Spark from splitting skewed partitions in a plain join."""
    return (
        spark.range(3000)
        .groupBy(F.expr("id % 1000 AS key"))
        .agg(F.max("id").alias("value"))
    )


def largest_task_share(df: DataFrame) -> float:
    partition_stats = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash(*df.columns)))
        .collect()
    )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


def test_skew_join_splits_skewed_partitions_when_plain_join_does_not(
    events, lookup, settings
):
    settings(
        NO_BROADCAST_CONF
        | {
            "spark.sql.shuffle.partitions": "32",
            # AQE would otherwise coalesce these small partitions again after the split.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    assert largest_task_share(events.join(lookup, "key", "left")) > 0.33
    assert largest_task_share(skew_join(events, lookup, ["key"], "left")) < 0.1


def test_salting_distributes_identical_rows_without_aqe(events, lookup, settings):
    settings(FORCE_SALTING_CONF | MANY_PARTITIONS_NO_AQE_CONF)
    assert (
        largest_task_share(salted_join(events.drop("time"), lookup, ["key"], "left"))
        < 0.15
    )


def test_find_hot_keys_returns_only_skewed_keys(events):
    assert len(find_hot_keys(events, ["key"])) == 1
    assert find_hot_keys(events, ["time"]) == {}
    assert find_hot_keys(events.filter("key < 0"), ["key"]) == {}


def test_find_hot_keys_does_not_cap_key_count(spark, settings):
    settings({"spark.sql.shuffle.partitions": "400"})
    salt_counts = find_hot_keys(
        spark.range(30_000).selectExpr("id % 300 AS key"), ["key"]
    )
    assert len(salt_counts) == 300 and min(salt_counts.values()) > 4


def test_salted_join_samples_only_large_inputs_that_require_shuffle(
    events, lookup, settings
):
    settings(NO_BROADCAST_CONF)
    salted_join(inject_task_failure(events), lookup, ["key"])
    settings(FORCE_SALTING_CONF | {"spark.sql.autoBroadcastJoinThreshold": "1m"})
    salted_join(inject_task_failure(events), lookup, ["key"])
    settings(FORCE_SALTING_CONF)
    with pytest.raises(Exception, match="stopped on purpose"):
        salted_join(inject_task_failure(events), lookup, ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(events, lookup, settings, how):
    settings(FORCE_SALTING_CONF)
    left_df = events.filter("day(time) = 1")
    right_df = lookup.unionByName(lookup.filter("key < 5"))
    assert bag(salted_join(left_df, right_df, ["key"], how)) == bag(
        left_df.join(right_df, "key", how)
    )


def test_window_join_partitions_hot_key_by_time(spark, events, settings):
    settings(NO_BROADCAST_CONF | MANY_PARTITIONS_NO_AQE_CONF)
    start_expr = "TIMESTAMP_NTZ '2150-01-01 03:00:00' + id * INTERVAL 1 DAY"
    daily_windows_df = spark.range(300).selectExpr(
        "0L AS key", f"{start_expr} AS start"
    )
    assert (
        largest_task_share(
            window_join(
                events, daily_windows_df, ["key"], time="time", start="start", hours=24
            )
        )
        < 0.15
    )


@pytest.mark.parametrize("hours", [0, 5, 24])
def test_window_join_matches_brute_force(spark, hours):
    rng = random.Random(hours)
    events, windows = (
        [(rng.choice([1, 2]), make_timestamp(rng.randint(-40, 40))) for _ in range(60)]
        for _ in range(2)
    )
    joined_df = window_join(
        create_df(
            spark,
            [*events, (1, None), (None, make_timestamp())],
            "key long, time timestamp_ntz",
        ),
        create_df(
            spark,
            [*windows, (1, None), (None, make_timestamp())],
            "key long, start timestamp_ntz",
        ),
        ["key"],
        time="time",
        start="start",
        hours=hours,
    )
    pairs = [
        (key, time, start)
        for key, time in events
        for window_key, start in windows
        if key == window_key
    ]
    assert bag(joined_df) == bag(
        pair
        for pair in pairs
        if 0 <= (pair[1] - pair[2]).total_seconds() <= 3600 * hours
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_span_join_matches_brute_force(spark, settings, how):
    settings(FORCE_SALTING_CONF)
    rng = random.Random(0)

    def make_span(key: int) -> tuple:
        start = rng.randint(-300, 300)
        return key, make_timestamp(start), make_timestamp(start + rng.randint(-30, 60))

    # Keys 1 and 3 have many spans; those of key 3 are all unbounded at both ends.
    spans = [make_span(key) for key in [1] * 40 + [2] * 3] + [
        (1, None, make_timestamp(-200)),
        (1, make_timestamp(250), None),
        (2, make_timestamp(), None),
    ]
    spans += [(3, None, None)] * 20
    events = [
        (rng.choice([1, 1, 1, 2, 3, 4]), make_timestamp(rng.randint(-500, 500)))
        for _ in range(300)
    ]
    expected = []
    for key, time in events:
        candidate_spans = [
            (start, end) for span_key, start, end in spans if span_key == key
        ]
        matching_spans = [
            (start, end)
            for start, end in candidate_spans
            if (start or time) <= time <= (end or time)
        ]
        expected += [
            (key, time, *bounds)
            for bounds in matching_spans or [(None, None)] * (how == "left")
        ]

    joined_df = span_join(
        create_df(spark, events, "key long, time timestamp_ntz"),
        create_df(spark, spans, "key long, opens timestamp_ntz, closes timestamp_ntz"),
        ["key"],
        time="time",
        start="opens",
        end="closes",
        how=how,
    )
    assert bag(joined_df) == bag(expected)


def test_skewed_lab_id_is_spread_across_tasks_and_assigned_one_stay(
    spark, events, settings
):
    settings(FORCE_SALTING_CONF | MANY_PARTITIONS_NO_AQE_CONF)
    labs_df = events.dropna().selectExpr(
        "key AS labevent_id", "1L AS subject_id", "10L AS hadm_id", "time AS charttime"
    )
    assigned_df = with_nearest_stay(
        labs_df, create_raw_df(spark, "icustays", [stay(100, -1), stay(101, 3000)])
    )
    assert largest_task_share(assigned_df) < 0.15
    assert bag(assigned_df.filter("labevent_id = 0").select("stay_id")) == {
        (101,): events.filter("key = 0").count()
    }


@pytest.mark.parametrize(
    "name", ["star_schema_build", "sofa_lab_analytics", "graph_labs"]
)
def test_large_lab_table_is_scanned_and_shuffled_at_most_three_times(
    spark, large_hospital, settings, name
):
    settings(FORCE_SALTING_CONF)
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    spark.sparkContext.setJobDescription(
        job_description := f"counting the passes of {name}"
    )
    QUERIES[name](spark, large_hospital).write.save(format="noop", mode="append")
    spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()

    scan_count = shuffle_count = 0
    for execution in as_java(status_store.executionsList()):
        if execution.description() == job_description:
            metric_entries = as_java(
                status_store.executionMetrics(execution.executionId())
            ).entrySet()
            metric_values = {
                entry.getKey(): entry.getValue() for entry in metric_entries
            }
            for node in as_java(
                status_store.planGraph(execution.executionId()).allNodes()
            ):
                metrics = {
                    metric.name(): metric_values.get(metric.accumulatorId(), "0")
                    for metric in as_java(node.metrics())
                }
                scan_count += (
                    node.name().startswith("Scan")
                    and "labevents.parquet" in node.desc()
                )
                shuffle_count += (
                    int(metrics.get("shuffle records written", "0").replace(",", ""))
                    > 90_000
                )
    assert 1 <= scan_count <= 3 and 1 <= shuffle_count <= 3


@pytest.mark.parametrize(
    "question", [sepsis_24h, shared_critical_profile, missing_labs, lab_stats]
)
def test_prefiltering_labs_for_small_cohort_preserves_results(
    spark, messy_hospital, settings, question
):
    evidence = Silver(spark, messy_hospital).evidence
    subjects_df = create_df(
        spark,
        [(None,), *((subject_id,) for subject_id in range(0, 30, 2))],
        "subject_id long",
    )
    expected = bag(question(evidence.of_patients(subjects_df)))
    settings({LARGE_INPUT_SETTING: "0"})
    filtered_evidence = evidence.of_patients(subjects_df)
    assert filtered_evidence.labs.count() < evidence.labs.count()
    assert bag(question(filtered_evidence)) == expected


def test_lab_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_hospital, capsys
):
    QUERIES["worst_component_scores"](spark, sample_hospital).explain("formatted")
    plan = capsys.readouterr().out
    assert "In(itemid, [" in plan and "IsNotNull(valuenum)" in plan
    assert "comments" not in plan
