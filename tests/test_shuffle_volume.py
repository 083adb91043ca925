"""Tests for the shuffle overhead of rebuild steps, beyond the rows they must shuffle."""

from collections.abc import Callable

from tests.support import (
    FORCE_SALTING_NO_AQE_CONF,
    bag,
    create_df,
    lab,
    create_raw_df,
    create_scored_labs_df,
    stay,
)
from wardlens.operators.joins import skew_join
from wardlens.operators.star import with_nearest_stay


def measure_shuffle(spark, action: Callable[[], object]) -> tuple[int, int]:
    """Run an action and return its total shuffle write records and bytes."""
    scala_context = spark.sparkContext._jsc.sc()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    first_job_id = scala_context.dagScheduler().numTotalJobs()
    action()
    scala_context.listenerBus().waitUntilEmpty()
    jobs = map(
        scala_context.statusStore().job,
        range(first_job_id, scala_context.dagScheduler().numTotalJobs()),
    )
    stage_ids = {stage_id for job in jobs for stage_id in as_java(job.stageIds())}
    stages = list(map(scala_context.statusStore().lastStageAttempt, stage_ids))
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.shuffleWriteBytes() for stage in stages
    )


def measure_shuffle_bytes(df) -> int:
    return measure_shuffle(
        df.sparkSession, lambda: df.write.save(format="noop", mode="append")
    )[1]


def generate_labs(spark, num_admissions: int):
    """Generate 40,000 labs in charttime order, three per draw, with draws spread pseudo-randomly across admissions."""
    return spark.range(0, 40_000, numPartitions=2).selectExpr(
        "id AS labevent_id",
        f"pmod(xxhash64(id div 3), {num_admissions}) AS subject_id",
        "subject_id * 7 AS hadm_id",
        "pmod(xxhash64(id), 8) AS itemid",
        "TIMESTAMP_NTZ '2150-01-01 00:00:00' + (id div 3) * INTERVAL 1 MINUTE AS charttime",
    )


def test_duplicate_id_detection_does_not_shuffle_every_lab(spark, settings):
    settings(FORCE_SALTING_NO_AQE_CONF)
    labs_df = generate_labs(spark, 100)
    stays_df = create_raw_df(spark, "icustays", [stay(100)])
    shuffle_records, _ = measure_shuffle(
        spark, lambda: with_nearest_stay(labs_df, stays_df)
    )
    assert shuffle_records < 4_000


def test_lab_versions_match_same_stay_for_any_id_and_version_count(spark, settings):
    settings(FORCE_SALTING_NO_AQE_CONF)
    version_counts = {
        -(2**63): 2,
        -17: 3,
        -1: 2,
        0: 7,
        16: 8,
        32: 9,
        63: 8,
        64: 65,
        95: 300_000,
        2**63 - 1: 2,
    }
    unique_ids = [-16, -2, 1, 17, 33, 62, 65, 66, 94, 96, 2**63 - 2]
    counts_df = create_df(
        spark,
        (version_counts | dict.fromkeys(unique_ids, 2)).items(),
        "labevent_id long, copies int",
    )
    early_labs_df = counts_df.selectExpr(
        "labevent_id", "explode(sequence(2, copies))"
    ).crossJoin(
        create_scored_labs_df(spark, [lab(0, hours=10)])
        .drop("labevent_id")
        .hint("broadcast")
    )
    late_labs_df = create_scored_labs_df(
        spark, [lab(lab_id, hours=99) for lab_id in version_counts]
    )
    stays_df = create_raw_df(spark, "icustays", [stay(100), stay(101, 100)])
    matched_df = with_nearest_stay(
        late_labs_df.unionByName(early_labs_df.select(late_labs_df.columns)), stays_df
    )
    expected = [
        *((lab_id, 101, count) for lab_id, count in version_counts.items()),
        *((lab_id, 100, 1) for lab_id in unique_ids),
    ]
    assert bag(matched_df.groupBy("labevent_id", "stay_id").count()) == bag(expected)


def test_skew_join_adds_little_shuffle_overhead_over_plain_join(spark, settings):
    settings(FORCE_SALTING_NO_AQE_CONF)
    labs_df = generate_labs(spark, 10_000)
    lookup_df = spark.range(0, 40_000, numPartitions=2).selectExpr(
        "id AS labevent_id", "id % 5 AS score"
    )
    plain_join_bytes = measure_shuffle_bytes(labs_df.join(lookup_df, "labevent_id"))
    assert (
        measure_shuffle_bytes(skew_join(labs_df, lookup_df, ["labevent_id"]))
        < 1.25 * plain_join_bytes
    )
