"""Tests for streaming jobs, restarting them between inputs and replaying batches to simulate crash recovery."""

import json
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    BILIRUBIN,
    PLATELETS,
    create_arrow_table,
    make_timestamp,
    bag,
    lab,
    message,
    create_raw_df,
    stay,
)
from wardlens.jobs.incremental import merge_labs
from wardlens.operators.star import dim_admission
from wardlens.schemas import RAW_TABLES
from wardlens.sources.scratch import materialize
from wardlens.sources.silver import Silver
from wardlens.sources.streams import read_parquet_stream, await_all
from wardlens.streaming.alerts import AlertCountStream, AlertStream, EpisodeStream
from wardlens.streaming.labs import LabMergeStream, WindowMatchStream
from wardlens.streaming.runtime import StreamJob
from wardlens.streaming.screening import (
    CandidateStream,
    MissingLabStream,
    SepsisTotalStream,
)


class StreamSourceDirectory:
    """A directory of Parquet files used as the streaming source for one raw table."""

    def __init__(self, spark, parent_dir: Path, table: str):
        self.table = table
        self.folder = parent_dir / table
        self.numbers = count()
        self.folder.mkdir()
        self.stream = read_parquet_stream(spark, str(self.folder), RAW_TABLES[table])

    def receive(self, *rows: dict) -> None:
        pq.write_table(
            create_arrow_table(self.table, list(rows)),
            self.folder / f"{next(self.numbers)}.parquet",
        )


def delete_last_commit(job: StreamJob) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the batch's tables were written."""
    commits_dir = Path(job.root, "checkpoint", "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(autouse=True)
def few_state_stores(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture(scope="module")
def known(spark, worked_hospital) -> dict:
    """Return the worked example's static cohort and infections DataFrames.

    Stays 100 and 101 belong to patient 1, who has two infection diagnoses. The other stays are 200, 300 and 400,
    of which 400 has no infection.
    """
    silver = Silver(spark, worked_hospital)
    return {
        "cohort": materialize(silver.cohort, "cohort"),
        "infections": materialize(silver.infections, "infections"),
    }


@pytest.fixture
def feed(spark, tmp_path) -> StreamSourceDirectory:
    return StreamSourceDirectory(spark, tmp_path, "lab_feed")


@pytest.fixture
def labs(spark, tmp_path) -> StreamSourceDirectory:
    return StreamSourceDirectory(spark, tmp_path, "labevents")


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "job")


def test_late_arriving_older_version_does_not_overwrite_newer(spark, feed, root):
    job = LabMergeStream(spark, root)
    merge_labs(
        create_raw_df(spark, "labevents", [lab(1, 1.0), lab(2, 1.0), lab(3, 1.0)]),
        job.tables,
    )
    feed.receive(
        message(8, lab(1, 2.0, storetime=make_timestamp(5))), message(9, lab(2, 2.0))
    )
    await_all(job.start(feed.stream))
    delete_last_commit(job)
    late_labs = [lab(1, 3.0), lab(2, 3.0), lab(3, None), lab(4)]
    feed.receive(
        *(
            message(feed_id, lab_row, delay_hours=9)
            for feed_id, lab_row in enumerate(late_labs)
        )
    )
    await_all(job.start(feed.stream))
    assert bag(job.read().select("labevent_id", "valuenum")) == bag(
        [(1, 2.0), (2, 3.0), (3, 1.0), (4, 2.0)]
    )


def test_alerts_deduplicate_replays_but_fire_on_new_score(spark, known, feed, root):
    job = AlertStream(spark, root)
    admissions_df = dim_admission(known["cohort"])
    feed.receive(
        message(1, lab(1, 2.0)), message(2, lab(1, 2.0)), message(3, lab(2, 1.0))
    )
    await_all(job.start(feed.stream, admissions_df))
    delete_last_commit(job)
    late_labs = [lab(1, 2.1), lab(1, 5.0), lab(3, 2.0, hadm_id=77)]
    feed.receive(
        *(
            message(feed_id, lab_row, delay_hours=9000)
            for feed_id, lab_row in enumerate(late_labs, 4)
        )
    )
    await_all(job.start(feed.stream, admissions_df))

    alerts_df = job.read()
    expected = [(1, 2, "URGENT"), (1, 4, "URGENT"), (3, 2, None)]
    assert bag(alerts_df.select("labevent_id", "sofa_score", "admission_type")) == bag(
        expected
    )
    outbox_messages = [
        (json.loads(row.payload)["text"],) for row in job.outbox.read().collect()
    ]
    assert bag(outbox_messages) == bag(alerts_df.select("message"))


def test_counts_quarantine_late_labs_and_tolerate_future_dates_without_state_store(
    spark, feed, root
):
    job = AlertCountStream(spark, root)
    batches = [
        [message(1, lab(1, 2.0)), message(2, lab(2, 2.0, hours=9000), -8999)],
        [message(3, lab(1, 2.0), 24)],
        [
            message(4, lab(3, 0.0), 24),
            message(5, lab(3, -0.0), 24),
            message(6, lab(4, 2.0), 24.25),
        ],
        [message(7, lab(5, 1.0, hours=200))],
        [message(8, lab(5, 1.0, hours=200), 2)],
    ]
    for batch in batches:
        feed.receive(*batch)
        queries = job.start(feed.stream)
        await_all(queries)
        delete_last_commit(job)

    counts_by_hour = {0: (2, 1), 9000: (1, 1), 200: (1, 0)}
    expected = [
        (
            make_timestamp(hours - window_offset / 4),
            "renal_creatinine",
            *counts_by_hour[hours],
        )
        for hours in counts_by_hour
        for window_offset in range(4)
    ]
    assert bag(job.read()) == bag(expected)
    assert [row.feed_id for row in job.read_late().collect()] == [6]
    assert not queries[0].lastProgress.stateOperators


def test_counts_are_independent_of_batch_size_for_out_of_order_input(spark, feed, root):
    for feed_id, hours in enumerate([900, 24, 500, 23.9, 24]):
        feed.receive(message(feed_id, lab(int(hours), hours=hours)))
    single_batch_job, per_file_job = (
        AlertCountStream(spark, f"{root}/{name}") for name in ("whole", "piecemeal")
    )
    await_all(single_batch_job.start(feed.stream))
    await_all(
        per_file_job.start(
            read_parquet_stream(
                spark, str(feed.folder), RAW_TABLES["lab_feed"], batch_bytes=1
            )
        )
    )
    assert len(per_file_job.tables.batch_log("timely").current()) == 5
    assert bag(per_file_job.read()) == bag(single_batch_job.read())
    assert sum(row.lab_count for row in single_batch_job.read().collect()) == 4 * 4


def test_late_alert_merges_two_episodes(spark, feed, root):
    job = EpisodeStream(spark, root)
    other_admission_episode = (1, 11, make_timestamp(), make_timestamp(), 1, 2)
    lab_rows = [lab(1, 2.0), lab(1, 5.0, 48), lab(3, 2.0, 2000), lab(4, hadm_id=11)]
    feed.receive(
        *(message(feed_id, lab_row) for feed_id, lab_row in enumerate(lab_rows))
    )
    await_all(job.start(feed.stream))
    last_episode = (1, 10, make_timestamp(2000), make_timestamp(2000), 1, 2)
    assert bag(job.read()) == bag(
        [
            (1, 10, make_timestamp(), make_timestamp(), 1, 2),
            (1, 10, make_timestamp(48), make_timestamp(48), 1, 4),
            last_episode,
            other_admission_episode,
        ]
    )

    delete_last_commit(job)
    feed.receive(message(5, lab(2, 3.5, 24), 5000), message(6, lab(1, 2.0), 5000))
    await_all(job.start(feed.stream))
    assert bag(job.read()) == bag(
        [
            (1, 10, make_timestamp(), make_timestamp(48), 2, 4),
            last_episode,
            other_admission_episode,
        ]
    )


def test_stays_and_labs_join_exactly_once_regardless_of_arrival_order(
    spark, labs, tmp_path, root
):
    job = WindowMatchStream(spark, root)
    stays = StreamSourceDirectory(spark, tmp_path, "icustays")
    month_end_hours = 31 * 24
    batches = [
        (
            [stay(100), stay(102, None)],
            [lab(1, hours=month_end_hours + 23), lab(2, hours=month_end_hours + 24)],
        ),
        ([stay(101, month_end_hours - 1)], [lab(3, float("nan"), hours=24)]),
        (
            [stay(100, los=2.0), stay(101, month_end_hours - 1)],
            [lab(3, float("nan"), hours=24), lab(4, hours=month_end_hours)],
        ),
    ]
    for new_stays, new_labs in batches:
        stays.receive(*new_stays)
        labs.receive(*new_labs)
        await_all(job.start(stays.stream, labs.stream))
        delete_last_commit(job)
    assert bag(job.read().select("stay_id", "labevent_id")) == bag(
        [(100, 3), (101, 1), (101, 4)]
    )


def test_totals_count_versions_but_not_replays(spark, known, labs, root):
    job = SepsisTotalStream(spark, root)
    patient_2_keys = {"subject_id": 2, "hadm_id": 20}
    labs.receive(
        lab(1, 1.2), lab(2, 1.2, **patient_2_keys), lab(3, 0.0, itemid=PLATELETS)
    )
    await_all(job.start(labs.stream, **known))
    assert job.read().collect() == [(1, 100, 10)]

    delete_last_commit(job)
    labs.receive(
        lab(1, 1.2, comments="again"),
        lab(2, 1.3, **patient_2_keys),
        lab(3, -0.0, itemid=PLATELETS),
        lab(4, 9.0, 25),
    )
    await_all(job.start(labs.stream, **known))
    assert bag(job.read()) == bag([(1, 100, 10), (2, 200, 2)])


def test_totals_reflect_diagnosis_changes_after_restart(spark, known, labs, root):
    job = SepsisTotalStream(spark, root)
    infections_df = known["infections"]
    labs.receive(lab(1, 2.0), lab(2, 5.0, subject_id=4, hadm_id=40))
    await_all(job.start(labs.stream, **known))
    assert job.read().collect() == [(1, 100, 4)]

    new_diagnoses_df = create_raw_df(
        spark,
        "diagnoses_icd",
        [{"subject_id": 1, "hadm_id": 10}, {"subject_id": 4, "hadm_id": 40}],
    )
    labs.receive(lab(1, 2.0))
    await_all(
        job.start(
            labs.stream,
            known["cohort"],
            infections_df.unionByName(new_diagnoses_df, allowMissingColumns=True),
        )
    )
    assert bag(job.read()) == bag([(1, 100, 6), (4, 400, 4)])


def test_state_partition_count_is_independent_of_core_count(spark, settings, root):
    settings({"spark.sql.shuffle.partitions": "700"})
    assert StreamJob(spark, root).state_partitions == 700


def test_candidates_sum_component_scores_across_batches(spark, known, labs, root):
    job = CandidateStream(spark, root)
    labs.receive(lab(1, 1.2), lab(2, 9.0, subject_id=4, hadm_id=40))
    await_all(job.start(labs.stream, **known))
    assert job.read().isEmpty()

    delete_last_commit(job)
    labs.receive(lab(1, 0.5), lab(3, 1.2, -9000, itemid=BILIRUBIN))
    await_all(job.start(labs.stream, **known))
    assert bag(job.read()) == bag(
        (1, 10, stay_id, 1, 1, None, None, 2) for stay_id in (100, 101)
    )


def test_candidates_reflect_diagnosis_changes_after_restart(spark, known, labs, root):
    job = CandidateStream(spark, root)
    labs.receive(lab(1, 2.0), lab(2, 9.0, subject_id=4, hadm_id=40))
    await_all(job.start(labs.stream, **known))
    assert sorted(row.stay_id for row in job.read().collect()) == [100, 101]

    updated_diagnoses_df = create_raw_df(
        spark, "diagnoses_icd", [{"subject_id": 4, "hadm_id": 40}]
    )
    await_all(job.start(labs.stream, known["cohort"], updated_diagnoses_df))
    assert job.read().collect() == [(4, 40, 400, 4, None, None, None, 4)]


def test_candidates_track_only_icu_admissions_and_write_only_score_increases(
    spark, known, labs, root
):
    job = CandidateStream(spark, root)
    tables = [job.tables.table(name) for name in ("worst_scores", "candidates")]
    labs.receive(lab(1, 2.0), lab(2, 9.0, hadm_id=77))
    labs.receive(lab(1, 2.0), lab(3, 0.5))
    (query,) = job.start(
        read_parquet_stream(
            spark, str(labs.folder), RAW_TABLES["labevents"], batch_bytes=1
        ),
        **known,
    )
    await_all([query])
    assert tables[0].read().collect() == [(1, 10, 2, None, None, None)]
    assert [len(table.finished()) for table in tables] == [1, 1]
    assert query.lastProgress.batchId == 1 and not query.lastProgress.stateOperators


def test_worklist_adds_overdue_stay_and_removes_it_when_lab_arrives(
    spark, known, labs, root
):
    job = MissingLabStream(spark, root)
    batches = [
        (lab(1, None, 99), []),
        (lab(2, 1.0, 24, hadm_id=77), []),
        (lab(3, 1.0, 25), [100, 200, 300]),
        (lab(4, 1.0, 24, hadm_id=20), [100, 300]),
    ]
    for lab_row, overdue_stay_ids in batches:
        labs.receive(lab_row)
        await_all(job.start(labs.stream, **known))
        assert sorted(row.stay_id for row in job.read().collect()) == overdue_stay_ids
    delete_last_commit(job)
    await_all(job.start(labs.stream, **known))
    assert bag(job.read()) == bag(
        [(1, 10, 100, make_timestamp(24)), (3, 30, 300, make_timestamp(24))]
    )


def test_worklist_updates_across_batches_without_restart(spark, known, labs, root):
    job = MissingLabStream(spark, root, every="100 milliseconds")
    batches = [
        (lab(1, None), []),
        (lab(2, 1.0, 25, hadm_id=77), [100, 200, 300]),
        (lab(3, 1.0, 24, hadm_id=20), [100, 300]),
        (lab(4, 1.0, 61, hadm_id=77), [100, 101, 300]),
    ]
    (query,) = job.start(labs.stream, **known)
    try:
        for lab_row, overdue_stay_ids in batches:
            labs.receive(lab_row)
            query.processAllAvailable()
            assert (
                sorted(row.stay_id for row in job.read().collect()) == overdue_stay_ids
            )
    finally:
        query.stop()


def test_job_with_trigger_interval_keeps_running(spark, feed, root):
    job = LabMergeStream(spark, root, every="100 milliseconds")
    (query,) = job.start(feed.stream)
    try:
        for event_id in (1, 2):
            feed.receive(message(event_id, lab(event_id)))
            query.processAllAvailable()
        assert query.isActive and job.read().count() == 2
    finally:
        query.stop()
