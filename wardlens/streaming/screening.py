"""Streaming jobs that screen a static cohort of ICU stays as labs arrive.

Late labs are never dropped, so these jobs use no watermarks and minimize their state instead.
The cohort is fixed when a job starts, and previously consumed labs are not reprocessed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlens.functions.scoring import total_score
from wardlens.functions.times import add_hours
from wardlens.operators.cleaning import clean_labs
from wardlens.operators.common import max_per_key, union_by_name
from wardlens.operators.joins import window_join
from wardlens.operators.questions import weighted_totals, weighted_windows
from wardlens.operators.screening import (
    SCORED_LAB_COLUMNS,
    SCORES,
    infected_admissions,
    labs_in_window,
    score_labs,
    worst_component_scores,
)
from wardlens.rules import FIRST_DAY_HOURS, SCORE_COLUMNS, SEPSIS_SCORE
from wardlens.schemas import ADMISSION_KEY, STAY_KEY
from wardlens.sources.scratch import workspace
from wardlens.streaming.runtime import StreamJob, deduplicate_stream


def _infected_stays(cohort: DataFrame, infections: DataFrame) -> DataFrame:
    """Return one row per stay of an infected admission, with its latest recorded ``intime``."""
    infected = cohort.join(infected_admissions(infections), ADMISSION_KEY, "left_semi")
    return max_per_key(infected, STAY_KEY, ["intime"])


def _candidates(max_scores: DataFrame, infected_stays: DataFrame) -> DataFrame:
    severe_admissions = max_scores.withColumn("total_sofa_score", total_score()).filter(
        F.col("total_sofa_score") >= SEPSIS_SCORE
    )
    return severe_admissions.join(infected_stays, ADMISSION_KEY).select(
        *STAY_KEY, *SCORES
    )


class SepsisTotalStream(StreamJob):
    """Incrementally maintains the 24-hour totals of :func:`wardlens.operators.questions.sepsis_24h`.

    Replays are deduplicated to avoid double counting. Labs are joined to windows first, so the deduplication state
    holds only those with a positive score on the first day of a stay. The stored sums are independent of diagnoses:
    the latest run's weights and the threshold are applied at read time, so diagnoses can change between runs.
    """

    _WINDOW_KEY = ("hadm_id", "intime")

    def start(
        self, labevents: DataFrame, cohort: DataFrame, infections: DataFrame
    ) -> list[StreamingQuery]:
        windows = cohort.select(*self._WINDOW_KEY).distinct()
        windows = self.tables.replace(
            windows=windows, weights=weighted_windows(cohort, infections)
        )["windows"]
        labs = score_labs(clean_labs(labevents)).filter("sofa_score > 0")
        labs = labs.select(
            "labevent_id",
            *ADMISSION_KEY,
            "itemid",
            "charttime",
            "valuenum",
            "sofa_score"
        )
        first_day_labs = window_join(
            labs,
            windows,
            ["hadm_id"],
            time="charttime",
            start="intime",
            hours=FIRST_DAY_HOURS,
        )
        sums = (
            deduplicate_stream(first_day_labs)
            .groupBy(*self._WINDOW_KEY)
            .agg(F.sum("sofa_score").alias("sofa_score"))
        )
        return [self._keep_current(sums, "sums", self._WINDOW_KEY)]

    def read(self) -> DataFrame:
        return weighted_totals(
            self.tables.read("weights").join(
                self.tables.read("sums"), list(self._WINDOW_KEY)
            )
        )


class CandidateStream(StreamJob):
    """Incrementally maintains the sepsis candidates and their maximum component scores.

    The state is a table of four scores per ICU admission. Taking a maximum is idempotent, so individual labs are not
    stored, and each micro-batch is aggregated before the join with stays. Diagnoses are often coded long after the
    labs, so uninfected admissions are scored too, and each run rebuilds the candidates from its diagnoses at startup.
    """

    def start(
        self, labevents: DataFrame, cohort: DataFrame, infections: DataFrame
    ) -> list[StreamingQuery]:
        lookups = self.tables.replace(
            icu_admissions=cohort.select(ADMISSION_KEY).distinct(),
            infected_stays=_infected_stays(cohort, infections),
        )
        scores_table = self.tables.table("worst_scores")
        candidates_table = self.tables.table("candidates")
        if scores_table.exists():
            candidates_table.replace(
                _candidates(scores_table.read(), lookups["infected_stays"]), STAY_KEY
            )

        def update_candidates(labs: DataFrame, _: int) -> None:
            with workspace(labs.sparkSession, "candidates") as scratch:
                updates = scratch.table(
                    worst_component_scores(labs).join(
                        lookups["icu_admissions"], ADMISSION_KEY, "semi"
                    )
                )
                if scores_table.exists():
                    stored_scores = scratch.table(
                        scores_table.read(matching=updates.select(ADMISSION_KEY))
                    )
                    max_exprs = (
                        F.max(column).alias(column) for column in SCORE_COLUMNS
                    )
                    updates = scratch.table(
                        union_by_name([stored_scores, updates])
                        .groupBy(ADMISSION_KEY)
                        .agg(*max_exprs)
                        .subtract(stored_scores)
                    )
                # If the job stops between these two writes, the candidates are rebuilt on restart.
                scores_table.upsert(updates, ADMISSION_KEY)
                candidates_table.upsert(
                    _candidates(updates, lookups["infected_stays"]), STAY_KEY
                )

        return [
            self._for_each_batch(
                score_labs(clean_labs(labevents)).select(SCORED_LAB_COLUMNS),
                update_candidates,
            )
        ]

    def read(self) -> DataFrame:
        return self.tables.read("candidates")


class MissingLabStream(StreamJob):
    """Maintains a worklist of infected stays whose first day has passed without any scored lab.

    Progress is tracked by the maximum event time (``charttime``) seen. A stay is added once that time passes its due
    time, and removed if a first-day lab arrives late. Each micro-batch logs only its maximum event time and the
    stays for which it contains a first-day lab. The first micro-batch of a run checks all stays, since the cohort may
    have changed; later ones check only the stays that have become overdue since the previous micro-batch.
    """

    def start(
        self, labevents: DataFrame, cohort: DataFrame, infections: DataFrame
    ) -> list[StreamingQuery]:
        stays = _infected_stays(cohort, infections).withColumn(
            "due_time", add_hours("intime", FIRST_DAY_HOURS)
        )
        stays = self.tables.table("infected_stays").replace(stays.orderBy("due_time"))
        event_time_log, tested_log = self.tables.batch_log(
            "clocks"
        ), self.tables.batch_log("tested_stays")
        worklist_table, previous_event_time = self.tables.table("worklist"), None

        def update_worklist(labs: DataFrame, batch_id: int) -> None:
            nonlocal previous_event_time
            event_time_log.append(labs.agg(F.max("charttime").alias("clock")), batch_id)
            tested_stays = stays.join(
                labs_in_window(stays, labs).select(STAY_KEY).distinct(), STAY_KEY
            )
            tested_stays = tested_log.append(
                tested_stays.select(*STAY_KEY, "due_time"), batch_id
            )

            max_event_time = F.lit(
                event_time_log.read().selectExpr("string(max(clock))").first()[0]
            ).cast("timestamp_ntz")
            is_overdue, retained_dfs = F.col("due_time") < max_event_time, []
            if previous_event_time is not None:
                is_overdue &= previous_event_time.isNull() | (
                    F.col("due_time") >= previous_event_time
                )
                retained_dfs.append(
                    worklist_table.read().join(tested_stays, STAY_KEY, "left_anti")
                )
            overdue_stays = stays.filter(is_overdue).join(
                tested_log.read().filter(is_overdue), STAY_KEY, "left_anti"
            )
            worklist_table.replace(
                union_by_name(
                    [overdue_stays.select(*STAY_KEY, "due_time"), *retained_dfs]
                )
            )
            previous_event_time = max_event_time

        return [
            self._for_each_batch(
                score_labs(clean_labs(labevents)).select(SCORED_LAB_COLUMNS),
                update_worklist,
            )
        ]

    def read(self) -> DataFrame:
        return self.tables.read("worklist")
