"""Streaming jobs that derive alerts from the lab feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlens.functions.text import alert_message
from wardlens.functions.times import (
    DAY,
    HOUR,
    truncate_to_month,
    period_number,
    period_start,
    add_hours,
)
from wardlens.operators.alerts import (
    admission_details,
    alert_episodes,
    filter_alerting_labs,
)
from wardlens.operators.cleaning import clean_labs
from wardlens.operators.joins import salted_join
from wardlens.operators.screening import score_labs
from wardlens.rules import ALERT_SCORE
from wardlens.schemas import ADMISSION_KEY
from wardlens.sources.outbox import Outbox
from wardlens.streaming.runtime import StreamJob, deduplicate_stream


class AlertStream(StreamJob):
    """Emits each alert once, as a row in the ``alerts`` table and a payload in the ``outbox`` directory.

    A correction to a different alerting score produces a new alert. Replays are deduplicated even months later,
    so there is no watermark and the state store retains one small key per alert.
    """

    _KEY = ("labevent_id", "subject_id", "hadm_id", "component", "sofa_score")

    @property
    def outbox(self) -> Outbox:
        return Outbox(self.spark, f"{self.root}/outbox")

    def start(self, feed: DataFrame, dim_admission: DataFrame) -> list[StreamingQuery]:
        def emit_alerts(batch: DataFrame, batch_id: int) -> None:
            enriched = salted_join(
                batch, admission_details(dim_admission), ["hadm_id"], "left"
            )
            alerts = enriched.select(*self._KEY, "admission_location", "admission_type")
            alerts = alerts.withColumn("message", alert_message())
            self.outbox.post_once(
                self.tables.batch_log("alerts").append(alerts, batch_id),
                f"batch{batch_id}",
            )

        alerting_labs = filter_alerting_labs(
            score_labs(clean_labs(feed))
        ).withColumnRenamed("sofa_component", "component")
        return [
            self._for_each_batch(
                deduplicate_stream(alerting_labs.select(*self._KEY)),
                emit_alerts,
                stateful=True,
            )
        ]

    def read(self) -> DataFrame:
        return self.tables.batch_log("alerts").read()


class AlertCountStream(StreamJob):
    """Counts labs and alerts per component in one-hour windows that slide every 15 minutes.

    Labs that arrive more than 24 hours after their chart time go to a separate late-data table. Lateness is based on
    each row's own timestamps, because a watermark would drop on-time rows that are merely processed late. On-time
    labs are partitioned by day, and each micro-batch recomputes the affected windows from only the relevant partitions.
    """

    _LATE_HOURS = 24
    _QUARTER = HOUR // 4
    _LATE_COLUMNS = (
        *("feed_id", "arrived_at", "labevent_id", "subject_id", "hadm_id", "itemid"),
        *("sofa_component", "charttime", "valuenum", "sofa_score"),
    )

    def start(self, feed: DataFrame) -> list[StreamingQuery]:
        return [
            self._for_each_batch(
                score_labs(clean_labs(feed)).select(*self._LATE_COLUMNS), self._count
            )
        ]

    def _count(self, labs: DataFrame, batch_id: int) -> None:
        is_late = F.col("arrived_at") > add_hours("charttime", self._LATE_HOURS)
        self.tables.batch_log("late").append(labs.filter(is_late), batch_id)

        on_time_log = self.tables.batch_log("timely", partition_by=["day"])
        on_time_labs = (
            labs.filter(~is_late)
            .drop("feed_id", "arrived_at", *ADMISSION_KEY)
            .distinct()
        )
        new_labs = on_time_log.append(
            on_time_labs.withColumn("day", period_number("charttime", DAY)), batch_id
        )
        affected_days = (
            F.collect_set(period_number(f"charttime + INTERVAL {hours} HOURS", DAY))
            for hours in (-1, 1)
        )
        stored_labs = on_time_log.read().filter(
            F.col("day").isin(new_labs.agg(F.array_union(*affected_days)).first()[0])
        )
        key = ["window_start", "sofa_component"]
        counts = self._window_counts(stored_labs.distinct()).join(
            self._window_counts(new_labs), key, "left_semi"
        )
        self.tables.table("counts").upsert(counts, key)

    def _window_counts(self, labs: DataFrame) -> DataFrame:
        quarter_hour_counts = labs.groupBy(
            period_number("charttime", self._QUARTER).alias("quarter"), "sofa_component"
        ).agg(
            F.count("*").alias("lab_count"),
            F.count_if(F.col("sofa_score") >= ALERT_SCORE).alias("alert_count"),
        )
        return (
            quarter_hour_counts.withColumn(
                "first", F.explode(F.sequence(F.col("quarter") - 3, "quarter"))
            )
            .groupBy(
                period_start(F.col("first"), self._QUARTER).alias("window_start"),
                "sofa_component",
            )
            .agg(
                F.sum("lab_count").alias("lab_count"),
                F.sum("alert_count").alias("alert_count"),
            )
        )

    def read(self) -> DataFrame:
        return self.tables.read("counts")

    def read_late(self) -> DataFrame:
        """Return the scored feed messages that arrived too late to be counted."""
        return self.tables.batch_log("late").read()


class EpisodeStream(StreamJob):
    """Incrementally sessionizes each admission's alerts into episodes.

    Session windows require a watermark, which would drop a late alert that merges two episodes. Instead, alerts
    are logged in monthly partitions, and each micro-batch recomputes the episodes of the affected admissions,
    reading only the partitions that contain their alerts.
    """

    def start(self, feed: DataFrame) -> list[StreamingQuery]:
        alerts = filter_alerting_labs(score_labs(clean_labs(feed)))
        alerts = alerts.select(*ADMISSION_KEY, "labevent_id", "charttime", "sofa_score")
        return [
            self._for_each_batch(
                alerts.withColumn("month", truncate_to_month("charttime")), self._fold
            )
        ]

    def _fold(self, batch: DataFrame, batch_id: int) -> None:
        alerts_log = self.tables.batch_log("alerts", partition_by=["month"])
        episodes_table = self.tables.table("episodes")
        new_alerts = alerts_log.append(batch.distinct(), batch_id)
        affected_keys = new_alerts.select(ADMISSION_KEY).distinct()
        months = new_alerts.select("month")
        if episodes_table.exists():
            episode_months = F.sequence(
                truncate_to_month("episode_start"),
                truncate_to_month("episode_end"),
                F.expr("INTERVAL 1 MONTH"),
            )
            months = months.union(
                episodes_table.read(matching=affected_keys).select(
                    F.explode(episode_months)
                )
            )
        stored_alerts = alerts_log.read().filter(
            F.col("month").isin(months.agg(F.collect_set("month")).first()[0])
        )
        episodes_table.upsert(
            alert_episodes(
                salted_join(stored_alerts, affected_keys, ADMISSION_KEY, "left_semi")
            ),
            ADMISSION_KEY,
        )

    def read(self) -> DataFrame:
        return self.tables.read("episodes")
