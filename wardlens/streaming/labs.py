"""Streaming jobs that maintain the lab tables. Raw lab files are ingested by ``Bronze.watch``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlens.functions.times import truncate_to_month, add_hours
from wardlens.jobs.incremental import MERGED_LABS, merge_labs
from wardlens.operators.cleaning import clean_labs, filter_stays_with_ids
from wardlens.operators.common import union_by_name
from wardlens.operators.merging import CLEAN_LAB_COLUMNS
from wardlens.operators.screening import labs_in_window, score_labs
from wardlens.rules import FIRST_DAY_HOURS
from wardlens.schemas import STAY_KEY
from wardlens.streaming.runtime import StreamJob


class LabMergeStream(StreamJob):
    """Upserts the lab feed into a table holding the latest version of each lab.

    The table is the only state. Seed it by calling :func:`wardlens.jobs.incremental.merge_labs` on ``tables``.
    """

    def start(self, feed: DataFrame) -> list[StreamingQuery]:
        return [
            self._for_each_batch(feed, lambda batch, _: merge_labs(batch, self.tables))
        ]

    def read(self) -> DataFrame:
        return self.tables.read(MERGED_LABS).select(CLEAN_LAB_COLUMNS)


class WindowMatchStream(StreamJob):
    """Joins labs to the first-day window of each ICU stay, regardless of arrival order.

    The delay between the two sides is unbounded, so a stream-stream join would keep every lab in state
    indefinitely. Instead, both inputs are logged as Parquet partitioned by month, and each micro-batch reads
    only the partitions that could contain a match.
    """

    def start(self, icustays: DataFrame, labevents: DataFrame) -> list[StreamingQuery]:
        # Write each stay to every month partition its window overlaps, since its labs can fall in any of them.
        months = F.array_distinct(
            F.array(truncate_to_month("intime"), truncate_to_month("due"))
        )
        stays = (
            filter_stays_with_ids(icustays)
            .filter("intime IS NOT NULL")
            .withColumn("due", add_hours("intime", FIRST_DAY_HOURS))
            .select(
                *STAY_KEY,
                "intime",
                F.lit("stay").alias("side"),
                F.explode(months).alias("month")
            )
        )
        labs = score_labs(clean_labs(labevents)).select(
            "hadm_id",
            "labevent_id",
            "charttime",
            "sofa_component",
            "valuenum",
            "sofa_score",
            F.lit("lab").alias("side"),
            truncate_to_month("charttime").alias("month"),
        )
        return [self._for_each_batch(union_by_name([stays, labs]), self._match)]

    def _match(self, batch: DataFrame, batch_id: int) -> None:
        arrivals_log = self.tables.batch_log("arrivals", partition_by=["side", "month"])
        matches_log = self.tables.batch_log("matches", partition_by=["month"])
        new_arrivals = arrivals_log.append(batch.distinct(), batch_id)
        new_stays = new_arrivals.filter("side = 'stay'")
        new_labs = new_arrivals.filter("side = 'lab'")
        stay_months, lab_months = new_arrivals.selectExpr(
            "collect_set(month) FILTER (WHERE side = 'stay')",
            "collect_set(month) FILTER (WHERE side = 'lab')",
        ).first()

        stored_arrivals = arrivals_log.read()
        stored_stays = stored_arrivals.filter("side = 'stay'").filter(
            F.col("month").isin(lab_months)
        )
        stored_labs = stored_arrivals.filter("side = 'lab'").filter(
            F.col("month").isin(stay_months)
        )
        matches = (
            labs_in_window(stored_stays, new_labs)
            .unionByName(labs_in_window(new_stays, stored_labs))
            .distinct()
        )

        if matches_log.exists():
            stored_matches = matches_log.read().filter(
                F.col("month").isin(stay_months + lab_months)
            )
            matches = matches.join(stored_matches, matches.columns, "left_anti")
        matches_log.append(
            matches.withColumn("month", truncate_to_month("charttime")), batch_id
        )

    def read(self) -> DataFrame:
        return self.tables.batch_log("matches").read().drop("month")
