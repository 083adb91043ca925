"""Deliver outbox messages to the care team's chat service."""

from http import HTTPStatus

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.text import surrogate_key
from wardlens.sources.outbox import Outbox
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import Table
from wardlens.sources.webhook import Post, send_all


def deliver_outbox(
    spark: SparkSession,
    outbox_root: str,
    receipts_root: str,
    post: Post,
    senders: int = 4,
    pause_seconds: float = 1,
    resend_refused: bool = False,
) -> DataFrame:
    """Send every payload that has been neither delivered nor rejected, and return all delivery receipts.

    Identical payloads within a posting are deduplicated into one message, whose receipt counts the ``copies``.
    A transient failure does not block other messages and is retried on the next run. Messages rejected by the
    service are retried only with ``resend_refused``; without it, postings with nothing left to retry are skipped.
    Delivery is at least once: a task that fails midway resends its messages with the same idempotency keys.
    """
    outbox = Outbox(spark, outbox_root)
    receipts = Table(spark, receipts_root)
    completed_table = Table(spark, f"{receipts_root}/settled")
    completed_ids = (
        {row.posting for row in completed_table.read().collect()}
        if completed_table.exists() and not resend_refused
        else set()
    )
    postings = [
        posting for posting in outbox.current() if posting.slot not in completed_ids
    ]
    if not postings:
        return receipts.read()

    posting_ids = [posting.slot for posting in postings]
    is_pending_posting = F.col("posting").isin(posting_ids)
    status = F.col("http_status")
    is_terminal = status.between(200, 499) & (
        status != HTTPStatus.TOO_MANY_REQUESTS.value
    )
    pending = (
        outbox.read(postings)
        .groupBy("posting", "labevent_id", "payload")
        .agg(F.count("*").alias("copies"))
        .select(surrogate_key("posting", "payload").alias("message_key"), "*")
    )
    if receipts.exists():
        terminal_receipts = receipts.read().filter(
            is_pending_posting & (F.col("delivered") if resend_refused else is_terminal)
        )
        pending = pending.join(terminal_receipts, "message_key", "left_anti")
    send_results = send_all(pending, post, senders, pause_seconds=pause_seconds)
    send_results = materialize(
        send_results.withColumn("delivered", status.between(200, 299)), "sent"
    )
    receipts.upsert(send_results, ["message_key"])

    retryable_ids = (
        send_results.filter(~is_terminal).agg(F.collect_set("posting")).first()[0]
    )
    all_completed_ids = pa.array(
        sorted({*completed_ids, *posting_ids} - {*retryable_ids}), pa.string()
    )
    completed_table.replace(
        spark.createDataFrame(pa.table({"posting": all_completed_ids}))
    )
    return receipts.read()
