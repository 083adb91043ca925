"""Outbox of alert messages queued for the chat service, one JSON payload per line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardlens.functions.text import (
    alert_message,
    extract_alert_lab_id,
    chat_payload,
    extract_payload_text,
)
from wardlens.sources.tables import Version, VersionedFolder, version_slot_column


class Outbox(VersionedFolder):
    """Stores each batch of alerts (a posting) in its own atomically published folder."""

    def post(self, alerts: DataFrame, label: str = "alerts") -> DataFrame:
        """Write one payload per alert row, and return the new batch in the same format as :meth:`read`."""
        payloads = alerts.select(alert_message().alias("message")).select(
            chat_payload("message")
        )
        return self.read([self.publish(label, payloads.write.mode("overwrite").text)])

    def post_once(self, alerts: DataFrame, label: str) -> None:
        """Post alerts idempotently, skipping :meth:`post` if a batch with this label is already published."""
        if all(version.label != label for version in self.finished()):
            self.post(alerts, label)

    def read(self, versions: Sequence[Version] | None = None) -> DataFrame:
        """Read the payloads in ``versions`` (default: all), with their ``message``, ``labevent_id`` and ``posting``."""
        lines = self.spark.read.text(
            [
                version.path
                for version in (self.current() if versions is None else versions)
            ]
        )
        payloads = lines.select("value", version_slot_column()).toDF(
            "payload", "posting"
        )
        payloads = payloads.withColumn("message", extract_payload_text("payload"))
        return payloads.select(
            extract_alert_lab_id("message").alias("labevent_id"),
            "message",
            "payload",
            "posting",
        )
