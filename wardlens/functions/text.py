"""Keyword search, surrogate keys and alert message formatting."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert message format: the prefix, then NAME=value for each of these columns, joined by " | ".
_ALERT_PREFIX = "Sepsis Alert: "
_ALERT_FIELDS = (
    "labevent_id",
    "subject_id",
    "sofa_score",
    "component",
    "admission_type",
    "admission_location",
)
_MISSING_VALUE = "None"


def contains_any_keyword(text_col: str, keywords: Sequence[str]) -> Column:
    """Check whether the text contains any keyword. Matching is case-insensitive for ASCII letters only."""
    if not keywords:
        return F.lit(False)
    return F.col(text_col).rlike(
        "(?i)" + "|".join(re.escape(keyword) for keyword in keywords)
    )


def to_sql_literal(text: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def surrogate_key(*columns: str) -> Column:
    """Return the hex SHA-256 of the pipe-delimited natural key columns, or null if any of them is null."""
    natural_key = " || '|' || ".join(f"string({column})" for column in columns)
    return F.expr(f"sha2({natural_key}, 256)")


def alert_message() -> Column:
    """Format an alert row as a one-line message for the care team."""
    template = _ALERT_PREFIX + " | ".join(
        f"{field.upper()}=%s" for field in _ALERT_FIELDS
    )
    values = (
        F.expr(f"coalesce(string({field}), '{_MISSING_VALUE}')")
        for field in _ALERT_FIELDS
    )
    return F.format_string(template, *values)


def extract_alert_lab_id(message_col: str) -> Column:
    """Extract the lab event id from an alert message."""
    return F.regexp_extract(
        message_col, f"^{_ALERT_PREFIX}LABEVENT_ID=(-?[0-9]+) ", 1
    ).try_cast("bigint")


def chat_payload(message_col: str) -> Column:
    """Serialize a message as one line of JSON with a single ``text`` field, as chat webhooks expect."""
    return F.to_json(F.struct(F.col(message_col).alias("text")))


def extract_payload_text(payload_col: str) -> Column:
    """Extract the message from a JSON payload built by :func:`chat_payload`."""
    return F.from_json(payload_col, "text string")["text"]
