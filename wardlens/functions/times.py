"""Arithmetic on hospital wall-clock timestamps (``timestamp_ntz``).

``date_trunc`` and ``timestamp_diff`` convert through the session time zone, which shifts timestamps that fall in
a daylight-saving gap. Subtracting two ``timestamp_ntz`` values does not, so these helpers rely on subtraction.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Earlier than any real timestamp, so truncating an offset towards zero always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def add_hours(timestamp_col: str, hours: int) -> Column:
    """Add wall-clock hours to a timestamp."""
    return F.expr(f"{timestamp_col} + INTERVAL {hours} HOURS")


def period_number(timestamp_col: str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period that contains the timestamp."""
    return F.expr(f"bigint({timestamp_col} - {_ORIGIN}) div {period_seconds}")


def period_start(period_index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of a period, given its index from :func:`period_number`."""
    return F.expr(_ORIGIN) + period_index * F.expr(f"INTERVAL {period_seconds} SECONDS")


def truncate_to_second(timestamp_col: str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return period_start(period_number(timestamp_col, 1), 1)


def truncate_to_month(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.expr(f"trunc(date({timestamp_col}), 'month')")
