"""Data quality checks that fail a job."""

from pyspark.sql import DataFrame


class DataQualityError(RuntimeError):
    """Raised when stored data violates a constraint that downstream steps rely on."""


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise :class:`DataQualityError` with a few sample rows if ``violations`` is not empty."""
    examples = violations.take(3)
    if examples:
        raise DataQualityError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )
