"""Validation expressions for the string fields of a CSV record."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.schemas import max_length

# Required format for each data type. A cast alone would also accept "NaN", "1d", or a bare year as a date.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" \d\d:\d\d:\d\d(\.\d+)?",
}


def _any_condition(conditions: list[str]) -> Column:
    return F.expr(" OR ".join(f"({condition})" for condition in conditions) or "false")


def has_bad_type(schema: StructType) -> Column:
    """Check whether any non-null field cannot be parsed as its column's type."""
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    return _any_condition(
        [
            f"{name} IS NOT NULL"
            rf" AND (try_cast({name} AS {data_type}) IS NULL OR {name} NOT RLIKE r'\A{_TYPE_PATTERNS[data_type]}\z')"
            for name, data_type in column_types.items()
            if data_type != "string"
        ]
    )


def has_long_text(schema: StructType) -> Column:
    """Check whether any field exceeds its column's maximum length, in code points."""
    return _any_condition(
        [
            f"length({field.name}) > {max_length(field)}"
            for field in schema
            if max_length(field)
        ]
    )
