"""Document keys and helpers for passing input columns through an operator."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY = ["doc_rank", "doc_hash"]

_NULL_ID_RANK = 2**63 - 1


def nulls_last_rank(id_column: str) -> Column:
    """Convert an integer id to a non-null sort and join key. Null ids sort last."""
    return F.coalesce(F.col(id_column).cast("long"), F.lit(_NULL_ID_RANK))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add :data:`DOCUMENT_KEY`, which orders documents by id and distinguishes different texts with the same id."""
    return docs.withColumns(
        {
            "doc_rank": nulls_last_rank("doc_id"),
            "doc_hash": F.xxhash64("doc_id", "text"),
        }
    )


def utf8(text_column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_column), F.lit("")).cast("binary")


class PassthroughTable:
    """A DataFrame wrapper that temporarily aliases the columns an operator does not read.

    This prevents name collisions between the caller's columns and the operator's intermediate columns.
    """

    def __init__(self, table: DataFrame, *input_cols: str):
        self._names = table.columns
        lowercase_names = [name.lower() for name in self._names]
        inputs_by_index = {
            (
                self._names.index(name)
                if name in self._names
                else lowercase_names.index(name)
            ): name
            for name in input_cols
        }
        self._aliases = [
            inputs_by_index.get(index, f"_carried_{index}")
            for index in range(len(self._names))
        ]
        self.others = [alias for alias in self._aliases if alias not in input_cols]
        self.rows = table.toDF(*self._aliases)

    def restore(self, df: DataFrame, /, **output_cols: Column) -> DataFrame:
        """Restore the original columns from ``df`` and append ``output_cols``, replacing same-named ones in place."""
        pending = dict(output_cols)
        columns = []
        for name, alias in zip(self._names, self._aliases):
            if name.lower() not in output_cols:
                columns.append(F.col(alias).alias(name))
            elif name.lower() in pending:
                columns.append(pending.pop(name.lower()).alias(name.lower()))
        return df.select(
            *columns, *(column.alias(name) for name, column in pending.items())
        )
