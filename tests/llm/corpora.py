"""Synthetic text data and pure-Python reference helpers shared across tests."""

import random
from collections.abc import Hashable, Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Column names that collide with those used by the operators, plus some that require quoting.
CONFLICTING_COLUMNS = [
    *(
        "doc_rank",
        "doc_hash",
        "text_hash",
        "key",
        "size",
        "line",
        "lines",
        "kept",
        "words",
        "removed",
        "copies",
    ),
    *(
        "range",
        "number",
        "prediction",
        "matches",
        "version",
        "_route",
        "_carried_0",
        "Score",
        "a.b",
        "odd `name",
    ),
]


class TextGenerator:
    """Generate random words and text from a small set of syllables."""

    def __init__(
        self, seed: int, syllables: str = "ka lo mi ren tu sha vo é ñi 語 pa de"
    ):
        self.chance = random.Random(seed)
        self._syllables = syllables.split()

    def word(self) -> str:
        return "".join(
            self.chance.choices(self._syllables, k=self.chance.randint(1, 4))
        )

    def text(self, num_words: int) -> str:
        return " ".join(self.word() for _ in range(num_words))

    def edited(self, text: str, num_edits: int = 1) -> str:
        words = text.split(" ")
        for _ in range(num_edits):
            words[self.chance.randrange(len(words))] = self.word()
        return " ".join(words)


def make_edge_case_rows(text_gen: TextGenerator) -> list[tuple]:
    """Return ``(doc_id, text)`` rows covering nulls, blank text, duplicate rows, a duplicate id and boundary ids."""
    duplicate_text = text_gen.text(90)
    null_id_text = text_gen.text(80)
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\r\x0b\x0c "),
        (903, "x"),
        (904, duplicate_text),
        (904, duplicate_text),
        (905, text_gen.text(40)),
        (905, text_gen.text(40)),
        (None, null_id_text),
        (None, None),
        (2**63 - 2, null_id_text),
        (-(2**63), text_gen.text(30) + " \u00a0\u2003 🧪\x00"),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_columns_preserved(result_df: DataFrame, *overwritten_cols: str) -> None:
    """Assert that conflicting columns not in ``overwritten_cols`` are unchanged and all column names are unique."""
    first_row = result_df.first().asDict()
    assert all(
        first_row[name] == "theirs"
        for name in CONFLICTING_COLUMNS
        if name.lower() not in overwritten_cols
    )
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)


def table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def id_order(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def find_covered_spans(covered: list[bool]) -> list[tuple[int, int]]:
    """Return the maximal ``[start, end)`` spans of consecutive true values."""
    boundaries = [
        index
        for index, (a, b) in enumerate(zip([False, *covered], [*covered, False]))
        if a != b
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))
