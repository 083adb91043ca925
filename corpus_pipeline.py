"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve their input columns, including any extra ones. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.decontamination import drop_contaminated
from wardlens.llm.language import filter_by_language_score, train_language_model
from wardlens.llm.lines import dedup_lines
from wardlens.llm.packing import pack_pieces
from wardlens.llm.queries import (
    SEQUENCE_TOKENS,
    is_held_out,
    read_table,
    build_token_pieces,
)
from wardlens.llm.simhash import drop_near_duplicates
from wardlens.llm.support.rows import PassthroughTable
from wardlens.llm.support.sizing import scale_shuffle_partitions
from wardlens.sources.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier and keep documents in which one language accounts for at least half of the words.

    Documents whose text is null, empty or has no letters are dropped. A null ``lang`` only excludes a document from
    training. If no documents are labelled, the model has no languages and every document is dropped.
    """
    return filter_by_language_score(
        docs, train_language_model(docs.filter(~is_held_out()))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and recompute ``n_chars``. Rows left with empty text are kept."""
    table = PassthroughTable(docs, "doc_id", "text")
    updated_columns = (
        {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return table.restore(dedup_lines(table.rows), **updated_columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash cluster.

    Null and blank texts form a single cluster. Exact duplicate rows are also reduced to one row.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a packed sequence.

    A null text produces only the end-of-text token.
    """
    packed_df = pack_pieces(build_token_pieces(docs), SEQUENCE_TOKENS)
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scale_shuffle_partitions(docs):
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
