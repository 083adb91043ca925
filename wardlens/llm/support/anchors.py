"""Find candidate positions of long repeated substrings without shuffling the text.

Each window selects an anchor (a minimizer) from its leading positions based only on their content (winnowing:
Schleimer, Wilkerson and Aiken, 2003). Identical windows select the same anchor and have the same seed, the substring
starting there. A window whose seed occurs at no other anchor is therefore unique, so only anchors with shared seeds
need verification. There are no false negatives.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.support.batches import Columns, as_numpy, iter_batch_slices
from wardlens.llm.support.collisions import find_colliding_entries
from wardlens.llm.support.rows import nulls_last_rank, utf8
from wardlens.operators.joins import skew_join

TEXT_KEY = ["text_hash", "text_bytes"]
FIRST_COPY_KEY = [*TEXT_KEY, "doc_rank"]

_WINDOW_BATCH_SIZE = 1 << 16
_POSITION_BITS = np.uint64(24)
_SLICE_BYTES = 1 << 22


def find_minimizers(
    hash_func: Callable[[int, int], np.ndarray], num_windows: int, num_candidates: int
) -> np.ndarray:
    """Return the distinct anchors: for each window, the lowest-hash position among its first ``num_candidates``.

    ``hash_func(start, count)`` returns unsigned 64-bit hashes of the content at those positions. Ties resolve to the
    leftmost position.
    """
    chunks = []
    for start in range(0, num_windows, _WINDOW_BATCH_SIZE):
        count = min(_WINDOW_BATCH_SIZE, num_windows - start) + num_candidates - 1
        minima = hash_func(start, count) >> _POSITION_BITS << _POSITION_BITS
        minima |= np.arange(count, dtype=np.uint64)
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        minima = np.append(minima[:1], minima[1:][minima[1:] != minima[:-1]])
        anchors = (minima ^ (minima >> _POSITION_BITS << _POSITION_BITS)).astype(
            np.int64
        ) + start
        chunks.append(
            anchors[anchors > chunks[-1][-1]] if chunks and len(chunks[-1]) else anchors
        )
    return np.concatenate(chunks) if chunks else np.zeros(0, np.int64)


def with_text_key(docs: DataFrame) -> DataFrame:
    """Add the :data:`FIRST_COPY_KEY` columns. The :data:`TEXT_KEY` prefix is the same for identical texts."""
    content = utf8("text")
    return docs.withColumns(
        {
            "text_hash": F.xxhash64(content),
            "text_bytes": F.length(content),
            "doc_rank": nulls_last_rank("doc_id"),
        }
    )


def get_first_copies(keyed_docs: DataFrame) -> DataFrame:
    """Return the lowest ``doc_rank`` and the number of ``copies`` for each distinct text."""
    return keyed_docs.groupBy(TEXT_KEY).agg(
        F.min("doc_rank").alias("doc_rank"), F.count("*").alias("copies")
    )


def get_anchored_texts(
    keyed_docs: DataFrame,
    first_copies: DataFrame,
    seed_func: Callable[[bytes], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Return each distinct text (``content``) that has shared seeds, with the sorted ``anchors`` of those seeds.

    ``seed_func`` returns a text's anchors and the unsigned 64-bit hashes of their seeds. Exact duplicates of a whole
    text do not count as sharing seeds; callers handle them with :func:`get_first_copies`.
    """

    def extract_seed_entries(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row_slice in iter_batch_slices(_SLICE_BYTES, batch["content"]):
            text_hashes, sizes, contents = map(as_numpy, batch[row_slice].columns)
            anchors, seed_hashes = zip(*map(seed_func, contents))
            counts = list(map(len, anchors))
            yield np.concatenate(seed_hashes), np.repeat(
                text_hashes, counts
            ), np.repeat(sizes, counts), np.concatenate(anchors)

    texts = keyed_docs.select(*FIRST_COPY_KEY, utf8("text").alias("content"))
    collisions = find_colliding_entries(
        texts.drop("doc_rank"),
        extract_seed_entries,
        "text_hash long, text_bytes int, anchor int",
    )
    anchors_by_text = collisions.groupBy(TEXT_KEY).agg(
        F.sort_array(F.collect_set("anchor")).alias("anchors")
    )
    anchored_texts = skew_join(
        texts,
        anchors_by_text.join(first_copies.drop("copies"), TEXT_KEY),
        FIRST_COPY_KEY,
    )
    return anchored_texts.dropDuplicates(TEXT_KEY)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent ``[start, end)`` spans into a sorted ``removed`` array."""
    span_window = Window.partitionBy(TEXT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > F.coalesce(prev_max_end, F.lit(-1)))
        .withColumn(
            "run", F.max(F.when(F.col("opens"), F.col("start"))).over(span_window)
        )
        .groupBy(*TEXT_KEY, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(TEXT_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("removed"))
    )


def whole_span(text_length: Column) -> Column:
    return F.array(F.struct(F.lit(0).alias("start"), text_length.alias("end")))


def total_span_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def map_span_gaps(
    spans: Column, text_length: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(start, length)`` to each gap before, between and after the sorted spans. ``start`` is 1-based."""

    def map_gap(index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
        return func(
            start + 1, F.coalesce(F.get(spans, index)["start"], text_length) - start
        )

    return F.transform(F.sequence(F.lit(0), F.size(spans)), map_gap)
