"""Word-level passage deduplication using a compacted De Bruijn graph.

Each window of k words (k-mer) is an edge from its first k - 1 words to its last k - 1. Two repeated edges lie on the
same nonbranching path if they only ever occur together, one directly after the other. As in compacted genome graphs
(Minkin, Pham and Medvedev, 2017), the end of a text counts as a branch. Such a path occurs in full wherever its first
edge does, so only paths, not individual edges, are looked up in the source text and verified against the actual words.
This verification also makes edge hash collisions harmless.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wardlens.llm.support import anchors
from wardlens.llm.support.anchors import FIRST_COPY_KEY, TEXT_KEY
from wardlens.llm.support.batches import (
    Columns,
    as_numpy,
    map_batches,
    iter_batch_slices,
)
from wardlens.llm.support.rows import PassthroughTable
from wardlens.llm.support.sizing import scale_shuffle_partitions
from wardlens.operators.joins import skew_join
from wardlens.sources.scratch import Workspace, materialize, workspace

_OCCURRENCES_SCHEMA = "source long, start int, edge long, previous long"
_SPANS_SCHEMA = (
    "text_hash long, text_bytes int, doc_rank long, start int, end int, words binary"
)
_SLICE_BYTES = 1 << 20


@cache
def _hash_weights(width: int) -> np.ndarray:
    return np.array(
        [xxh3_64_intdigest(b"%d" % position) | 1 for position in range(width)],
        np.uint64,
    )


def _kmer_hashes(text: bytes, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words."""
    words = text.split()
    if len(words) < width:
        return np.zeros(0, np.uint64)
    return np.correlate(
        np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)),
        _hash_weights(width),
    )


@dataclass(frozen=True)
class _KmerProcessor:
    """Executor-side seed and edge extraction for windows of ``width`` words."""

    width: int

    @property
    def reach(self) -> int:
        """Maximum offset of an anchor from its window's start. The seed length is ``width - reach``."""
        return self.width // 2

    def seeds(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        hashes = _kmer_hashes(text, self.width - self.reach)
        num_windows = len(hashes) - self.reach
        positions = anchors.find_minimizers(
            lambda start, count: hashes[start : start + count],
            num_windows,
            self.reach + 1,
        )
        return positions, hashes[positions]

    def _edges_of(
        self, text: bytes, anchor_positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        edges = _kmer_hashes(text, self.width).view(np.int64)
        near_anchor = np.zeros(len(edges), bool)
        near_anchor[
            np.clip(
                anchor_positions[:, None] - np.arange(self.reach + 1), 0, len(edges) - 1
            )
        ] = True
        starts = np.flatnonzero(near_anchor)
        # The first edge of a text is its own predecessor, so it never extends an existing path.
        return starts, edges[starts], edges[np.maximum(starts - 1, 0)]

    def edges(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield every occurrence of a candidate duplicate window, with its preceding edge."""
        for batch in batches:
            for row_slice in iter_batch_slices(_SLICE_BYTES, batch["content"]):
                source_ids, texts, anchor_positions = map(
                    as_numpy, batch[row_slice].columns
                )
                starts, edges, prev_edges = zip(
                    *map(self._edges_of, texts, anchor_positions)
                )
                yield np.repeat(source_ids, list(map(len, starts))), *map(
                    np.concatenate, (starts, edges, prev_edges)
                )


def _hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Compute a 128-bit digest of the source words in each span."""
    for batch in batches:
        for row_slice in iter_batch_slices(_SLICE_BYTES, batch["content"]):
            texts = batch[row_slice]
            span_counts = as_numpy(texts["spans"].value_lengths())
            starts, ends = map(as_numpy, texts["spans"].flatten().flatten())
            bounds = zip(starts.tolist(), ends.tolist())
            digests = [
                blake2b(b" ".join(words[slice(*next(bounds))]), digest_size=16).digest()
                for words, count in zip(
                    map(bytes.split, as_numpy(texts["content"])), span_counts
                )
                for _ in range(count)
            ]
            yield *(
                np.repeat(as_numpy(texts[name]), span_counts) for name in FIRST_COPY_KEY
            ), starts, ends, digests


def _compact_paths(occurrences: DataFrame, scratch: Workspace) -> DataFrame:
    """Return the first ``edge`` and length (``edges``) of each maximal nonbranching path of repeated edges."""
    repeated_edges = scratch.table(
        occurrences.groupBy("edge")
        .agg(
            F.count("*").alias("uses"),
            F.expr(
                "if(min(previous) = max(previous), min(previous), edge) AS previous"
            ),
            F.min(F.struct("source", "start")).alias("first"),
        )
        .filter("uses > 1")
        .select("edge", "uses", "previous", "first.*")
    )
    joined_df = skew_join(
        repeated_edges,
        repeated_edges.selectExpr("edge AS previous", "uses AS previous_uses"),
        ["previous"],
        "left",
    )
    is_head = F.expr("previous = edge OR NOT previous_uses <=> uses")
    # The first occurrences of a path's edges are consecutive in one text, so ordering them needs no further joins.
    path_start = F.max(F.when(is_head, F.col("start"))).over(
        Window.partitionBy("source").orderBy("start")
    )
    return (
        joined_df.withColumn("head", path_start)
        .groupBy("source", "head")
        .agg(
            F.min_by("edge", "start").alias("edge"),
            F.count("*").cast("int").alias("edges"),
        )
        .select("edge", "edges")
    )


def _find_duplicate_spans(
    texts: DataFrame, processor: _KmerProcessor, scratch: Workspace
) -> DataFrame:
    """Return the ``[start, end)`` span of every occurrence of a repeated path except the earliest."""
    texts = scratch.table(texts.withColumn("source", F.monotonically_increasing_id()))
    occurrences = scratch.table(
        map_batches(
            texts.select("source", "content", "anchors"),
            processor.edges,
            _OCCURRENCES_SCHEMA,
        )
    )
    paths = scratch.table(_compact_paths(occurrences, scratch))
    span = F.struct(
        "start", (F.col("start") + F.col("edges") + (processor.width - 1)).alias("end")
    )
    spans_by_source = (
        skew_join(occurrences, paths, ["edge"])
        .groupBy("source")
        .agg(F.collect_list(span).alias("spans"))
    )
    texts_with_spans = texts.join(spans_by_source, "source").select(
        *FIRST_COPY_KEY, "content", "spans"
    )
    spans = scratch.table(map_batches(texts_with_spans, _hash_spans, _SPANS_SCHEMA))
    occurrence_key = ["doc_rank", *TEXT_KEY, "start"]
    first_occurrences = (
        spans.groupBy("words")
        .agg(F.min(F.struct(*occurrence_key)).alias("first"))
        .select("first.*")
    )
    return spans.join(first_occurrences, occurrence_key, "left_anti").select(
        *TEXT_KEY, "start", "end"
    )


def remove_repeated_passages(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs earlier in the corpus.

    Adds ``n_words``, ``n_removed``, ``removed`` (the merged ``[start, end)`` spans of word positions) and ``kept`` (the
    remaining words, joined by single spaces). Words are split on ASCII whitespace and compared without normalization.
    Occurrences are ordered by ``doc_id`` and then by start position, and the first is kept.

    A null text has no words. Null ids sort last. Rows with the same id and text count as one document and get the same
    result; different texts with the same id are ordered by hash. Output columns replace input columns of the same name.
    """
    if window_words < 1:
        raise ValueError("a window has at least one word")
    table = PassthroughTable(docs, "doc_id", "text")
    keyed_docs = anchors.with_text_key(table.rows)
    processor = _KmerProcessor(window_words)
    with scale_shuffle_partitions(docs), workspace(
        docs.sparkSession, "substrings"
    ) as scratch:
        first_copies = scratch.table(anchors.get_first_copies(keyed_docs))
        spans = _find_duplicate_spans(
            anchors.get_anchored_texts(keyed_docs, first_copies, processor.seeds),
            processor,
            scratch,
        )
        first_copies = materialize(
            first_copies.join(anchors.merge_spans(spans), TEXT_KEY, "left"), "spans"
        )

    num_words = F.size("words")
    removed_spans = F.col("removed")
    is_duplicate = F.col("copies").isNull() & (num_words >= window_words)
    annotated_df = (
        skew_join(keyed_docs, first_copies, FIRST_COPY_KEY, "left")
        .withColumn(
            "words",
            F.array_remove(
                F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), ""
            ),
        )
        .withColumn(
            "removed",
            F.when(is_duplicate, anchors.whole_span(num_words)).otherwise(
                F.coalesce(removed_spans, F.array())
            ),
        )
    )
    kept_segments = anchors.map_span_gaps(
        removed_spans, num_words, lambda start, length: F.slice("words", start, length)
    )
    return table.restore(
        annotated_df,
        n_words=num_words.cast("long"),
        n_removed=anchors.total_span_length(removed_spans),
        removed=removed_spans,
        kept=F.concat_ws(" ", F.flatten(kept_segments)),
    )
