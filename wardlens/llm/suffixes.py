"""Exact deduplication of long byte substrings using a distributed sparse suffix array (based on Lee et al., 2022).

The array holds the suffixes that start at anchors with shared seeds, each with its preceding bytes (its context).
Suffixes are range-partitioned by their leading bytes using sampled splitters, and each bucket is sorted with multikey
quicksort, both by suffix and by reversed context. A window that starts ``n`` bytes before its anchor is repeated if
and only if another suffix has the same last ``n`` bytes of context and starts with the rest of the window.

A match in another bucket must share that prefix with this bucket's first or last suffix. The suffixes are therefore
truncated to their common prefix with a bucket boundary, repartitioned by context, and searched in the same way. The
few windows that match a boundary in both passes are compared individually.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wardlens.llm.suffix_sort import compute_lcp_array, multikey_quicksort
from wardlens.llm.support import anchors
from wardlens.llm.support.anchors import FIRST_COPY_KEY, TEXT_KEY
from wardlens.llm.support.batches import (
    Columns,
    as_numpy,
    flatten_to_bytes,
    map_batches,
    run_start_mask,
)
from wardlens.llm.support.rows import PassthroughTable, utf8
from wardlens.llm.support.sizing import scale_shuffle_partitions
from wardlens.operators.common import union_by_name
from wardlens.operators.joins import skew_join
from wardlens.session import changed_settings
from wardlens.sources.scratch import Workspace, materialize, workspace

_SPAN_COLUMNS = [*TEXT_KEY, "start", "end"]
# A row with a null suffix or window represents a confirmed repeated span.
_SUFFIXES_SCHEMA = (
    "text_hash long, text_bytes int, start int, end int, suffix binary, context binary"
)
_WINDOWS_SCHEMA = "text_hash long, text_bytes int, start int, end int, window binary"
_MAX_BUFFERED_SUFFIXES = 8192
_RANGE_SAMPLING_CONF = {
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": "16"
}


class _SortedStrings:
    """Byte strings with their sort ranks and longest common prefix (LCP) array."""

    def __init__(self, strings: pa.ChunkedArray, max_length: int):
        self.lengths = pc.binary_length(strings).to_numpy()
        self.padded = np.zeros((len(strings), 8 * (max_length // 8 + 1)), np.uint8)
        start = 0
        for chunk in strings.chunks:
            data, offsets = flatten_to_bytes(chunk)
            self.padded[start : start + len(chunk)][
                np.arange(self.padded.shape[1]) < np.diff(offsets)[:, None]
            ] = data
            start += len(chunk)
        order = multikey_quicksort(self.padded)
        self._shared = compute_lcp_array(self.padded, order)
        self.place = np.empty_like(order)
        self.place[order] = np.arange(len(order))

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return the zero-based dense rank of each string by its first ``prefix_length`` bytes."""
        return np.cumsum(self._shared < prefix_length)[self.place]

    def shared_with_ends(self) -> np.ndarray:
        """Return each string's LCP length with the first or last string in sort order, whichever is longer."""
        lcp_with_first = np.minimum.accumulate(self._shared)
        lcp_with_last = np.minimum.accumulate(np.roll(self._shared, -1)[::-1])[::-1]
        return np.minimum(
            np.maximum(lcp_with_first, lcp_with_last)[self.place], self.lengths
        )


class _SuffixBucket:
    """A range of the suffix array, sorted both by suffix and by reversed context."""

    def __init__(self, table: pa.Table, window_bytes: int, reach: int):
        self._window, self._reach = window_bytes, reach
        self._ahead = _SortedStrings(table["suffix"], window_bytes)
        self._behind = _SortedStrings(table["context"], reach)
        self._hashes, self._sizes, starts = (
            table[name].to_numpy() for name in (*TEXT_KEY, "start")
        )
        self._anchors = starts + self._behind.lengths

    def _spans(
        self,
        rows: np.ndarray,
        bytes_before: np.ndarray | int,
        bytes_after: np.ndarray | int,
    ) -> Columns:
        return (
            self._hashes[rows],
            self._sizes[rows],
            self._anchors[rows] - bytes_before,
            self._anchors[rows] + bytes_after,
        )

    def _windows(self, lookback: int) -> tuple[np.ndarray, np.ndarray]:
        """Group the windows that start ``lookback`` bytes before their anchors by content.

        Returns the grouped row indices and a mask marking the first row of each group.
        """
        rows = np.flatnonzero(
            (self._behind.lengths >= lookback)
            & (self._ahead.lengths >= self._window - lookback)
        )
        window_keys = (
            self._ahead.classes(self._window - lookback)[rows] << 32
            | self._behind.classes(lookback)[rows]
        )
        order = np.argsort(window_keys)
        return rows[order], run_start_mask(window_keys[order])

    def repeated_spans(self) -> Columns:
        """Return the spans of windows repeated within this bucket, merged per anchor since those always overlap."""
        min_lookback = np.full(len(self._anchors), -1)
        max_lookback = np.full(len(self._anchors), -1)
        for lookback in range(self._reach + 1):
            rows, is_first = self._windows(lookback)
            repeated_rows = rows[~(is_first & np.roll(is_first, -1))]
            min_lookback[repeated_rows[min_lookback[repeated_rows] < 0]] = lookback
            max_lookback[repeated_rows] = lookback
        rows = np.flatnonzero(min_lookback >= 0)
        return self._spans(rows, max_lookback[rows], self._window - min_lookback[rows])

    def open_suffixes(self) -> Columns:
        """Return the distinct (truncated suffix, context) pairs that may match in an adjacent bucket.

        Applies to buckets partitioned by suffix.
        """
        boundary_lcp = self._ahead.shared_with_ends()
        candidates = {}
        for row in np.flatnonzero(boundary_lcp >= self._window - self._reach).tolist():
            suffix = self._ahead.padded[row]
            context = self._behind.padded[row]
            candidates[
                suffix[: boundary_lcp[row]].tobytes(),
                context[: self._behind.lengths[row]].tobytes(),
            ] = row
        rows = np.array(list(candidates.values()))
        return *self._spans(rows, self._behind.lengths[rows], boundary_lcp[rows]), *zip(
            *candidates
        )

    def open_windows(self) -> Iterator[Columns]:
        """Yield the span and digest of each distinct window that may occur in an adjacent bucket.

        Applies to buckets partitioned by seed and context.
        """
        seed_ranks = self._ahead.classes(self._window - self._reach)
        order = np.lexsort([self._behind.place, seed_ranks])
        for lookback in range(self._reach + 1):
            rows, is_first = self._windows(lookback)
            range_keys = seed_ranks << 32 | self._behind.classes(lookback)
            rows = rows[
                is_first
                & (
                    (range_keys[rows] == range_keys[order[0]])
                    | (range_keys[rows] == range_keys[order[-1]])
                )
            ]
            contents = np.hstack(
                [
                    self._behind.padded[rows, :lookback],
                    self._ahead.padded[rows, : self._window - lookback],
                ]
            )
            digests = [
                blake2b(content, digest_size=16, salt=b"%d" % lookback).digest()
                for content in contents
            ]
            yield *self._spans(rows, lookback, self._window - lookback), np.array(
                digests, object
            )


@dataclass(frozen=True)
class _RepeatFinder:
    """Executor-side logic for finding repeated substrings of ``window`` bytes."""

    window: int

    @property
    def reach(self) -> int:
        """Maximum offset of an anchor from its window's start. The seed length is ``window - reach``."""
        return self.window * 5 // 8

    def seeds(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        seed_length = self.window - self.reach
        padded = text + bytes(7)
        hash_multiplier = np.uint64(
            (0x9E3779B97F4A7C15 << 8 * max(8 - seed_length, 0)) % 2**64
        )

        def hash_positions(start: int, count: int) -> np.ndarray:
            return np.ndarray(count, "<u8", padded, start, (1,)) * hash_multiplier

        positions = anchors.find_minimizers(
            hash_positions, len(text) - self.window + 1, self.reach + 1
        )
        return positions, np.array(
            [
                xxh3_64_intdigest(text[pos : pos + seed_length])
                for pos in positions.tolist()
            ],
            np.uint64,
        )

    def _suffixes_of(
        self, text_key: tuple[int, int], text: bytes, anchor_positions: list[int]
    ) -> Iterator[tuple]:
        """Yield each distinct (suffix, context) pair once, then confirmed spans for pairs repeated within the text."""
        seen: dict[tuple[bytes, bytes], slice] = {}
        is_repeated = np.zeros(len(text), bool)
        for pos in anchor_positions:
            span = slice(max(pos - self.reach, 0), min(pos + self.window, len(text)))
            suffix_and_context = text[pos : span.stop], text[span.start : pos][::-1]
            if seen.setdefault(suffix_and_context, span) is span:
                yield *text_key, span.start, span.stop, *suffix_and_context
            else:
                is_repeated[span] = is_repeated[seen[suffix_and_context]] = True
        if len(seen) < len(anchor_positions):
            for start, end in (
                np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            ):
                yield *text_key, start, end, None, None

    def suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            columns = (batch[name] for name in (*TEXT_KEY, "content", "anchors"))
            for text_hash, num_bytes, text, anchor_positions in zip(*columns):
                text_key = text_hash.as_py(), num_bytes.as_py()
                for row in self._suffixes_of(
                    text_key, text.as_py(), as_numpy(anchor_positions.values).tolist()
                ):
                    buffer.append(row)
                    if len(buffer) == _MAX_BUFFERED_SUFFIXES:
                        yield list(zip(*buffer))
                        buffer = []
        if buffer:
            yield list(zip(*buffer))

    def _buckets(
        self, batches: Iterator[pa.RecordBatch], cut_at: int | None
    ) -> Iterator[_SuffixBucket]:
        buffer = None
        for batch in batches:
            buffer = pa.Table.from_batches(
                [*(buffer.to_batches() if buffer else []), batch]
            )
            while cut_at and buffer.num_rows > cut_at:
                yield _SuffixBucket(buffer[:cut_at], self.window, self.reach)
                buffer = buffer[cut_at:]
        if buffer:
            yield _SuffixBucket(buffer, self.window, self.reach)

    def search_by_suffix(
        self, batches: Iterator[pa.RecordBatch], cut_at: int | None
    ) -> Iterator[Columns]:
        for bucket in self._buckets(batches, cut_at):
            spans = bucket.repeated_spans()
            yield *spans, *[pa.nulls(len(spans[0]), pa.binary())] * 2
            yield bucket.open_suffixes()

    def search_by_context(
        self, batches: Iterator[pa.RecordBatch], cut_at: int | None
    ) -> Iterator[Columns]:
        for bucket in self._buckets(batches, cut_at):
            spans = bucket.repeated_spans()
            yield *spans, pa.nulls(len(spans[0]), pa.binary())
            yield list(map(np.concatenate, zip(*bucket.open_windows())))


def _find_repeated_spans(
    texts: DataFrame,
    finder: _RepeatFinder,
    bucket_size: int,
    most_splitters: int,
    scratch: Workspace,
) -> DataFrame:
    seed = F.substring("suffix", 1, finder.window - finder.reach)
    search_passes = [
        (["suffix"], finder.search_by_suffix, _SUFFIXES_SCHEMA),
        ([seed, "context"], finder.search_by_context, _WINDOWS_SCHEMA),
    ]
    df, span_dfs = map_batches(texts, finder.suffixes, _SUFFIXES_SCHEMA), []
    with changed_settings(texts.sparkSession, _RANGE_SAMPLING_CONF):
        for sort_keys, search_func, schema in search_passes:
            df, metrics = scratch.measured(df, suffixes=F.count("suffix"))
            span_dfs.append(df.filter("suffix IS NULL"))
            # Break ties by location so that even very frequent passages are split across partitions, avoiding skew.
            num_buckets, partition_keys = max(
                math.ceil(metrics["suffixes"] / bucket_size), 1
            ), [*sort_keys, *TEXT_KEY, "start"]
            partitioned_df = df.filter("suffix IS NOT NULL").repartitionByRange(
                min(num_buckets, most_splitters + 1), *partition_keys
            )
            cut_at = bucket_size if num_buckets > most_splitters + 1 else None
            partitioned_df = (
                partitioned_df.sortWithinPartitions(*sort_keys)
                if cut_at
                else partitioned_df
            )
            df = map_batches(
                partitioned_df, partial(search_func, cut_at=cut_at), schema
            )
        df = scratch.table(df)
    boundary_windows = df.filter("window IS NOT NULL").withColumn(
        "buckets", F.count("*").over(Window.partitionBy("window"))
    )
    return union_by_name(
        span_df.select(_SPAN_COLUMNS)
        for span_df in (
            *span_dfs,
            df.filter("window IS NULL"),
            boundary_windows.filter("buckets > 1"),
        )
    )


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    bucket_size: int = 1 << 15,
    most_splitters: int = 4095,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs elsewhere in the corpus.

    Adds ``n_bytes``, ``n_removed``, ``removed`` (the merged ``[start, end)`` spans) and ``kept`` (the remaining UTF-8
    bytes; a span boundary may split a character). All occurrences are removed, including overlapping ones and those
    within a single document. Matches never cross document boundaries.

    ``bucket_size`` limits task memory and ``most_splitters`` limits the sample size; neither affects the result. If
    more buckets are needed than the splitters allow, each partition is sorted on disk and split into several buckets.

    A null text is treated as empty. Every row is a separate document regardless of id, so duplicate rows both have
    their text removed. Output columns replace input columns of the same name.
    """
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")
    table = PassthroughTable(docs, "doc_id", "text")
    keyed_docs = anchors.with_text_key(table.rows)
    finder = _RepeatFinder(min_bytes)
    with scale_shuffle_partitions(docs), workspace(
        docs.sparkSession, "suffixes"
    ) as scratch:
        first_copies = scratch.table(anchors.get_first_copies(keyed_docs))
        texts = anchors.get_anchored_texts(keyed_docs, first_copies, finder.seeds)
        spans = _find_repeated_spans(
            texts, finder, bucket_size, most_splitters, scratch
        )
        unique_texts = materialize(
            first_copies.filter("copies = 1").join(
                anchors.merge_spans(spans), TEXT_KEY, "left"
            ),
            "spans",
        )

    num_bytes = F.col("text_bytes")
    removed_spans = F.col("removed")
    is_duplicate = F.col("copies").isNull() & (num_bytes >= min_bytes)
    annotated_df = skew_join(
        keyed_docs, unique_texts, FIRST_COPY_KEY, "left"
    ).withColumn(
        "removed",
        F.when(is_duplicate, anchors.whole_span(num_bytes)).otherwise(
            F.coalesce(removed_spans, F.array())
        ),
    )

    def remove_spans(content: Column) -> Column:
        kept_segments = anchors.map_span_gaps(
            removed_spans,
            num_bytes,
            lambda start, length: F.substring(content, start, length).cast("string"),
        )
        return F.concat_ws("", kept_segments).cast("binary")

    return table.restore(
        annotated_df,
        n_bytes=num_bytes.cast("long"),
        n_removed=anchors.total_span_length(removed_spans),
        removed=removed_spans,
        # Bind the bytes to a lambda argument so they are copied once rather than once per span.
        kept=F.transform(F.array(utf8("text")), remove_spans)[0],
    )
