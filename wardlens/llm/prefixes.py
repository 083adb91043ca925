"""Prefix filtering for hot LSH buckets, based on each line's rarest shingles (Xiao et al., 2008).

Lines generated from the same template share MinHash buckets without meeting the similarity threshold. When shingles
are globally ordered by ascending frequency, the first shingle two similar lines share must fall in a short prefix of
both, since the rest of their overlap has to follow it. Template shingles sort last, so the prefixes contain the
shingles that distinguish the lines.

Any consistent ordering avoids false negatives, so frequencies are approximated with a fixed number of counters to
bound the broadcast size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.shingles import hashed_shingles
from wardlens.llm.support.batches import (
    Columns,
    as_numpy,
    map_batches,
    concat_ranges,
    iter_batch_slices,
)
from wardlens.operators.joins import salted_join
from wardlens.sources.scratch import Workspace

_NUM_COUNTERS = 1 << 20
_SLICE_BYTES = 1 << 18
_ROUNDING_TOLERANCE = 1e-6
_ENTRIES_SCHEMA = "bucket long, line long, size long, largest_partner long"


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> 32) % _NUM_COUNTERS


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for rows in iter_batch_slices(_SLICE_BYTES, batch["content"]):
            yield as_numpy(batch["line"][rows]), *hashed_shingles(
                as_numpy(batch["content"][rows]), width
            )


def _count_shingles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Columns]:
    counts = np.zeros(_NUM_COUNTERS, np.int64)
    for _, _, shingles in _shingle_batches(batches, width):
        np.add.at(counts, _counter_index(shingles), 1)
    nonzero_idx = np.flatnonzero(counts)
    yield nonzero_idx, counts[nonzero_idx]


def _estimate_shingle_frequencies(lines: DataFrame, width: int) -> np.ndarray:
    partial_counts = map_batches(
        lines, partial(_count_shingles, width=width), "counter long, seen long"
    )
    totals = (
        partial_counts.groupBy("counter").agg(F.sum("seen").alias("seen")).toArrow()
    )
    frequencies = np.zeros(_NUM_COUNTERS, np.int64)
    frequencies[totals["counter"].to_numpy()] = totals["seen"].to_numpy()
    return frequencies


def _emit_prefix_entries(
    batches: Iterator[pa.RecordBatch],
    width: int,
    threshold: float,
    frequencies: Broadcast,
) -> Iterator[Columns]:
    """Yield each line's prefix shingles, each with the maximum set size of a match that first overlaps there."""
    for line_ids, line_idx, shingles in _shingle_batches(batches, width):
        order = np.lexsort(
            [shingles, frequencies.value[_counter_index(shingles)], line_idx]
        )
        line_idx, shingles, line_sizes = (
            line_idx[order],
            shingles[order],
            np.bincount(line_idx),
        )
        set_size = line_sizes[line_idx]
        max_overlap = set_size - concat_ranges(np.zeros_like(line_sizes), line_sizes)
        max_match_size = np.floor(
            max_overlap * (1 + 1 / threshold) - set_size + _ROUNDING_TOLERANCE
        ).astype(np.int64)
        in_prefix = max_match_size >= max_overlap
        yield shingles[in_prefix], line_ids[line_idx[in_prefix]], set_size[
            in_prefix
        ], max_match_size[in_prefix]


def build_prefix_buckets(
    lines: DataFrame, width: int, threshold: float, scratch: Workspace
) -> DataFrame:
    """Return ``(bucket, line, indexed)`` for distinct ``(line, content)`` rows of at least ``width`` characters.

    Any two lines with a Jaccard similarity of at least ``threshold`` share a bucket where the smaller is ``indexed``.
    """
    lines = lines.select("line", "content")
    frequencies = lines.sparkSession.sparkContext.broadcast(
        _estimate_shingle_frequencies(lines, width)
    )
    emit_prefixes = partial(
        _emit_prefix_entries, width=width, threshold=threshold, frequencies=frequencies
    )
    entries = scratch.table(
        map_batches(lines, emit_prefixes, _ENTRIES_SCHEMA)
    ).withColumn("indexed", F.expr("largest_partner >= size"))
    min_indexed_sizes = (
        entries.filter("indexed").groupBy("bucket").agg(F.min("size").alias("smallest"))
    )
    joined = salted_join(entries, min_indexed_sizes, ["bucket"], spread=F.col("line"))
    return joined.filter("largest_partner >= smallest").select(
        "bucket", "line", "indexed"
    )
