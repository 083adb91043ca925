"""Multikey quicksort (Bentley and Sedgewick, 1997) for fixed-length byte strings, using 8-byte keys."""

import numpy as np

from wardlens.llm.support.batches import lengths_to_offsets, concat_ranges

_ROW_BATCH_SIZE = 4096


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix. Its width must be a multiple of eight.

    Each segment of rows with a common prefix is partitioned three ways around a pivot. The less-than and greater-than
    partitions are split again on the same key, and the equal partition on the next key. Each iteration is vectorized
    across all segments.
    """
    keys = strings.view(">u8")
    order = np.arange(len(keys))
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    rng = np.random.default_rng(0)
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        segment_ids = np.repeat(np.arange(len(sizes)), sizes)
        rows = order[concat_ranges(starts, sizes)]
        key = keys[rows, depths[segment_ids]]
        pivot = key[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)][segment_ids]

        partitions = []
        for mask, depth_increment in (
            (key < pivot, 0),
            (key == pivot, 1),
            (key > pivot, 0),
        ):
            counts = np.bincount(segment_ids[mask], minlength=len(sizes))
            order[concat_ranges(starts, counts)] = rows[mask]
            partitions.append((starts, counts, depths + depth_increment))
            starts = starts + counts
        starts, sizes, depths = map(np.concatenate, zip(*partitions))
    return order


def compute_lcp_array(strings: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of each row and its predecessor in ``order``.

    The first entry is the full row width.
    """
    lcp = np.full(len(order), strings.shape[1])
    for start in range(1, len(order), _ROW_BATCH_SIZE):
        rows = strings[order[start - 1 : start + _ROW_BATCH_SIZE]]
        mismatches = rows[1:] != rows[:-1]
        lcp[start : start + _ROW_BATCH_SIZE] = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), strings.shape[1]
        )
    return lcp
