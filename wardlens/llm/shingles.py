"""Vectorized character shingling, MinHash LSH banding and exact Jaccard similarity for batches of lines."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from wardlens.llm.support.batches import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

_BIN_BITS = 7
_NUM_BINS = 1 << _BIN_BITS
_EMPTY_BIN = np.uint32(0xFFFFFFFF)
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Banding:
    """LSH parameters that split a signature into ``bands`` bands of ``rows`` values each."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    @classmethod
    def with_recall(cls, recall: float, similarity: float) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at ``similarity``, or else one row per band."""
        candidates = (cls(_NUM_BINS // rows, rows) for rows in range(_NUM_BINS, 0, -1))
        return next(
            (banding for banding in candidates if banding.recall(similarity) >= recall),
            cls(_NUM_BINS, 1),
        )


def _to_code_points(lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all lines and the length of each line."""
    return np.frombuffer("".join(lines).encode("utf-32-le"), "<u4"), np.fromiter(
        map(len, lines), np.int64, len(lines)
    )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values in place."""
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        values ^= values >> np.uint64(31)
        values *= np.uint64(multiplier)
    return values


@cache
def _build_densification_table() -> np.ndarray:
    """Return the ``[attempt, bin]`` source bins used to fill empty bins, with a separate probe order for each bin."""
    return np.argsort(
        _mix_hashes(np.arange(1, _NUM_BINS * _NUM_BINS + 1, dtype=np.uint64)).reshape(
            _NUM_BINS, _NUM_BINS
        ),
        axis=0,
    )


def minhash_signatures(lines: Sequence[str], width: int) -> np.ndarray:
    """Compute ``[line, bin]`` MinHash signatures. Each line must have at least ``width`` characters.

    Uses one permutation hashing (Li, Owen and Zhang, 2012): a single hash per shingle determines its bin and value.
    Densification (Shrivastava, 2017) fills empty bins from independently chosen bins, which keeps the estimate
    unbiased for short lines.
    """
    code_points, lengths = _to_code_points(lines)
    code_points = np.append(code_points, np.zeros(width - 1, np.uint32))
    num_windows = len(code_points) - width + 1
    hashes = np.zeros(num_windows, np.uint32)
    for offset in range(width):
        hashes += code_points[offset : offset + num_windows]
        hashes *= np.uint32(0x9E3779B1)
        hashes ^= hashes >> np.uint32(15)
    hashes *= np.uint32(0x85EBCA6B)
    bin_idx = np.repeat(np.arange(len(lines)) * _NUM_BINS, lengths)
    bin_idx += hashes >> np.uint32(32 - _BIN_BITS)
    hashes[(np.cumsum(lengths)[:, None] - np.arange(1, width)).ravel()] = _EMPTY_BIN

    min_hashes = np.full(len(lines) * _NUM_BINS, _EMPTY_BIN)
    np.minimum.at(min_hashes, bin_idx, hashes)
    signatures = min_hashes.copy()
    empty_idx = np.flatnonzero(min_hashes == _EMPTY_BIN)
    for probe_offsets in _build_densification_table() - np.arange(_NUM_BINS):
        signatures[empty_idx] = fill_values = min_hashes[
            empty_idx + probe_offsets[empty_idx & (_NUM_BINS - 1)]
        ]
        empty_idx = empty_idx[fill_values == _EMPTY_BIN]
        if not len(empty_idx):
            break
    return signatures.reshape(len(lines), _NUM_BINS)


def band_keys(lines: Sequence[str], width: int, banding: Banding) -> np.ndarray:
    """Return ``[line, band]`` LSH bucket keys: 64-bit hashes of each band's index and values."""
    signatures = minhash_signatures(lines, width)
    keys = np.tile(
        np.arange(banding.bands, dtype=np.uint64) << np.uint64(32), (len(lines), 1)
    )
    for row in range(banding.rows):
        keys += signatures[:, row * banding.bands : (row + 1) * banding.bands]
        _mix_hashes(keys)
    return keys.view(np.int64)


def hashed_shingles(lines: Sequence[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct ``(line index, shingle hash)`` pairs. The 64-bit hashes are stable across batches."""
    code_points, lengths = _to_code_points(lines)
    shingle_counts = lengths - width + 1
    starts = concat_ranges(lengths_to_offsets(lengths)[:-1], shingle_counts)
    hashes = np.ones(len(starts), np.uint64)
    for offset in range(width):
        hashes += code_points[starts + offset]
        _mix_hashes(hashes)
    line_idx = np.repeat(np.arange(len(lines)), shingle_counts)
    hashes = hashes[np.lexsort([hashes, line_idx])]
    is_first = run_start_mask(line_idx) | run_start_mask(hashes)
    return line_idx[is_first], hashes[is_first].view(np.int64)


def _shingle_sets(lines: Sequence[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct ``(shingle id, line index)`` pairs. Shingle ids are collision-free within a call."""
    code_points, lengths = _to_code_points(lines)
    is_present = np.zeros(int(code_points.max()) + 1, bool)
    is_present[code_points] = True
    char_ids = (np.cumsum(is_present) - 1)[code_points]
    alphabet_size = int(is_present.sum())
    line_bits = len(lines).bit_length()
    num_windows = len(char_ids) - width + 1

    shingle_ids = np.zeros(num_windows, np.int64)
    id_bound = 1
    for offset in range(width):
        if (id_bound * alphabet_size) >> (63 - line_bits):
            shingle_ids = np.unique(shingle_ids, return_inverse=True)[1]
            id_bound = num_windows
        shingle_ids *= alphabet_size
        shingle_ids += char_ids[offset : offset + num_windows]
        id_bound *= alphabet_size
    shingle_counts = lengths - width + 1
    pairs = shingle_ids[
        concat_ranges(lengths_to_offsets(lengths)[:-1], shingle_counts)
    ] << line_bits | np.repeat(np.arange(len(lines)), shingle_counts)
    pairs.sort()
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> line_bits, pairs & ((1 << line_bits) - 1)


def paired_jaccard(left: Sequence[str], right: Sequence[str], width: int) -> np.ndarray:
    """Compute the exact Jaccard similarity of each ``(left[i], right[i])`` pair."""
    shingle_ids, line_idx = _shingle_sets(
        [text for pair in zip(left, right) for text in pair], width
    )
    pair_idx = line_idx >> 1
    is_first = run_start_mask(shingle_ids) | run_start_mask(pair_idx)
    return np.bincount(pair_idx[~is_first], minlength=len(left)) / np.bincount(
        pair_idx[is_first], minlength=len(left)
    )


def jaccard_matrix(left: Sequence[str], right: Sequence[str], width: int) -> np.ndarray:
    """Compute exact ``[left, right]`` Jaccard similarities by multiplying incidence matrices of shared shingles."""
    num_lines = len(left) + len(right)
    shingle_ids, line_idx = _shingle_sets([*left, *right], width)
    set_sizes = np.bincount(line_idx, minlength=num_lines)
    starts = np.flatnonzero(run_start_mask(shingle_ids))
    lines_per_shingle = np.diff(starts, append=len(line_idx))
    on_both_sides = (line_idx[starts] < len(left)) & (
        line_idx[starts + lines_per_shingle - 1] >= len(left)
    )
    starts = starts[on_both_sides]
    lines_per_shingle = lines_per_shingle[on_both_sides]

    intersection_sizes = np.zeros((len(left), len(right)))
    batch_size = max(_MATRIX_CELLS // num_lines, 1)
    for offset in range(0, len(starts), batch_size):
        counts = lines_per_shingle[offset : offset + batch_size]
        incidence = np.zeros((len(counts), num_lines), np.float32)
        incidence[
            np.repeat(np.arange(len(counts)), counts),
            line_idx[concat_ranges(starts[offset : offset + batch_size], counts)],
        ] = 1
        intersection_sizes += incidence[:, : len(left)].T @ incidence[:, len(left) :]
    return intersection_sizes / (
        set_sizes[: len(left), None] + set_sizes[len(left) :] - intersection_sizes
    )
