"""Compute minimizer partition keys for byte windows and find windows seen in earlier documents.

A window is ``width`` consecutive bytes of one string, identified by its start offset. A run of
windows ``[start, end)`` covers the bytes ``[start, end + width - 1)``.
"""

from typing import NamedTuple

import numpy as np

from marketgraph.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sliding_uint64_view,
    is_run_start,
    concat_ranges,
    true_runs,
)
from marketgraph.llm.kernels.run_index import RunIndex

_WINDOWS_PER_BATCH = 1 << 15


class WindowRuns(NamedTuple):
    """Runs of consecutive windows that share a key."""

    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray


def window_start_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions in concatenated strings where a full window starts."""
    is_window_start = np.ones(offsets[-1], bool)
    tail_lengths = np.minimum(np.diff(offsets), width - 1)
    is_window_start[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    return is_window_start


def minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, width: int, ngram_size: int
) -> WindowRuns:
    """Group windows into runs keyed by their minimum n-gram hash (``ngram_size`` >= 8 bytes).

    Equal windows get equal keys regardless of position, and adjacent windows usually share a key.
    """
    is_window_start = window_start_mask(offsets, width)
    padded = np.append(data, np.zeros(width, np.uint8))
    is_boundary = is_run_start(is_window_start)
    keys, prev_hash = [np.empty(0, np.uint64)], None
    for start in range(0, len(data), _WINDOWS_PER_BATCH):
        batch = slice(start, min(start + _WINDOWS_PER_BATCH, len(data)))
        min_hashes = _sliding_min_hashes(
            padded[start : batch.stop + width - 1], width, ngram_size
        )
        is_boundary[batch] |= np.append(
            min_hashes[0] != prev_hash, min_hashes[1:] != min_hashes[:-1]
        )
        keys.append(min_hashes[np.flatnonzero(is_boundary[batch])])
        prev_hash = min_hashes[-1]
    starts = np.flatnonzero(is_boundary)
    ends = np.append(starts, len(data))[1:]
    is_valid = is_window_start[starts]
    return WindowRuns(
        starts[is_valid], ends[is_valid], mix64(np.concatenate(keys)[is_valid])
    )


def _sliding_min_hashes(data: np.ndarray, width: int, ngram_size: int) -> np.ndarray:
    word_hashes = sliding_uint64_view(data) * GOLDEN_GAMMA
    n_ngrams = len(data) - ngram_size + 1
    word_hashes ^= word_hashes >> np.uint64(32)
    hashes = word_hashes[ngram_size - 8 :].copy()
    for offset in range(0, ngram_size - 8, 8):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + n_ngrams]
    n_covered = 1
    ngrams_per_window = width - ngram_size + 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes


def find_repeated_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    group_ids: np.ndarray,
    doc_ids: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the runs of windows that also occur in a passage with a lower document id.

    Passages must be sorted by group and document, and equal windows must belong to the same group.
    Each group's documents are recursively split in half. At each level, all left halves go into
    one index, which is probed with all right halves. Matches are removed, so the halves then share
    no windows and cannot interfere with each other at lower levels.
    """
    doc_indices = np.cumsum(is_run_start(group_ids, doc_ids)) - 1
    group_starts = np.maximum.accumulate(doc_indices * is_run_start(group_ids))
    doc_ranks = doc_indices - group_starts
    is_window_start = window_start_mask(offsets, width)
    is_unmatched = is_window_start.copy()
    for level in reversed(range(int(doc_ranks.max()).bit_length())):
        starts, ends = true_runs(is_unmatched)
        ends += width - 1
        passage_ids = np.searchsorted(offsets, starts, "right") - 1
        is_right_half = (doc_ranks[passage_ids] >> level & 1).astype(bool)
        pair_ids = group_starts[passage_ids] + (doc_ranks[passage_ids] >> level + 1)
        build_mask = ~is_right_half & np.isin(pair_ids, pair_ids[is_right_half])
        probe_mask = is_right_half & np.isin(pair_ids, pair_ids[build_mask])
        if probe_mask.any():
            index = RunIndex(data, starts[build_mask], ends[build_mask], width)
            positions, match_lengths = index.matching_statistics(
                data, starts[probe_mask], ends[probe_mask]
            )
            is_unmatched[positions[match_lengths >= width]] = False
    return true_runs(is_window_start & ~is_unmatched)
