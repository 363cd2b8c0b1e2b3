"""A run-length Burrows-Wheeler transform (BWT) index for streaming matching statistics.

The index stores one entry per BWT run, with suffix array samples at both run boundaries (Gagie,
Navarro and Prezza, SODA 2018). Patterns are scanned from right to left. If the next byte equals the
BWT symbol at the current row, one LF-mapping step extends the match. Otherwise the search jumps to
the nearest run of that byte above or below, comparing the text at their samples to pick the longer
match (Boucher et al., DCC 2021).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from marketgraph.llm.kernels.arrays import (
    lengths_to_offsets,
    split_intervals,
    sliding_uint64_view,
    is_run_start,
    concat_ranges,
)

# UTF-8 never uses the highest byte values, so bytes can be shifted to reserve 0 and 1 as sentinels.
_SHIFT = 2
_TEXT_END, _PATTERN_END = 0, 1

# Patterns are split into lanes of at most this many positions, which are processed in lockstep.
_LANE_BYTES = 160


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling.

    The text must end in a zero byte and contain no consecutive zeros.
    """
    keys = sliding_uint64_view(np.append(text, np.zeros(7, np.uint8))).byteswap()
    suffixes = slots = np.arange(len(text))
    result = np.empty(len(text), np.int32)
    ranks = np.zeros(len(text) + 1, np.int32)
    prefix_len = 8
    while len(slots):
        order = np.argsort(keys)
        result[slots] = suffixes = suffixes[order]
        is_group_start = is_run_start(keys[order])
        ranks[suffixes] = group_ranks = np.maximum.accumulate(
            (slots + 1) * is_group_start
        )
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = (
            group_ranks[tied] << 32
            | ranks[np.minimum(suffixes + prefix_len, len(text))]
        )
        prefix_len *= 2
    return result


class _Strings:
    """Concatenated, sentinel-terminated UTF-8 slices that support common prefix queries."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        sentinel: int,
        limit: int,
    ) -> None:
        self.bounds = lengths_to_offsets(ends - starts + 1)
        self.sources = concat_ranges(starts, ends - starts + 1)
        padded = np.full(self.bounds[-1] + limit + 16, sentinel, np.uint8)
        self.symbols = padded[: self.bounds[-1]]
        self.symbols[:] = data.take(self.sources, mode="clip") + _SHIFT
        self.symbols[self.bounds[1:] - 1] = sentinel
        self._octets = sliding_uint64_view(padded)
        self._rests = sliding_window_view(padded[8:], limit)

    def common(
        self, pos: np.ndarray, other: "_Strings", other_pos: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length in bytes per position pair, exact up to the limit."""
        xor_bits = self._octets[pos] ^ other._octets[other_pos]
        lengths = (np.bitwise_count((xor_bits - np.uint64(1)) & ~xor_bits) >> 3).astype(
            int
        )
        long_matches = np.flatnonzero(xor_bits == 0)
        is_mismatch = (
            self._rests[pos[long_matches]] != other._rests[other_pos[long_matches]]
        )
        is_mismatch[:, -1] = True
        lengths[long_matches] += is_mismatch.argmax(axis=1)
        return lengths


class RunIndex:
    """An index of the strings ``data[start:end]``, for matches of up to ``limit`` bytes."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, limit: int
    ) -> None:
        self._limit = limit
        self._text = _Strings(data, starts, ends, _TEXT_END, limit)
        suffixes = suffix_array(self._text.symbols)
        bwt = self._text.symbols[suffixes - 1]
        first_rows = np.flatnonzero(is_run_start(bwt))
        last_rows = np.append(first_rows[1:], len(bwt)) - 1
        order = np.argsort(bwt[first_rows], kind="stable")
        first_rows = first_rows[order]
        last_rows = last_rows[order]

        # Keys are packed as (symbol << 32 | row). Runs are sorted by key, between two sentinels.
        symbols = bwt[first_rows].astype(np.int64) << 32
        self._first_keys = np.concatenate([[-1], symbols | first_rows, [1 << 48]])
        self._last_keys = np.concatenate([[-1], symbols | last_rows, [1 << 48]])
        self._first_samples = np.pad(suffixes[first_rows], 1)
        self._last_samples = np.pad(suffixes[last_rows], 1)
        self._key_to_lf = (
            np.append(0, lengths_to_offsets(last_rows - first_rows + 1))
            - self._first_keys
        )

    @property
    def n_runs(self) -> int:
        """The index size in BWT runs, which grows with non-repeated content, not text length."""
        return len(self._first_keys) - 2

    def matching_statistics(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each position in the patterns ``data[start:end]`` and its longest match length.

        Matches never cross a pattern or indexed string boundary, and are capped at the limit.
        Each pattern's end position is included, with a match length of zero.
        """
        patterns = _Strings(data, starts, ends, _PATTERN_END, self._limit)
        pattern_ids, lane_starts, lane_ends = split_intervals(
            patterns.bounds[:-1], patterns.bounds[1:] - 1, _LANE_BYTES
        )
        # Extend each lane to the right so that matches up to the limit are not truncated.
        lane_ends = np.minimum(
            lane_ends + self._limit - 1, patterns.bounds[pattern_ids + 1] - 1
        )
        order = np.argsort(lane_starts - lane_ends)
        n_active = len(order) - np.cumsum(np.bincount(lane_ends - lane_starts))[:-1]

        match_lengths = np.zeros(len(patterns.symbols), np.int32)
        positions, (rows, lengths) = lane_ends[order], np.zeros(
            (2, len(order)), np.int64
        )
        for n_lanes in n_active.tolist():
            positions = positions[:n_lanes] - 1
            lengths = lengths[:n_lanes]
            rows = self._prepend(patterns, positions, rows[:n_lanes], lengths)
            match_lengths[positions] = lengths
        return patterns.sources, np.minimum(match_lengths, self._limit)

    def _prepend(
        self,
        patterns: _Strings,
        positions: np.ndarray,
        rows: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Extend each lane's match left, update ``lengths`` in place and return the next rows."""
        symbols = patterns.symbols[positions].astype(np.int64)
        keys = symbols << 32 | rows
        order = np.argsort(keys)
        runs = np.empty_like(keys)
        runs[order] = np.searchsorted(self._first_keys, keys[order], "right") - 1

        mismatched = np.flatnonzero(keys > self._last_keys[runs])
        prev_runs = runs[mismatched]
        next_runs = runs[mismatched] + 1
        candidate_keys = np.array(
            [self._last_keys[prev_runs], self._first_keys[next_runs]]
        )
        samples = np.concatenate(
            [self._last_samples[prev_runs], self._first_samples[next_runs]]
        )
        lcp = patterns.common(
            np.tile(positions[mismatched] + 1, 2), self._text, samples
        ).reshape(2, -1)
        lcp[candidate_keys >> 32 != symbols[mismatched]] = -1
        use_next_run = lcp[1] > lcp[0]
        runs[mismatched] += use_next_run
        keys[mismatched] = np.where(use_next_run, candidate_keys[1], candidate_keys[0])
        lengths[mismatched] = np.maximum(lcp[0], lcp[1])

        lengths += 1
        return keys + self._key_to_lf[runs]
