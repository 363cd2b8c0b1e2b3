"""Weighted word shingles, ProbMinHash sketches and exact probability Jaccard similarity."""

from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np

from marketgraph.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    RollingHash,
    lengths_to_offsets,
    mix64,
    is_run_start,
    segment_ids,
    concat_ranges,
)
from marketgraph.llm.kernels.words import TextBatch, map_sections, character_set

_KEY_BITS = np.uint64(48)
_HALF_BITS = np.uint64(32)
_LONGEST_BURST = 32
_EPSILON = 1e-9


class Shingles(NamedTuple):
    """The distinct shingles of each text in a batch, grouped by text."""

    counts: np.ndarray
    keys: np.ndarray
    weights: np.ndarray


def shingles_of(portion: list[str], width: int) -> Shingles:
    """Extract shingles of ``width`` lowercased words, weighted by 1 + ln(count in the text).

    A text with fewer words yields a single shingle. ``portion`` may hold at most 65,536 texts.
    """
    section_hashes = [
        [part for _, part in results]
        for results in map_sections(portion, _word_hashes, r"\s")
    ]
    offsets = lengths_to_offsets([sum(map(len, parts)) for parts in section_hashes])
    word_hashes = np.concatenate(
        [np.empty(0, np.uint64), *chain.from_iterable(section_hashes)]
    )
    n_shingles = np.maximum(np.diff(offsets) - width + 1, 1)
    text_ids = segment_ids(n_shingles)
    starts = concat_ranges(offsets[:-1], n_shingles)
    hashes = RollingHash(word_hashes).of(
        starts, np.minimum(starts + width, offsets[text_ids + 1])
    )

    packed_keys = np.sort(
        text_ids.astype(np.uint64) << _KEY_BITS | hashes >> (64 - _KEY_BITS)
    )
    unique_idx = np.flatnonzero(is_run_start(packed_keys))
    return Shingles(
        counts=np.bincount(text_ids[unique_idx], minlength=len(portion)),
        keys=packed_keys[unique_idx] << (64 - _KEY_BITS),
        weights=1 + np.log(np.diff(unique_idx, append=len(packed_keys))),
    )


def _word_hashes(sections: list[str]) -> list[np.ndarray]:
    batch = TextBatch(sections)
    words = batch.words(~batch.look_up(character_set("isspace")))
    return [words.hashes[start:end] for start, end in pairwise(words.bounds.tolist())]


def compute_sketches(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Compute a ProbMinHash sketch per text, with one byte per register (Ertl, IEEE TKDE 2022).

    Each shingle is a Poisson process whose rate is its weight. Every arrival is assigned to a
    random register, which keeps the earliest one. A shingle stops once its last arrival time
    reaches the maximum over its text's registers, as it can no longer update any. Two texts share
    a register's earliest arrival with probability equal to their probability Jaccard similarity.
    """
    min_times = np.full(len(shingles.counts) * n_registers, np.inf)
    register_values = np.zeros(len(min_times), np.uint64)
    text_ids = segment_ids(shingles.counts)
    seeds = shingles.keys
    rates = shingles.weights
    last_times, n_draws = np.zeros(len(seeds)), 0
    while len(seeds):
        batch_size = min(1 + n_draws // 2, _LONGEST_BURST)
        draws = mix64(
            seeds
            + (np.arange(batch_size, dtype=np.uint64)[:, None] + n_draws + 1)
            * GOLDEN_GAMMA
        )
        interarrivals = -np.log(((draws >> _HALF_BITS).view(np.int64) + 0.5) / 2.0**32)
        times = last_times + np.cumsum(interarrivals, axis=0) / rates
        register_offsets = (
            (draws << _HALF_BITS >> _HALF_BITS) * np.uint64(n_registers)
        ) >> _HALF_BITS
        registers = text_ids * n_registers + register_offsets.view(np.int64)

        np.minimum.at(min_times, registers.ravel(), times.ravel())
        is_earliest = times == min_times[registers]
        register_values[registers[is_earliest]] = draws[is_earliest]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, n_registers).max(axis=1)[text_ids]
        )
        text_ids = text_ids[active]
        seeds = seeds[active]
        rates = rates[active]
        last_times = times[-1, active]
        n_draws = n_draws + batch_size
    return mix64(register_values).astype(np.uint8).reshape(-1, n_registers)


class JaccardMatcher:
    """Compares texts by probability Jaccard similarity (Moulton and Jiang, ICDM 2018)."""

    def __init__(self, shingles: Shingles) -> None:
        text_ids = segment_ids(shingles.counts)
        n_texts = len(shingles.counts)
        self._totals = np.bincount(text_ids, shingles.weights, n_texts)
        _, codes, doc_freq = np.unique(
            shingles.keys, return_inverse=True, return_counts=True
        )
        is_shared = doc_freq[codes] > 1
        self._codes = codes[is_shared]
        self._weights = shingles.weights[is_shared]
        self._counts = np.bincount(text_ids[is_shared], minlength=n_texts)
        self._bounds = lengths_to_offsets(self._counts)
        self._by_code = np.zeros(len(doc_freq))

    def reach(self, query: int, candidates: np.ndarray, threshold: float) -> np.ndarray:
        """Return a mask of ``candidates`` with similarity to ``query`` at least ``threshold``."""
        query_slice = slice(self._bounds[query], self._bounds[query + 1])
        entries = concat_ranges(self._bounds[candidates], self._counts[candidates])
        self._by_code[self._codes[query_slice]] = self._weights[query_slice]
        query_weights = self._by_code[self._codes[entries]]
        self._by_code[self._codes[query_slice]] = 0
        common = np.flatnonzero(query_weights)
        query_weights = query_weights[common]
        candidate_weights = self._weights[entries[common]]
        pair_ids = segment_ids(self._counts[candidates])[common]

        # Merging the common shingles into one gives an upper bound on the similarity. The bound is
        # exact if their weights are the same in both texts.
        a = np.bincount(pair_ids, query_weights, len(candidates)) / self._totals[query]
        b = (
            np.bincount(pair_ids, candidate_weights, len(candidates))
            / self._totals[candidates]
        )
        is_match = (a > 0) & (a * b >= (threshold - _EPSILON) * (a + b - a * b))
        for i in np.flatnonzero(
            is_match
            & (np.bincount(pair_ids, query_weights != candidate_weights, len(a)) > 0)
        ):
            pair = slice(*np.searchsorted(pair_ids, [i, i + 1]))
            totals = self._totals[query], self._totals[candidates[i]]
            is_match[i] = (
                _probability_jaccard(
                    query_weights[pair], candidate_weights[pair], *totals
                )
                >= threshold - _EPSILON
            )
        return is_match


def _probability_jaccard(
    x: np.ndarray, y: np.ndarray, x_total: float, y_total: float
) -> float:
    """Compute sum_i 1 / sum_j max(xj / xi, yj / yi) over common shingles i and all shingles j."""
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = x_total - np.cumsum(x)
    y_prefix_sum = y_total - y.sum() + np.cumsum(y)
    return (1 / (x_suffix_sum / x + y_prefix_sum / y)).sum()
