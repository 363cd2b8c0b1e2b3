"""Exact top-k search in one tile of integer vectors (based on Hwang, Han and Ahn, CVPR 2012).

Split two vectors into segments of ``w`` components, with means m and standard deviations s. Their
squared distance is at least the sum over the segments of ``w * ((m - m')**2 + (s - s')**2)``, which
is the squared distance of their profiles ``sqrt(w) * (m, s)``. A profile has the same norm as its
vector, and ``dot(x, y) = (|x|**2 + |y|**2 - |x - y|**2) / 2``. The lower bound on the distance
therefore makes the profiles' inner product an upper bound on the score.
"""

from typing import NamedTuple

import numpy as np

from marketgraph.llm.kernels.arrays import concat_ranges

# From coarse to fine. Each width divides the previous one, so each bound is at least as tight.
SEGMENT_WIDTHS = (16, 4, 2)

_CANDIDATES_AT_A_TIME = 256
_STRIP = 64
_COMPONENTS_AT_A_TIME = 1 << 18

# Profiles get an extra component, this fraction of the norm, so bounds hold despite rounding error.
_SAFETY = 1e-5

_LARGEST = np.iinfo(np.int64).max


class Matches(NamedTuple):
    """Pairs of query and candidate indices, with their scores."""

    queries: np.ndarray
    candidates: np.ndarray
    scores: np.ndarray

    def select(self, indexer: np.ndarray) -> "Matches":
        """Return the pairs selected by a boolean mask or index array."""
        return Matches(*(column[indexer] for column in self))


def upper_bound_profiles(vectors: np.ndarray, width: int) -> np.ndarray:
    """Compute profiles whose inner products are upper bounds on those of the vectors."""
    padded = np.pad(
        vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % width))
    )
    segments = padded.reshape(len(padded), -1, width)
    statistics = np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * np.sqrt(
        width
    )
    return np.column_stack([statistics, _SAFETY * np.linalg.norm(padded, axis=1)])


def top_k_matches(
    queries: np.ndarray, candidates: np.ndarray, own: np.ndarray, k: int
) -> Matches:
    """Return each query's top ``k`` candidates by inner product, breaking ties by lowest index.

    ``own`` holds the candidate index to exclude for each query, or -1 to exclude none.
    """
    levels = [
        (upper_bound_profiles(queries, w), upper_bound_profiles(candidates, w))
        for w in SEGMENT_WIDTHS
    ]
    top_k = Matches(*np.empty((3, 0), np.int64))
    queries, candidates = _downcast_vectors(queries, candidates)
    thresholds = _initial_thresholds(queries, candidates, levels[-1], own, k)
    start = 0
    while start < len(candidates):
        end = min(start + min(start + k + 1, _CANDIDATES_AT_A_TIME), len(candidates))
        query_idx, candidate_idx = _prune_candidates(
            levels, thresholds, np.arange(start, end)
        )
        matches = Matches(
            query_idx,
            candidate_idx,
            _scores(queries, candidates, query_idx, candidate_idx),
        )
        matches = matches.select(
            (candidate_idx != own[query_idx])
            & (matches.scores >= thresholds[query_idx])
        )

        top_k = Matches(*map(np.concatenate, zip(top_k, matches)))
        top_k = top_k.select(
            np.lexsort((top_k.candidates, -top_k.scores, top_k.queries))
        )
        ranks = concat_ranges(1, np.bincount(top_k.queries))
        # Later candidates lose ties, so they need a strictly higher integer score.
        thresholds[top_k.queries[ranks == k]] = top_k.scores[ranks == k] + 0.5
        top_k, start = top_k.select(ranks <= k), end
    return top_k


def _downcast_vectors(
    queries: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both arrays to the narrowest of int32, int64 and object that fits any inner product."""
    max_score = _max_magnitude(queries) * _max_magnitude(candidates) * queries.shape[1]
    dtype = next(
        (dtype for dtype in (np.int32, np.int64) if max_score <= np.iinfo(dtype).max),
        object,
    )
    return queries.astype(dtype), candidates.astype(dtype)


def _initial_thresholds(
    queries: np.ndarray,
    candidates: np.ndarray,
    finest_level: tuple[np.ndarray, np.ndarray],
    own: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a lower bound on each query's ``k``-th highest score.

    Only the candidate with the highest upper bound in each block is scored.
    """
    query_idx = np.arange(len(queries))
    top_scores = [np.full(len(queries), -np.inf)] * k
    for start in range(0, len(candidates), _STRIP):
        candidate_idx = start + (
            finest_level[0] @ finest_level[1][start : start + _STRIP].T
        ).argmax(axis=1)
        block_scores = _scores(queries, candidates, query_idx, candidate_idx)
        top_scores.append(np.where(candidate_idx == own, -np.inf, block_scores))
        top_scores = list(np.sort(top_scores, axis=0)[1:])
    return top_scores[0]


def _prune_candidates(
    levels: list[tuple[np.ndarray, np.ndarray]],
    thresholds: np.ndarray,
    candidates: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query-candidate pairs whose upper bound meets the threshold at every level.

    Each finer level only evaluates vectors that still belong to an unpruned pair.
    """
    queries = np.arange(len(thresholds))
    pair_mask = np.ones((len(queries), len(candidates)), bool)
    for query_profiles, candidate_profiles in levels:
        pair_mask &= (
            query_profiles[queries] @ candidate_profiles[candidates].T
            >= thresholds[queries, None]
        )
        rows = pair_mask.any(axis=1)
        columns = pair_mask.any(axis=0)
        queries = queries[rows]
        candidates = candidates[columns]
        pair_mask = pair_mask[rows][:, columns]
    rows, columns = np.nonzero(pair_mask)
    return queries[rows], candidates[columns]


def _scores(
    queries: np.ndarray, candidates: np.ndarray, asking: np.ndarray, offered: np.ndarray
) -> np.ndarray:
    """Compute exact inner products, clipped to the int64 range.

    ``asking`` and ``offered`` hold the query index and candidate index of each pair.
    """
    scores = np.empty(len(asking), np.int64)
    batch_size = max(1, _COMPONENTS_AT_A_TIME // queries.shape[1])
    for start in range(0, len(asking), batch_size):
        pairs = slice(start, start + batch_size)
        query_batch = queries[asking[pairs]]
        candidate_batch = candidates[offered[pairs]]
        if query_batch.dtype == object:
            scores[pairs] = (
                (query_batch * candidate_batch).sum(axis=1).clip(-_LARGEST, _LARGEST)
            )
        else:
            scores[pairs] = np.einsum("ij,ij->i", query_batch, candidate_batch)
    return scores


def _max_magnitude(values: np.ndarray) -> int:
    return max(1, int(values.max()), -int(values.min()))
