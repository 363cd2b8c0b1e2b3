"""Test pruned top-k vector search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from marketgraph.llm import vector_search
from marketgraph.llm.kernels import segment_search
from tests.llm import corpora

SCHEMA = "vec_id long, vector array<long>"
INT64_MAX = 2**63 - 1


def reference_top_k_matches(vectors: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in vectors.items():
        scores = {
            vec_id: max(
                -INT64_MAX, min(INT64_MAX, sum(a * b for a, b in zip(query, vector)))
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id and query_id % 5 == 0
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(rows)


def search(spark, rows, k: int) -> list[tuple]:
    vectors = corpora.make_documents_df(spark, rows, SCHEMA)
    matches = vector_search.find_top_k_matches(
        vectors.filter("vec_id % 5 = 0"), vectors, k
    )
    return sorted(map(tuple, matches.collect()))


def test_finer_segments_give_tighter_upper_bounds():
    vectors = np.random.default_rng(0).integers(-300, 300, (60, 37))
    profiles = [
        segment_search.upper_bound_profiles(vectors, w)
        for w in segment_search.SEGMENT_WIDTHS
    ]
    coarse, medium, fine = (profile @ profile.T for profile in profiles)
    assert (coarse >= medium - 1e-6).all() and (medium >= fine - 1e-6).all()
    assert (fine >= vectors @ vectors.T).all()


def test_pruning_skips_most_pairs(monkeypatch):
    vectors = np.random.default_rng(0).normal(0, 32, (5_000, 64)).astype(np.int64)
    pair_counts = []
    original_scores = segment_search._scores
    monkeypatch.setattr(
        segment_search,
        "_scores",
        lambda *a: pair_counts.append(len(a[2])) or original_scores(*a),
    )
    segment_search.top_k_matches(vectors[:100], vectors, np.arange(100), 5)
    assert sum(pair_counts) < 0.4 * 100 * 5_000


@pytest.mark.parametrize("tiled", [False, True])
def test_search_matches_all_pairs_reference(spark, monkeypatch, tiled):
    if tiled:
        monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 30)
        monkeypatch.setattr(vector_search, "SHARD_COMPONENTS", 1_500)
    rng = np.random.default_rng(0)
    samples = rng.integers(-3, 4, (400, 19)).tolist() + [[2] * 19] * 200
    vectors = dict(zip(rng.permutation(600).tolist(), samples))
    vectors |= {
        -5: [],
        -10: [0] * 19,
        -15: [9],
        -20: [INT64_MAX, INT64_MAX],
        -25: [-INT64_MAX] * 30,
    }
    ignored = [
        (None, [50] * 19),
        (700, None),
        (705, [50, None]),
        (0, vectors[0]),
        (5, [99] * 19),
    ]
    assert search(spark, [*vectors.items(), *ignored], 5) == reference_top_k_matches(
        vectors, 5
    )


def test_hot_key_is_deduplicated_before_tiling(spark, monkeypatch):
    row_counts = []
    original_gather = vector_search.gather
    monkeypatch.setattr(
        vector_search,
        "gather",
        lambda *a, **kw: row_counts.append(a[0].count()) or original_gather(*a, **kw),
    )
    assert search(spark, [(0, [2])] * 3_000 + [(1, [3])], 5) == [(0, 1, 1, 6)]
    assert row_counts == [3]


@pytest.mark.parametrize(
    ("n_vectors", "width"), [(10**6, 65), (10**9, 65), (10**7, 4_097)]
)
def test_tiles_fit_in_memory_and_use_all_cores(n_vectors, width):
    table_sizes = [
        vector_search.VectorTableSize(n, n * width)
        for n in (n_vectors // 50, n_vectors)
    ]
    grid_shape = vector_search.compute_tile_grid(*table_sizes, n_cores=100)
    assert math.prod(grid_shape) >= 100
    for table_size, n_splits in zip(table_sizes, grid_shape):
        assert table_size.n_components / n_splits <= vector_search.SHARD_COMPONENTS


def test_large_query_block_returns_all_results(spark):
    queries = spark.range(9_000).selectExpr("id AS vec_id", "array(id + 1) AS vector")
    actual = vector_search.find_top_k_matches(
        queries, queries.filter("vec_id >= 8998"), 1
    ).collect()
    expected = [(n, 1, 8_999, (n + 1) * 9_000) for n in range(8_999)]
    assert sorted(actual) == [*expected, (8_999, 1, 8_998, 9_000 * 8_999)]


def test_fewer_than_k_candidates_returns_available_matches(spark):
    assert search(spark, [(0, [1]), (1, [-2])], 5) == [(0, 1, 1, -2)]
    assert search(spark, [], 5) == []


def test_quantize_drops_invalid_embeddings(spark):
    embeddings = [[0.5, -0.001], None, [None, 1.0], [math.nan], [-math.inf], []]
    df = spark.createDataFrame(
        enumerate(embeddings), "vec_id long, embedding array<float>"
    )
    assert dict(vector_search.quantize(df).collect()) == {0: [128, -1], 5: []}
