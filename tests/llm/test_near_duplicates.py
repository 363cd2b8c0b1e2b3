"""Test sketch estimates of probability Jaccard, and clustering against an all-pairs reference."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from marketgraph.llm import jobs, linking, near_duplicates
from marketgraph.llm.kernels.shingles import (
    JaccardMatcher,
    shingles_of,
    compute_sketches,
)
from tests.llm import corpora


def weights_of(text: str | None) -> dict:
    words = (text or "").lower().split()
    counts = Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x: dict, y: dict) -> float:
    pair_counts = Counter((x.get(key, 0), y.get(key, 0)) for key in x.keys() | y.keys())
    return sum(
        n / sum(m * max(xj / xi, yj / yi) for (xj, yj), m in pair_counts.items())
        for (xi, yi), n in pair_counts.items()
        if xi and yi
    )


def reference_clusters(rows) -> dict[int, int]:
    weighted = [
        (i, w := weights_of(text), set(map(hash, w)))
        for i, text in rows
        if i is not None
    ]
    clusters = {doc_id: {doc_id} for doc_id, *_ in weighted}
    for (a, x, x_keys), (b, y, y_keys) in combinations(weighted, 2):
        if (
            b not in clusters[a]
            and not x_keys.isdisjoint(y_keys)
            and probability_jaccard(x, y) >= 0.8 - 1e-9
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in clusters.items()}


def make_rows_with_near_duplicates() -> list[tuple]:
    rng = random.Random(0)
    dense_base, sparse_base, passage = (
        corpora.generate_text(rng, n) for n in (300, 150, 60)
    )
    edit_chain = [corpora.generate_text(rng, 150)]
    for _ in range(25):
        edit_chain.append(corpora.apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *[dense_base] * 40,
        *(corpora.apply_random_edits(rng, dense_base, 1) for _ in range(60)),
        *(
            corpora.apply_random_edits(rng, sparse_base, rng.randint(1, 4))
            for _ in range(60)
        ),
        *(
            f"{passage} {corpora.generate_text(rng, rng.randint(5, 40))}"
            for _ in range(60)
        ),
        *edit_chain,
        dense_base.upper(),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts, 100), *corpora.make_edge_case_rows()]


@pytest.mark.parametrize("repeats", [1, 30])
def test_register_match_rate_estimates_probability_jaccard(repeats):
    rng = random.Random(repeats)
    prefix = corpora.generate_text(rng, 12)
    body = corpora.generate_text(rng, 30)
    texts = [
        f"{prefix} " * repeats + body,
        f"{prefix} {corpora.apply_random_edits(rng, body, 1)}",
    ]
    exact = probability_jaccard(*map(weights_of, texts))
    shingles = shingles_of(texts, 5)

    sketch_a, sketch_b = compute_sketches(shingles, 8_000)
    assert (sketch_a == sketch_b).mean() == pytest.approx(exact, abs=0.02)
    matcher = JaccardMatcher(shingles)
    candidates = np.array([1])
    assert matcher.reach(0, candidates, exact) and not matcher.reach(
        0, candidates, exact + 1e-6
    )


def test_sketch_is_independent_of_batch():
    rng = random.Random(0)
    texts = [corpora.generate_text(rng, n) for n in (0, 3, 40, 3_000)]
    unbatched = [compute_sketches(shingles_of([text], 5), 125)[0] for text in texts]
    assert (compute_sketches(shingles_of(texts, 5), 125) == unbatched).all()


def test_chunking_preserves_shingles_and_reduces_memory(request):
    texts = [
        "a b",
        corpora.generate_text(random.Random(0), 50_000) + " " * 12_000 + "end",
        "",
    ]
    expected = shingles_of(texts, 5)
    baseline_bytes = corpora.measure_peak_bytes(shingles_of, texts, 5)
    request.getfixturevalue("short_sections")
    assert all(map(np.array_equal, shingles_of(texts, 5), expected))
    assert corpora.measure_peak_bytes(shingles_of, texts, 5) < baseline_bytes / 2


@pytest.mark.usefixtures("nothing_is_broadcast")
@pytest.mark.parametrize(
    ("block_rows", "crowd_blocks"), [(2_000, 2), (12, 100), (12, 1)]
)
def test_clusters_match_all_pairs_reference(
    spark, monkeypatch, block_rows, crowd_blocks
):
    monkeypatch.setattr(linking, "CROWD_BLOCKS", crowd_blocks)
    monkeypatch.setattr(linking, "BLOCK_ROWS", block_rows)
    rows = make_rows_with_near_duplicates()
    clusters = reference_clusters(rows)
    sizes = Counter(clusters.values())
    expected = Counter(
        (i, c := clusters.get(i), sizes.get(c, 1), c == i) for i, _ in rows
    )
    actual = near_duplicates.find_duplicate_clusters(
        corpora.make_documents_df(spark, rows)
    ).collect()
    assert Counter(map(tuple, actual)) == expected


def test_large_group_produces_one_edge_per_duplicate(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 200)
    members = spark.range(5_000).selectExpr(
        "0L AS `group`", "id", "'one and the same' AS payload"
    )
    assert (
        linking.spanning_links(
            members, near_duplicates.SimilarityConfig().by_texts
        ).count()
        == 4_999
    )


@pytest.mark.parametrize("own_words", [18, 45])
def test_shared_passage_does_not_trigger_all_pairs_comparison(
    spark, monkeypatch, own_words
):
    rng = random.Random(0)
    row_counts = []
    original_gather = linking.gather
    passage = corpora.generate_text(rng, 100)
    texts = [
        f"{passage} {n} {corpora.generate_text(rng, own_words)}" for n in range(3_000)
    ]
    rows = list(enumerate(texts + [f"{text} more" for text in texts[:300]]))

    monkeypatch.setattr(linking, "BLOCK_ROWS", 20)
    monkeypatch.setattr(
        linking,
        "gather",
        lambda *a: row_counts.append(a[0].count()) or original_gather(*a),
    )
    actual = near_duplicates.find_duplicate_clusters(
        corpora.make_documents_df(spark, rows)
    )
    assert dict(row[:2] for row in actual.collect()) == {
        n: n % 3_000 for n in range(3_300)
    }
    _band_count, *later_counts = row_counts
    assert sum(later_counts) < 3 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicates.find_duplicate_clusters(
            corpora.make_documents_df(spark, [])
        ).collect()
        == []
    )


def test_job_matches_all_pairs_reference(spark):
    actual = jobs.near_duplicate_classes(
        spark, corpora.get_stored_tables_dir()
    ).collect()
    assert dict(row[:2] for row in actual) == reference_clusters(
        corpora.load_stored_texts(spark).items()
    )
