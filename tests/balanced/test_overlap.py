"""Tests that set similarity joins are exact without enumerating pairs for frequent tokens."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit

from marketgraph.balanced import overlap, partners
from marketgraph.storage.scratch import materialize
from tests.support.tables import assert_same_rows, rows_of


def test_token_shared_by_all_sets_is_excluded_from_prefixes(spark):
    tokens = array(lit(-1), col("id"), col("id") + 1)
    members = spark.range(500).select(
        col("id").alias("owner"), explode(tokens).alias("token")
    )
    prefix_tokens = overlap.mark_suffix_tokens(members, 2).filter(~col("in_tail"))
    assert prefix_tokens.groupBy("token").count().agg(F.max("count")).first()[0] == 2


@pytest.fixture(scope="module")
def sets():
    """Return sets of widely varying size: many near-duplicates, some too big for their bitmaps."""
    rng = random.Random(3)
    token_sets = []
    for size in (1, 2, 3, 5, 7, 10, 10, 20, 60, 400):
        tokens = rng.sample(range(3 * size + 10), size)
        token_sets += [
            {token for token in tokens if rng.random() < 0.9} | {-1} for _ in range(6)
        ]
    return token_sets


@pytest.fixture(scope="module")
def members(spark, sets):
    rows = [(set_id, token) for set_id, tokens in enumerate(sets) for token in tokens]
    return materialize(spark.createDataFrame(rows, "owner int, token int"))


def pairwise_overlaps(sets):
    for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2):
        yield a, b, len(set_a & set_b), len(set_a), len(set_b)


def test_finds_all_pairs_meeting_overlap_threshold(sets, members):
    expected = [pair for pair in pairwise_overlaps(sets) if pair[2] >= 5]
    assert_same_rows(rows_of(overlap.find_overlapping_pairs(members, 5)), expected)


def test_finds_all_pairs_meeting_jaccard_threshold(sets, members):
    expected = [
        (a, b, n_shared, n_a, n_b)
        for a, b, n_shared, n_a, n_b in pairwise_overlaps(sets)
        if min(n_a, n_b) >= 3 and 4 * n_shared >= 3 * (n_a + n_b - n_shared)
    ]
    assert_same_rows(rows_of(overlap.find_similar_pairs(members, 0.75, 3)), expected)


@pytest.mark.parametrize("ubiquitous_owners", [15, 1_000])
def test_top_k_similar_matches_brute_force(
    sets, members, monkeypatch, ubiquitous_owners
):
    monkeypatch.setattr(partners, "UBIQUITOUS_OWNERS", ubiquitous_owners)
    candidates = defaultdict(list)
    for a, b, n_shared, n_a, n_b in pairwise_overlaps(sets):
        for set_id, other_id in ((a, b), (b, a)):
            candidates[set_id].append(
                (-n_shared / (n_a + n_b - n_shared), other_id, n_shared)
            )
    expected = [
        (a, b, n_shared)
        for a in candidates
        for _, b, n_shared in sorted(candidates[a])[:7]
    ]
    top_k = partners.top_k_similar(members, 7, by_jaccard=True)
    assert_same_rows(rows_of(top_k.select("a", "b", "n_shared")), expected)


def test_tokens_shared_by_all_sets_do_not_cause_pair_explosion(spark):
    # Enumerating all five billion pairs would not finish.
    tokens = explode(array(lit(-1), lit(-2), lit(-3), floor(col("id") / 2)))
    members = spark.range(100_000).select(
        col("id").alias("owner"), tokens.alias("token")
    )
    top_k = partners.top_k_similar(members, 2, by_jaccard=False).filter("a = 500")
    assert sorted(rows_of(top_k.select("position", "b", "n_shared"))) == [
        (1, 501, 4),
        (2, 0, 3),
    ]


@pytest.mark.parametrize("by_jaccard", [False, True])
def test_top_k_similar_is_exact_with_many_frequent_tokens(
    spark, monkeypatch, by_jaccard
):
    monkeypatch.setattr(partners, "UBIQUITOUS_OWNERS", 20)
    rng = random.Random(5)
    id_ranges = [range(rng.randrange(60), rng.randrange(90, 150)) for _ in range(30)]
    sets = [
        {-1 - n for n, id_range in enumerate(id_ranges) if set_id in id_range}
        | set(rng.sample(range(90), rng.randrange(9)))
        for set_id in range(150)
    ]
    candidates = defaultdict(list)
    for a, b, n_shared, n_a, n_b in pairwise_overlaps(sets):
        for set_id, other_id in ((a, b), (b, a)) if n_shared else ():
            score = n_shared / (n_a + n_b - n_shared) if by_jaccard else n_shared
            candidates[set_id].append((-score, other_id, n_shared))
    rows = [(set_id, token) for set_id, tokens in enumerate(sets) for token in tokens]
    members = materialize(spark.createDataFrame(rows, "owner int, token int"))
    top_k = partners.top_k_similar(members, 3, by_jaccard).select("a", "b", "n_shared")
    expected = [
        (a, b, n_shared)
        for a in candidates
        for _, b, n_shared in sorted(candidates[a])[:3]
    ]
    assert_same_rows(rows_of(top_k), expected)


def test_candidate_count_is_bounded_with_many_frequent_tokens(spark):
    tokens = explode(array(*map(lit, range(-30, 0)), floor(col("id") / 2)))
    members = spark.range(6_000).select(col("id").alias("owner"), tokens.alias("token"))
    assert (
        partners.candidates(materialize(members), 2, by_jaccard=True).count()
        < 100 * 6_000
    )
