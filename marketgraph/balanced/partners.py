"""Exact top-k set similarity search that avoids enumerating every pair that shares a token.

The input is the same as for :mod:`marketgraph.balanced.overlap`. Nearly all overlapping pairs share
either a single token or only *heavy* tokens, which occur in very many sets.

Among the owners of a single token, a neighbor's rank depends only on its own size and id. The same
holds within an equivalence *class*: the owners that have exactly the same heavy tokens. An owner
outside the first ``limit`` + 1 in that order is outranked by ``limit`` others, so it can be pruned
without changing the result. Only classes are therefore compared, however many heavy tokens there
are. Pairs that share several tokens, including a non-heavy one, are few and are fully enumerated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, desc, lit, stack, struct, xxhash64

from marketgraph.balanced.overlap import jaccard, find_overlapping_pairs
from marketgraph.balanced.skew import (
    multiplying_join,
    skew_join,
    top_per_group,
    with_group_size,
)
from marketgraph.storage.scratch import materialize

# A token is heavy if it has more owners than this. The value does not affect the result.
UBIQUITOUS_OWNERS = 2_000


def top_k_similar(members: DataFrame, limit: int, by_jaccard: bool) -> DataFrame:
    """Return the top ``limit`` neighbors ``b`` of each owner ``a``, among those sharing a token.

    Neighbors are ranked by Jaccard similarity if ``by_jaccard`` and by ``n_shared`` otherwise, with
    ties broken by id. The rank is returned as ``position``.
    """
    candidate_pairs = candidates(members, limit, by_jaccard)
    neighbors = candidate_pairs.groupBy("a", "b", "n_a", "n_b").agg(
        F.max("n_shared").alias("n_shared")
    )
    return top_per_group(neighbors, ["a"], _ranking_order(by_jaccard), limit)


def candidates(members: DataFrame, limit: int, by_jaccard: bool) -> DataFrame:
    """Return pairs (a, b, n_a, n_b, n_shared) covering every top neighbor with its full overlap."""
    pairs = _symmetrize_pairs(
        find_overlapping_pairs(members, 2, heavy_above=UBIQUITOUS_OWNERS)
    )

    neighbor_order = ["n_b", "b"] if by_jaccard else ["b"]
    with_sizes = materialize(
        with_group_size(members, "owner", "size").select("owner", "size", "token")
    )
    top_owners = top_per_group(
        with_sizes.toDF("b", "n_b", "token"), ["token"], neighbor_order, limit + 1
    )
    single_token_pairs = multiplying_join(
        with_sizes.toDF("a", "n_a", "token"), materialize(top_owners), ["token"]
    )
    pairs = pairs.union(
        single_token_pairs.withColumn("n_shared", lit(1)).select(pairs.columns)
    )

    heavy_tokens = materialize(
        members.groupBy("token").count().filter(col("count") > UBIQUITOUS_OWNERS)
    )
    if heavy_tokens.count() > 1:
        heavy_members = skew_join(with_sizes, heavy_tokens, "token", "left_semi")
        pairs = pairs.union(
            _pair_by_heavy_tokens(
                heavy_members, neighbor_order, by_jaccard, limit
            ).select(pairs.columns)
        )
    return pairs.filter(col("a") != col("b"))


def _ranking_order(by_jaccard: bool) -> list[Column | str]:
    return [(jaccard() if by_jaccard else col("n_shared")).desc(), "b"]


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    directions = stack(lit(2), "a", "b", "n_a", "n_b", "b", "a", "n_b", "n_a")
    return pairs.select(directions.alias("a", "b", "n_a", "n_b"), "n_shared")


def _pair_by_heavy_tokens(
    heavy_members: DataFrame, neighbor_order: list[str], by_jaccard: bool, limit: int
) -> DataFrame:
    """Pair each owner with its top neighbors, counting only shared heavy tokens."""
    # Identify each class by a 128-bit hash of its tokens, which avoids collecting them into a list.
    hash_parts = (
        bit_xor(xxhash64(lit(seed), "token")).alias(seed) for seed in ("high", "low")
    )
    owners = materialize(
        heavy_members.groupBy("owner", "size").agg(struct(*hash_parts).alias("class"))
    )
    with_class = skew_join(heavy_members, owners.drop("size"), "owner")
    class_tokens = materialize(
        with_class.select(col("class").alias("owner"), "token").distinct()
    )

    self_overlaps = (
        class_tokens.groupBy("owner").count().select("owner", "owner", "count")
    )
    overlaps = (
        _symmetrize_pairs(find_overlapping_pairs(class_tokens, 2))
        .select("a", "b", "n_shared")
        .union(self_overlaps)
    )
    top_owners = top_per_group(
        owners.toDF("b", "n_b", "other"), ["other"], neighbor_order, limit + 1
    )
    class_candidates = multiplying_join(
        overlaps.toDF("class", "other", "n_shared"), materialize(top_owners), ["other"]
    )
    # The Jaccard ranking depends on the owner's own size, so keep the top rows per overlap size.
    group_keys = ["class", "n_shared"] if by_jaccard else ["class"]
    top_candidates = top_per_group(
        class_candidates, group_keys, [desc("n_shared"), *neighbor_order], limit + 1
    )
    return multiplying_join(
        owners.toDF("a", "n_a", "class"), materialize(top_candidates), ["class"]
    )
