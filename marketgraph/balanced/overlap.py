"""Exact set-overlap joins that avoid generating every pair of sets that share a frequent token.

The input, ``members``, has one distinct row per (owner, token): for example a product and its
buyers, or a user and their products. It is read several times and should be materialized.

The method is prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). Order all tokens by
ascending frequency. If two sets share at least t tokens, the rarest of those is not among the t - 1
most frequent tokens of either set. So only the other tokens, the set's *prefix*, are needed to
generate candidates; its *suffix* tokens are verified afterwards. (Column names use "head" and
"tail" for prefix and suffix.) A token that occurs in most sets falls in their suffixes and
generates no candidates. Each set also has a small bitmap of its tokens, which lets the join itself
prune most false positives (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    ceil,
    col,
    desc,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from marketgraph.balanced.running import with_row_number
from marketgraph.balanced.skew import (
    multiplying_join,
    skew_join,
    tiled_self_join,
    top_per_group,
    with_group_size,
)
from marketgraph.storage.scratch import materialize

_WORD_BITS = 64
_WORDS = [f"word_{index}" for index in range(4)]


def jaccard() -> Column:
    """Return the Jaccard similarity of two sets: intersection size divided by union size."""
    return col("n_shared") / (col("n_a") + col("n_b") - col("n_shared"))


def find_overlapping_pairs(
    members: DataFrame, min_overlap: int, heavy_above: float = math.inf
) -> DataFrame:
    """Return all pairs of owners that share at least ``min_overlap`` tokens (must be two or more).

    Columns: ``a`` and ``b`` with ``a < b``, ``n_shared``, and the set sizes ``n_a`` and ``n_b``.
    Pairs that share only tokens with more than ``heavy_above`` owners are excluded.
    """
    return _pairs(mark_suffix_tokens(members, min_overlap, heavy_above), min_overlap)


def find_similar_pairs(
    members: DataFrame, min_jaccard: float, min_size: int
) -> DataFrame:
    """Return all pairs of sets whose :func:`jaccard` similarity is at least ``min_jaccard``.

    Sets smaller than ``min_size`` are ignored. The columns match :func:`find_overlapping_pairs`.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("the least similarity must be above 0 and at most 1")
    threshold = Fraction(min_jaccard).limit_denominator(1_000)
    ranked = materialize(_with_token_frequency(members))
    # A set shares at least threshold * size tokens with any match.
    suffix_length = _ceil_fraction(col("size"), threshold) - 1
    set_stats = (
        _summarize_sets(members)
        .filter(col("size") >= min_size)
        .withColumns({"n_tail": suffix_length, "n_head": col("size") - suffix_length})
        .join(
            with_row_number(ranked, ["owner"], ["popularity"], "n_head"),
            ["owner", "n_head"],
        )
        .withColumnRenamed("popularity", "head_end")
    )
    return _pairs(_with_suffix_flag(ranked, set_stats), 1, threshold / (1 + threshold))


def mark_suffix_tokens(
    members: DataFrame, min_overlap: int, heavy_above: float = math.inf
) -> DataFrame:
    """Flag the suffix tokens of the sets that could share ``min_overlap`` tokens with another.

    Returns the members of those sets, materialized. ``in_tail`` marks the tokens that candidate
    generation can skip, and ``profile`` summarizes the set.
    """
    if min_overlap < 2:
        raise ValueError("listing every pair that shares a single token is quadratic")
    ranked = _with_token_frequency(members)
    is_heavy = col("popularity.n_owners") > heavy_above
    # Heavy tokens are all in the suffix. The prefix ends among the most frequent remaining tokens.
    top_tokens = top_per_group(
        ranked.filter(~is_heavy), ["owner"], [desc("popularity")], min_overlap
    )
    if heavy_above < math.inf:
        heavy_counts = ranked.filter(is_heavy).groupBy("owner").count()
        overall_position = col("position") + zeroifnull("count")
        top_tokens = top_tokens.join(heavy_counts, "owner", "left").withColumn(
            "position", overall_position
        )
    prefix_bounds = (
        top_tokens.filter(col("position") >= min_overlap)
        .groupBy("owner")
        .agg(
            F.max("popularity").alias("head_end"),
            (F.min("position") - 1).alias("n_tail"),
        )
    )
    return _with_suffix_flag(
        ranked, prefix_bounds.join(_summarize_sets(members), "owner")
    )


def overlap_upper_bound() -> Column:
    """Return a bitmap-based upper bound on the overlap between profiles ``a`` and ``b``."""
    shared_bit_counts = (
        bit_count(col("a")[word].bitwiseAND(col("b")[word])) for word in _WORDS
    )
    return sum(shared_bit_counts) + least("a.n_hidden", "b.n_hidden")


def _ceil_fraction(count: Column, share: Fraction) -> Column:
    return ceil(count * share.numerator / share.denominator)


def _with_token_frequency(members: DataFrame) -> DataFrame:
    with_counts = with_group_size(members, "token", "n_owners")
    return with_counts.withColumn("popularity", struct("n_owners", "token")).drop(
        "n_owners"
    )


def _summarize_sets(members: DataFrame) -> DataFrame:
    """Compute each set's ``size`` and the words of its bitmap, where each token sets one bit."""
    bit_index = pmod(xxhash64("token"), _WORD_BITS * len(_WORDS)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index % _WORD_BITS)
    words = (
        bit_or(
            when(floor(bit_index / _WORD_BITS) == index, bit_mask).otherwise(0)
        ).alias(word)
        for index, word in enumerate(_WORDS)
    )
    return members.groupBy("owner").agg(F.count("*").alias("size"), *words)


def _with_suffix_flag(ranked: DataFrame, set_stats: DataFrame) -> DataFrame:
    # Count the tokens that the bitmap misses because of hash collisions within the set.
    n_collisions = (col("size") - sum(map(bit_count, _WORDS))).alias("n_hidden")
    profile = struct(
        "head_end", "owner", "size", "n_tail", n_collisions, *_WORDS
    ).alias("profile")
    with_profile = skew_join(ranked, set_stats.select("owner", profile), "owner")
    in_suffix = col("popularity") > col("profile.head_end")
    return materialize(with_profile.withColumn("in_tail", in_suffix).drop("popularity"))


def _pairs(
    flagged_members: DataFrame, min_overlap: int, share: Fraction = Fraction(0)
) -> DataFrame:
    """Return the pairs whose overlap is at least ``min_overlap`` and ``share * (n_a + n_b)``.

    In each pair, the probing set is the one whose prefix ends on the rarer token, so its profile
    sorts first. Every shared token up to that point is in both prefixes and is counted by the
    self-join. Any others must be in the probing set's suffix, which is looked up in the other set.
    """
    required_overlap = greatest(
        lit(min_overlap), _ceil_fraction(col("a.size") + col("b.size"), share)
    )
    prefixes = flagged_members.filter(~col("in_tail"))
    pair_columns = ["prober", "owner", "n_prober", "n_owner", "needed"]
    candidate_pairs = (
        tiled_self_join(
            prefixes, "token", "profile", overlap_upper_bound() >= required_overlap
        )
        .select("a.owner", "b.owner", "a.size", "b.size", required_overlap, "a.n_tail")
        .toDF(*pair_columns, "n_tail")
        .groupBy(*pair_columns, "n_tail")
        .count()
        .filter(col("count") + col("n_tail") >= col("needed"))
    )

    suffixes = flagged_members.filter("in_tail").select(
        col("owner").alias("prober"), "token"
    )
    token_lookup = flagged_members.select("owner", "token", lit(True).alias("held"))
    probes = multiplying_join(candidate_pairs, suffixes, ["prober"], "left")
    in_order = col("prober") < col("owner")
    return (
        skew_join(probes, token_lookup, ["owner", "token"], "left")
        .groupBy(*pair_columns, "count")
        .agg((col("count") + F.count("held")).alias("n_shared"))
        .filter(col("n_shared") >= col("needed"))
        .select(
            least("prober", "owner").alias("a"),
            greatest("prober", "owner").alias("b"),
            "n_shared",
            when(in_order, col("n_prober")).otherwise(col("n_owner")).alias("n_a"),
            when(in_order, col("n_owner")).otherwise(col("n_prober")).alias("n_b"),
        )
    )
