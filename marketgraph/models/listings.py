"""Estimate a listing's price and category from its peers: products that share a seller or user.

Each peer group is aggregated once, and each product subtracts its own contribution from the sums.
These leave-one-out sums are exact, as they are integers, and need no pairwise product comparisons.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    sequence,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from marketgraph.balanced.skew import first_per_group, multiplying_join, skew_join
from marketgraph.functions.events import (
    event_order_struct,
    has_valid_price,
    all_not_null,
)
from marketgraph.functions.numbers import exact_sum
from marketgraph.operators import graph
from marketgraph.schema import OFFER
from marketgraph.storage.scratch import materialize

# Log prices are stored as fixed-point integers with this scale factor.
_LOG_SCALE = 1e6

# Weights of a large seller and of the category prior, relative to 1 for a user with many products.
_SELLER_WEIGHT = 6.0
_CATEGORY_WEIGHT = 0.5

# Smoothing terms for a category with no votes, and for one with no prices in its band.
_VOTE_FLOOR = 0.05
_BAND_FLOOR = 0.03

# Prices whose log2 exceeds this in absolute value are clamped to the outermost buckets.
_N_LOG2_BUCKETS = 64

# A peer group is the products of one seller, or of one user.
_PEER_GROUP_KEYS = ("src", "is_seller")


def fair_prices(deliveries: DataFrame, bands: DataFrame) -> DataFrame:
    """Return each product's latest category and price, and a ``fair_price`` based on its peers.

    The estimate is a weighted geometric mean over the other products of the same category. Prices
    are first clamped to their band, so that a mistyped price cannot distort its peers' estimates.
    """
    priced_events = deliveries.filter(
        all_not_null("product_id", "event_time") & has_valid_price()
    )
    clamped_price = greatest("min_price", least("price", "max_price"))
    scaled_log_price = floor(
        _safe_log(clamped_price, otherwise=log("price")) * _LOG_SCALE
    )
    log_midpoint = _safe_log(
        sqrt(col("min_price") * col("max_price")), otherwise=lit(0.0)
    )
    products = materialize(
        skew_join(
            priced_events, bands.withColumn("middle", log_midpoint), "product_cat"
        )
        .groupBy("product_id")
        .agg(
            F.max(event_order_struct("product_cat", "price", "middle")).alias("latest"),
            floor(avg(scaled_log_price)).alias("level"),
        )
        .select("product_id", "latest.*", "level", lit(1).alias("n"))
    )
    listings = products.select("product_id", "product_cat", "n", "level")
    peer_levels = _compute_peer_price_levels(deliveries, listings)

    category_level = try_divide("others_level", "others_n")
    prior = coalesce(category_level, col("middle") * _LOG_SCALE)
    estimate = (zeroifnull("peer_level") + _CATEGORY_WEIGHT * prior) / (
        zeroifnull("say") + _CATEGORY_WEIGHT
    )
    return (
        _with_leave_one_out_sums(products, ["product_cat"], ["n", "level"])
        .join(peer_levels, "product_id", "left")
        .withColumn("fair_price", exp(estimate / _LOG_SCALE))
        .select("product_id", "product_cat", "price", "fair_price")
    )


def infer_categories(events: DataFrame, bands: DataFrame) -> DataFrame:
    """Return each product's most frequent valid category, and one predicted from peers and prices.

    A category's score is its peer votes times how well the product's prices fit its band. The
    highest score wins, with ties broken by name. Categories with no votes and none of the product's
    prices in their band share the lowest possible score, so they are skipped, except for the first
    category by name, which is the fallback if none scores higher.
    """
    product_events = events.filter(all_not_null("product_id"))
    category_counts = product_events.groupBy("product_id", "product_cat").count()
    valid_counts = skew_join(category_counts, bands, "product_cat", "left_semi")
    most_frequent = first_per_group(
        valid_counts, ["product_id"], [desc("count"), "product_cat"]
    )
    known_categories = most_frequent.select(
        "product_id", col("product_cat").alias("known_cat")
    )
    product_ids = category_counts.select("product_id").distinct()
    products = materialize(product_ids.join(known_categories, "product_id", "left"))

    prices = materialize(
        product_events.filter(has_valid_price()).groupBy("product_id", "price").count()
    )
    fallback = products.select("product_id").crossJoin(bands.agg(F.min("product_cat")))
    candidates = (
        _compute_category_votes(events, products)
        .unionByName(
            _match_price_bands(prices, bands).union(fallback), allowMissingColumns=True
        )
        .groupBy("product_id", "product_cat")
        .agg(zeroifnull(F.max("votes")).alias("votes"))
    )
    # Likelihood of the product's prices under a log-uniform distribution over the band.
    in_band_count = when(_in_band(), col("count"))
    likelihood = (
        zeroifnull(F.sum(in_band_count) / F.sum("count")) / F.max(_log_band_width())
        + _BAND_FLOOR
    )
    scored = (
        multiplying_join(
            skew_join(candidates, bands, "product_cat"), prices, ["product_id"], "left"
        )
        .groupBy("product_id", "product_cat", "votes")
        .agg(((col("votes") + _VOTE_FLOOR) * likelihood).alias("score"))
    )
    predictions = first_per_group(
        scored, ["product_id"], [desc("score"), "product_cat"]
    )
    return products.join(predictions, "product_id", "left").select(
        "product_id", "known_cat", col("product_cat").alias("predicted_cat")
    )


def _safe_log(value: Column, otherwise: Column) -> Column:
    return when((value > 0) & (value < math.inf), log(value)).otherwise(otherwise)


def _log_band_width() -> Column:
    is_valid_band = (0 < col("min_price")) & (col("min_price") < col("max_price"))
    return _safe_log(
        when(is_valid_band, col("max_price") / col("min_price")), otherwise=lit(1.0)
    )


def _in_band() -> Column:
    return col("price").between(col("min_price"), col("max_price"))


def _match_price_bands(prices: DataFrame, bands: DataFrame) -> DataFrame:
    """Match products to categories whose band contains one of their prices, via log2 buckets."""

    def log2_bucket(price_col: str) -> Column:
        clamped = least(
            greatest(price_col, lit(2.0**-_N_LOG2_BUCKETS)), lit(2.0**_N_LOG2_BUCKETS)
        )
        return floor(log2(clamped))

    band_buckets = explode(sequence(log2_bucket("min_price"), log2_bucket("max_price")))
    bucketed_bands = materialize(bands.withColumn("octave", band_buckets))
    candidates = multiplying_join(
        prices.withColumn("octave", log2_bucket("price")), bucketed_bands, ["octave"]
    )
    return candidates.filter(_in_band()).select("product_id", "product_cat").distinct()


def _compute_category_votes(events: DataFrame, products: DataFrame) -> DataFrame:
    """Sum weighted peer group ``votes`` per product and category, excluding the product itself."""
    memberships = _build_peer_memberships(
        events, products.withColumn("n", all_not_null("known_cat").cast("int"))
    )
    category = col("known_cat").alias("product_cat")
    category_counts = materialize(
        memberships.filter(all_not_null("known_cat"))
        .groupBy(*_PEER_GROUP_KEYS, category)
        .count()
    )
    members_with_peers = _with_leave_one_out_sums(
        memberships, _PEER_GROUP_KEYS, ["n"]
    ).filter(col("others_n") > 0)
    self_vote = col("known_cat").eqNullSafe(col("product_cat")).cast("int")
    return (
        multiplying_join(members_with_peers, category_counts, _PEER_GROUP_KEYS)
        .filter(col("count") > self_vote)
        .groupBy("product_id", "product_cat")
        .agg(
            exact_sum(
                _peer_group_weight() * (col("count") - self_vote) / col("others_n")
            ).alias("votes")
        )
    )


def _with_leave_one_out_sums(
    df: DataFrame, group_keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add ``others_<column>``: each value column's sum over the other rows in the group."""
    sums = df.groupBy(*group_keys).agg(
        *(F.sum(name).alias(f"others_{name}") for name in value_cols)
    )
    leave_one_out = {
        f"others_{name}": col(f"others_{name}") - col(name) for name in value_cols
    }
    return skew_join(df, sums, group_keys).withColumns(leave_one_out)


def _build_peer_memberships(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Materialize one row per listing and peer group it belongs to."""
    is_seller = (col("relationship") == OFFER).alias("is_seller")
    edges = graph.extract_edge_occurrences(events).select(
        col("dst").alias("product_id"), "src", is_seller
    )
    return materialize(skew_join(edges.distinct(), listings, "product_id"))


def _peer_group_weight() -> Column:
    """Return a weight that rises over the first few peers and decays for large, generic groups."""
    n = col("others_n")
    return (
        when(col("is_seller"), _SELLER_WEIGHT).otherwise(1.0)
        * n
        / (n + 2)
        / (1 + n / 50)
    )


def _compute_peer_price_levels(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Sum peer group weights (``say``) and weighted log price means (``peer_level``) by product."""
    weighted_level = _peer_group_weight() * col("others_level") / col("others_n")
    return (
        _with_leave_one_out_sums(
            _build_peer_memberships(events, listings),
            [*_PEER_GROUP_KEYS, "product_cat"],
            ["n", "level"],
        )
        .filter(col("others_n") > 0)
        .groupBy("product_id")
        .agg(
            exact_sum(_peer_group_weight()).alias("say"),
            exact_sum(weighted_level).alias("peer_level"),
        )
    )
