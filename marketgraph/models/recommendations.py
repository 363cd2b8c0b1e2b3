"""Recommend products from the product clusters that each user interacts with.

A cluster (``niche``) is a set of products with a common audience. A product's score for a user is

    the user's affinity for its cluster * its popularity in that cluster + its global popularity.

Within a cluster, and globally, this ranks products by popularity in the same order for every user.
A user's exact top products can therefore be found from the top entries of a few shared rankings; no
user is ever scored against the whole catalogue.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log1p,
    sequence,
    sqrt,
    struct,
)

from marketgraph.balanced.running import with_row_number
from marketgraph.balanced.skew import salted_join, skew_join, top_per_group
from marketgraph.functions.numbers import exact_sum
from marketgraph.operators.journeys import filter_timestamped_interactions
from marketgraph.storage.scratch import materialize

_PAIR = ["user_id", "product_id"]

# Smoothing term added to a cluster's audience, so that a singleton's popularity is not inflated.
_NICHE_PRIOR = 5
# Rankings are joined in pages, which spreads a user who has seen most of one over many tasks.
_PAGE = 16

# The maximum number of candidates that one task should process.
TASK_CANDIDATES = 1_000_000


def recommend(events: DataFrame, limit: int = 10, n_iterations: int = 2) -> DataFrame:
    """Return the top ``limit`` products that each user in ``events`` has not interacted with."""
    pairs = filter_timestamped_interactions(events).groupBy(*_PAIR)
    interactions = materialize(pairs.agg(log1p(count("*")).alias("weight")))
    products = _cluster_products(events, interactions, n_iterations)

    user_cluster_weights = materialize(
        skew_join(interactions, products, "product_id")
        .groupBy("user_id", "niche")
        .agg(exact_sum(col("weight")).alias("weight"), count("*").alias("n_seen"))
    )
    users = user_cluster_weights.groupBy("user_id").agg(
        exact_sum(col("weight")).alias("user_weight"), F.sum("n_seen").alias("n_seen")
    )
    cluster_audiences = products.groupBy("niche").agg(
        F.sum("audience").alias("niche_audience")
    )
    with_user_totals = skew_join(user_cluster_weights, users.drop("n_seen"), "user_id")
    affinities = materialize(skew_join(with_user_totals, cluster_audiences, "niche"))

    # Joining to the rankings fans out the rows, which Spark does not account for when sizing tasks.
    # Repartition by an upper bound on the candidate count before any task has to hold them.
    n_pairs = interactions.count()
    n_cores = events.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        n_cores, math.ceil(2 * (n_pairs + limit * affinities.count()) / TASK_CANDIDATES)
    )

    global_popularity = col("audience") / max(n_pairs, 1)
    cluster_popularity = col("audience") / (col("niche_audience") + _NICHE_PRIOR)
    personalized_score = (
        col("weight") / col("user_weight") * cluster_popularity + global_popularity
    )
    candidates = (
        _join_top_candidates(affinities, products, ["niche"], limit)
        .select(*_PAIR, personalized_score.alias("score"))
        .union(
            _join_top_candidates(users, products, [], limit).select(
                *_PAIR, global_popularity
            )
        )
        .repartition(n_partitions, *_PAIR)
        .groupBy(*_PAIR)
        .agg(F.max("score").alias("score"))
        .join(interactions, _PAIR, "left_anti")
    )
    top_products = top_per_group(
        candidates, ["user_id"], [desc("score"), "product_id"], limit
    )
    return top_products.select("user_id", "position", "product_id", "score")


def _select_top_cluster(votes: DataFrame, key: str, weight: Column) -> DataFrame:
    """Return the highest-weighted ``niche`` per ``key``, with the vote count as ``audience``."""
    aggregates = exact_sum(weight).alias("weight"), count("*").alias("n")
    cluster_totals = votes.groupBy(key, "niche").agg(*aggregates)
    top_cluster = F.max(struct("weight", "niche"))["niche"]
    return cluster_totals.groupBy(key).agg(
        top_cluster.alias("niche"), F.sum("n").alias("audience")
    )


def _cluster_products(
    events: DataFrame, interactions: DataFrame, n_iterations: int
) -> DataFrame:
    """Return each product's cluster (``niche``) and distinct user count (``audience``).

    Uses label propagation, seeded with each product's main seller. In each iteration, users adopt
    the top cluster of their products, with popular products down-weighted, and products then adopt
    the top cluster of their users.
    """
    seed_votes = filter_timestamped_interactions(events).withColumn(
        "niche", coalesce("seller_id", "product_id")
    )
    audiences = interactions.groupBy("product_id").agg(count("*").alias("audience"))
    initial_clusters = _select_top_cluster(seed_votes, "product_id", lit(1)).drop(
        "audience"
    )
    products = materialize(initial_clusters.join(audiences, "product_id"))
    discounted_weight = col("weight") / sqrt("audience")
    for _ in range(n_iterations):
        users = _select_top_cluster(
            skew_join(interactions, products, "product_id"),
            "user_id",
            discounted_weight,
        )
        votes = skew_join(interactions, users, "user_id")
        products = materialize(
            _select_top_cluster(votes, "product_id", col("weight")), replacing=products
        )
    return products


def _join_top_candidates(
    users: DataFrame, products: DataFrame, keys: list[str], limit: int
) -> DataFrame:
    """Join each user to enough top-ranked products to include ``limit`` unseen ones."""
    minus_audience = (-col("audience")).alias("minus_audience")
    with_sort_key = products.select(*keys, "product_id", "audience", minus_audience)
    ranked = materialize(
        with_row_number(with_sort_key, keys, ["minus_audience", "product_id"], "rank")
    )
    max_rank = col("n_seen") + limit
    pages = explode(sequence(lit(1), ceil(max_rank / _PAGE)))
    return salted_join(
        users.withColumn("page", pages),
        ranked.withColumn("page", ceil(col("rank") / _PAGE)),
        [*keys, "page"],
        salt_by="user_id",
    ).filter(col("rank") <= max_rank)
