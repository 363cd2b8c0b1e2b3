"""Market basket analysis, recommendations and product and user similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    least,
    lit,
    stack,
    struct,
)

from marketgraph.algorithms.triangles import clustering, find_triangles
from marketgraph.balanced import overlap
from marketgraph.balanced.partners import top_k_similar
from marketgraph.balanced.skew import multiplying_join, skew_join, top_per_group
from marketgraph.functions.events import is_action, all_not_null
from marketgraph.schema import LIKE, PURCHASE
from marketgraph.storage.scratch import materialize


def _collect_token_sets(
    events: DataFrame, owner_col: str, token_col: str, *actions: str
) -> DataFrame:
    """Return the distinct non-null (owner, token) pairs from events with the given actions."""
    filtered_events = events.filter(
        is_action(*actions) & all_not_null(owner_col, token_col)
    )
    return materialize(
        filtered_events.select(owner_col, token_col).toDF("owner", "token").distinct()
    )


def _collect_buyer_sets(events: DataFrame) -> DataFrame:
    return _collect_token_sets(events, "product_id", "user_id", PURCHASE)


def find_co_purchased_products(events: DataFrame, min_buyers: int = 2) -> DataFrame:
    """Return product pairs with at least ``min_buyers`` shared buyers, and their ``lift``."""
    buyers = _collect_buyer_sets(events)
    n_users = buyers.agg(count_distinct("token")).scalar()
    lift = (
        col("n_shared").cast("double")
        * n_users
        / (col("n_a").cast("double") * col("n_b"))
    )
    return overlap.find_overlapping_pairs(buyers, min_buyers).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        col("n_shared").alias("n_buyers"),
        lift.alias("lift"),
    )


def product_triangles(events: DataFrame, min_buyers: int = 2) -> DataFrame:
    """Compute triangle counts and local clustering coefficients in the co-purchase graph."""
    edges = materialize(
        overlap.find_overlapping_pairs(_collect_buyer_sets(events), min_buyers).select(
            "a", "b"
        )
    )
    return clustering(edges).withColumnRenamed("id", "product_id")


def similar_products(events: DataFrame, limit: int = 5) -> DataFrame:
    """Return each product's top matches by Jaccard similarity of users who liked or bought them."""
    user_sets = _collect_token_sets(events, "product_id", "user_id", LIKE, PURCHASE)
    return top_k_similar(user_sets, limit, by_jaccard=True).select(
        col("a").alias("product_id"),
        "position",
        col("b").alias("similar_id"),
        "n_shared",
        overlap.jaccard().alias("jaccard"),
    )


def also_bought(events: DataFrame, limit: int = 5, n_partners: int = 10) -> DataFrame:
    """Recommend products to each buyer based on co-purchases, excluding those already bought.

    Each purchased product contributes its top ``n_partners`` co-purchased products as candidates.
    A candidate's ``score`` is the sum of its shared buyer counts with the contributing products.
    """
    buyers = _collect_buyer_sets(events)
    purchases = buyers.toDF("product_id", "user_id")
    top_co_purchased = materialize(top_k_similar(buyers, n_partners, by_jaccard=False))
    candidates = (
        multiplying_join(buyers.toDF("a", "user_id"), top_co_purchased, ["a"])
        .groupBy("user_id", col("b").alias("product_id"))
        .agg(F.sum("n_shared").alias("score"))
        .join(purchases, ["user_id", "product_id"], "left_anti")
    )
    recommendations = top_per_group(
        candidates, ["user_id"], [desc("score"), "product_id"], limit
    )
    return recommendations.select("user_id", "position", "product_id", "score")


def shared_purchase_pairs(events: DataFrame, min_shared: int = 4) -> DataFrame:
    """Return user pairs sharing at least ``min_shared`` purchased products, with basket sizes."""
    baskets = _collect_token_sets(events, "user_id", "product_id", PURCHASE)
    pairs = overlap.find_overlapping_pairs(baskets, min_shared)
    return pairs.withColumnsRenamed({"a": "user_a", "b": "user_b"})


def find_lookalike_users(
    events: DataFrame, min_jaccard: float = 0.7, min_size: int = 5
) -> DataFrame:
    """Find similar user pairs with an exact Jaccard join on their liked or purchased products."""
    product_sets = _collect_token_sets(events, "user_id", "product_id", LIKE, PURCHASE)
    return overlap.find_similar_pairs(product_sets, min_jaccard, min_size).select(
        col("a").alias("user_a"),
        col("b").alias("user_b"),
        overlap.jaccard().alias("jaccard"),
    )


def purchase_rules(
    events: DataFrame, min_support: int = 3, min_confidence: float = 0.5
) -> DataFrame:
    """Mine purchase association rules with one antecedent product (``if_b`` is null) or two."""
    buyers = _collect_buyer_sets(events)
    pairs = materialize(overlap.find_overlapping_pairs(buyers, min_support))

    pair_splits = stack(lit(2), "a", "b", "n_a", "b", "a", "n_b")
    pair_rules = pairs.select(
        pair_splits.alias("if_a", "then_product", "n_if"),
        col("n_shared").alias("support"),
    )
    triple_splits = stack(lit(3), "x", "y", "z", "x", "z", "y", "y", "z", "x")
    triple_rules = skew_join(
        _find_frequent_triples(pairs, buyers, min_support).select(
            triple_splits.alias("if_a", "if_b", "then_product"), "support"
        ),
        pairs.select("a", "b", "n_shared").toDF("if_a", "if_b", "n_if"),
        ["if_a", "if_b"],
    )
    return (
        triple_rules.unionByName(pair_rules, allowMissingColumns=True)
        .withColumn("confidence", col("support") / col("n_if"))
        .filter(col("confidence") >= min_confidence)
        .select("if_a", "if_b", "then_product", "support", "confidence")
    )


def _find_frequent_triples(
    pairs: DataFrame, buyers: DataFrame, min_support: int
) -> DataFrame:
    """Return product triples x < y < z with at least ``min_support`` shared buyers.

    Candidates are triangles of frequent pairs. Support counting starts from the buyers of the least
    purchased product, so popular products are only probed with semi joins.
    """
    endpoints = [
        struct(col(f"n_{side}").alias("n"), col(side).alias("id"))
        for side in ("a", "b")
    ]
    edges_with_counts = pairs.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    )
    ids_by_support = array_sort(array("x", "y", "z"))["id"]
    product_cols = ["rarest", "second", "third"]
    candidates = (
        find_triangles(edges_with_counts)
        .select(*(ids_by_support[i] for i in range(3)))
        .toDF(*product_cols)
    )

    baskets = multiplying_join(candidates, buyers.toDF("rarest", "user_id"), ["rarest"])
    for product_col in product_cols[1:]:
        purchases = buyers.toDF(product_col, "user_id")
        baskets = skew_join(baskets, purchases, [product_col, "user_id"], "left_semi")
    sorted_ids = array_sort(array(*product_cols))
    return (
        baskets.groupBy(*product_cols)
        .agg(count("*").alias("support"))
        .filter(col("support") >= min_support)
        .select(*(sorted_ids[i].alias(name) for i, name in enumerate("xyz")), "support")
    )
