"""Size, degree and path reports for the interaction graph."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    least,
    lit,
    stack,
    zeroifnull,
)

from marketgraph.balanced.skew import salted_join
from marketgraph.functions.events import action_counters, is_interaction, all_not_null
from marketgraph.functions.times import utc_day
from marketgraph.operators import graph
from marketgraph.schema import EDGE_COLUMNS, OFFER
from marketgraph.storage.scratch import materialize


def compute_degrees(events: DataFrame) -> DataFrame:
    """Compute each vertex's in-degree, out-degree and distinct neighbour count (excluding itself)."""
    is_offer = col("relationship") == OFFER
    is_forward = col("src") <= col("dst")

    def count_edges(condition: Column) -> Column:
        return count_if(condition & ~is_offer) + F.max(
            (condition & is_offer).cast("int")
        )

    pairs = (
        graph.extract_edge_occurrences(events)
        .groupBy(least("src", "dst").alias("a"), greatest("src", "dst").alias("b"))
        .agg(
            count_edges(is_forward).alias("a_to_b"),
            count_edges(~is_forward).alias("b_to_a"),
        )
    )
    endpoint_counts = stack(lit(2), "a", "b_to_a", "a_to_b", "b", "a_to_b", "b_to_a")
    return (
        pairs.select(
            endpoint_counts.alias("id", "n_in", "n_out"),
            (col("a") != col("b")).alias("is_link"),
        )
        .unionByName(graph.extract_vertex_ids(events), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            zeroifnull(F.sum("n_in")).alias("in_degree"),
            zeroifnull(F.sum("n_out")).alias("out_degree"),
            count_if("is_link").alias("n_neighbours"),
        )
    )


def compute_daily_growth(events: DataFrame) -> DataFrame:
    """Count first-seen vertices and distinct edges per UTC day with events, with running totals."""
    dated_events = events.filter(all_not_null("event_time")).withColumn(
        "event_day", utc_day("event_time")
    )
    first_day = F.min("event_day").alias("event_day")
    vertices = (
        graph.extract_vertex_ids(dated_events, "event_day").groupBy("id").agg(first_day)
    )
    edges = (
        graph.extract_edge_occurrences(dated_events, "event_day")
        .groupBy(*EDGE_COLUMNS)
        .agg(first_day)
    )
    daily_counts = (
        dated_events.select("event_day")
        .unionByName(vertices, allowMissingColumns=True)
        .unionByName(edges, allowMissingColumns=True)
        .groupBy("event_day")
        .agg(count("id").alias("new_vertices"), count("src").alias("new_edges"))
    )
    # An unpartitioned window is safe here: there is one row per day, regardless of event volume.
    cumulative_window = Window.orderBy("event_day")
    return daily_counts.select(
        "*",
        F.sum("new_vertices").over(cumulative_window).alias("total_vertices"),
        F.sum("new_edges").over(cumulative_window).alias("total_edges"),
    )


def aggregate_user_seller_paths(events: DataFrame) -> DataFrame:
    """For each (user, seller) pair, count the user's actions on products the seller offers."""
    by_user_product = events.filter(is_interaction()).groupBy("user_id", "product_id")
    action_counts = materialize(by_user_product.agg(*action_counters()))
    return (
        salted_join(
            action_counts, graph.get_distinct_offers(events), ["product_id"], "user_id"
        )
        .groupBy("user_id", "seller_id")
        .agg(
            count("*").alias("n_products"),
            *(
                F.sum(name).alias(name)
                for name in ("n_views", "n_likes", "n_purchases")
            ),
        )
    )


def get_top_sellers_by_product_count(events: DataFrame, limit: int) -> DataFrame:
    """Return the ids of the top sellers by distinct product count, breaking ties by lowest id."""
    by_seller = events.filter(all_not_null("seller_id")).groupBy(
        col("seller_id").alias("id")
    )
    product_counts = by_seller.agg(count_distinct("product_id").alias("n_products"))
    return product_counts.orderBy(desc("n_products"), "id").limit(limit).select("id")
