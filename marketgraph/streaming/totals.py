"""Running totals that accept arbitrarily late events.

These jobs have no watermark. Their state is as large as their result, and each micro-batch updates
only the keys it contains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from marketgraph.functions.events import (
    action_counters,
    event_order_struct,
    is_action,
    has_valid_price,
    all_not_null,
    revenue,
)
from marketgraph.functions.times import HOUR, time_bucket_start
from marketgraph.operators import graph
from marketgraph.schema import EDGE_COLUMNS, EDGE_SCHEMA, PURCHASE
from marketgraph.streaming.job import UpsertJob


class CategoryPurchases(UpsertJob):
    """Aggregates purchase count and revenue by event-time hour and category."""

    columns = ("event_time", "action_type", "product_cat", "price")
    schema = "hour_start timestamp, product_cat string, achats bigint, revenue double"
    keys = ("hour_start", "product_cat")
    state_size = "small"

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(
                is_action(PURCHASE) & all_not_null("event_time", "product_cat")
            )
            .groupBy(
                time_bucket_start("event_time", HOUR).alias("hour_start"), "product_cat"
            )
            .agg(count("*").alias("achats"), revenue().alias("revenue"))
        )


class EdgeTotals(UpsertJob):
    """Tracks the weight and the first and last event time of each edge in the cumulative graph."""

    columns = ("event_time", "user_id", "product_id", "seller_id", "action_type")
    schema = (
        f"{EDGE_SCHEMA}, edge_count bigint, first_seen timestamp, last_seen timestamp"
    )
    keys = EDGE_COLUMNS
    state_size = "large"

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return graph.aggregate_weighted_edges(
            graph.extract_edge_occurrences(stream, "event_time"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )


class ProductState(UpsertJob):
    """Each product's action counts and its latest price by event time, not by arrival."""

    columns = ("delivery_id", "event_time", "product_id", "action_type", "price")
    schema = (
        "product_id string, n_views bigint, n_likes bigint, n_purchases bigint, "
        "last_price double, priced_at timestamp"
    )
    keys = ("product_id",)
    state_size = "large"

    def aggregate(self, stream: DataFrame) -> DataFrame:
        latest_priced_event = F.max(
            when(
                has_valid_price() & all_not_null("event_time"),
                event_order_struct("price"),
            )
        )
        return (
            stream.filter(all_not_null("product_id"))
            .groupBy("product_id")
            .agg(
                *action_counters(),
                latest_priced_event["price"].alias("last_price"),
                latest_priced_event["event_time"].alias("priced_at"),
            )
        )
