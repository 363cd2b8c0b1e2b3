"""User journey analytics: purchase funnels, action transitions and cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, when

from marketgraph.balanced.running import previous_row, with_running_aggregates
from marketgraph.balanced.skew import salted_join
from marketgraph.functions.events import (
    event_order_struct,
    is_action,
    is_interaction,
    all_not_null,
)
from marketgraph.functions.times import utc_day
from marketgraph.schema import LIKE, PURCHASE, VIEW
from marketgraph.storage.scratch import materialize

_USER_PRODUCT_KEYS = ["user_id", "product_id"]


def filter_timestamped_interactions(events: DataFrame) -> DataFrame:
    """Return views, likes and purchases with a non-null user, product and event time."""
    return events.filter(is_interaction() & all_not_null("event_time"))


def compute_purchase_funnel(deliveries: DataFrame) -> DataFrame:
    """Count user-product pairs at each stage of the view, like, purchase funnel, per category.

    A pair enters the funnel at its first view and is attributed to that view's category.
    """
    interactions = filter_timestamped_interactions(deliveries)

    def max_event_time(action: str) -> Column:
        return F.max(when(is_action(action), col("event_time")))

    pairs = materialize(
        interactions.groupBy(*_USER_PRODUCT_KEYS)
        .agg(
            F.min(when(is_action(VIEW), event_order_struct("product_cat"))).alias(
                "entry"
            ),
            max_event_time(LIKE).alias("last_like"),
            max_event_time(PURCHASE).alias("last_purchase"),
        )
        .filter(all_not_null("entry"))
        .select(
            *_USER_PRODUCT_KEYS,
            "entry.product_cat",
            col("entry.event_time").alias("entered"),
            "last_purchase",
            (col("last_like") >= col("entry.event_time")).alias("liked"),
            (col("last_purchase") >= col("entry.event_time")).alias("bought"),
        )
    )
    # A pair completed the funnel if any like falls between its first view and its last purchase.
    likes = interactions.filter(is_action(LIKE)).select(
        *_USER_PRODUCT_KEYS, "event_time", "delivery_id"
    )
    completed_pairs = (
        salted_join(
            likes,
            pairs.filter(col("liked") & col("bought")),
            _USER_PRODUCT_KEYS,
            "delivery_id",
        )
        .filter(col("event_time").between(col("entered"), col("last_purchase")))
        .select(*_USER_PRODUCT_KEYS, "product_cat")
        .distinct()
    )
    return (
        pairs.unionByName(
            completed_pairs.withColumn("all_three", lit(True)), allowMissingColumns=True
        )
        .groupBy("product_cat")
        .agg(
            count("entered").alias("n_viewed"),
            count_if("liked").alias("n_liked"),
            count_if("all_three").alias("n_liked_bought"),
            count_if("bought").alias("n_bought"),
        )
    )


def with_previous_interaction(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from each timestamped interaction and from the user's ``previous`` one."""
    order_cols = ["event_time", "delivery_id"]
    interactions = filter_timestamped_interactions(deliveries).select(
        "user_id", *order_cols, *columns
    )
    return with_running_aggregates(
        interactions,
        ["user_id"],
        order_cols,
        previous=previous_row(event_order_struct(*columns)),
    )


def count_action_transitions(deliveries: DataFrame) -> DataFrame:
    """Count transitions between a user's consecutive actions, by same or different product."""
    transitions = (
        with_previous_interaction(deliveries, "action_type", "product_id")
        .filter(all_not_null("previous"))
        .groupBy(
            col("previous.action_type").alias("from_action"),
            col("action_type").alias("to_action"),
            (col("previous.product_id") == col("product_id")).alias("same_product"),
        )
        .agg(count("*").alias("n_transitions"))
    )
    n_from_action = F.sum("n_transitions").over(Window.partitionBy("from_action"))
    return transitions.withColumn("share", col("n_transitions") / n_from_action)


def compute_retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of users first seen on the same UTC day."""
    # Partitions of both windows have at most one row per calendar day.
    cohort_day = F.min("day").over(Window.partitionBy("user_id"))
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_day"))
    return (
        events.filter(all_not_null("user_id", "event_time"))
        .select("user_id", utc_day("event_time").alias("day"))
        .distinct()
        .withColumn("cohort_day", cohort_day)
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("days_since"))
        .agg(count("*").alias("n_active"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("n_active") / col("cohort_size"))
    )
