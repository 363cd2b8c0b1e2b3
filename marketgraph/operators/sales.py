"""Sales, seller and pricing reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    get,
    grouping_id,
    least,
    lit,
    try_divide,
    zeroifnull,
)

from marketgraph.balanced.running import (
    min_before,
    sum_after,
    sum_before,
    with_row_number,
    with_running_aggregates,
)
from marketgraph.balanced.skew import skew_join, top_per_group
from marketgraph.functions.events import (
    action_counters,
    event_order_struct,
    is_action,
    has_valid_price,
    all_not_null,
    revenue,
)
from marketgraph.schema import LIKE, PURCHASE, VIEW
from marketgraph.storage.scratch import materialize


def count_purchases_by_category(events: DataFrame) -> DataFrame:
    """Rank categories, including unknown ones, by descending purchase count (``achats``)."""
    counts = (
        events.filter(is_action(PURCHASE) & all_not_null("product_cat"))
        .groupBy("product_cat")
        .agg(count("*").alias("achats"))
    )
    with_sort_key = materialize(counts).withColumn("minus_achats", -col("achats"))
    ranked = with_row_number(
        with_sort_key, [], ["minus_achats", "product_cat"], "position"
    )
    return ranked.select("product_cat", "achats", col("position").cast("int"))


def get_top_products_per_category(
    events: DataFrame, bands: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the most purchased products in each known category, breaking ties by views."""
    counts = (
        events.filter(is_action(VIEW, PURCHASE) & all_not_null("product_id"))
        .groupBy("product_cat", "product_id")
        .agg(*action_counters())
        .filter(col("n_purchases") > 0)
    )
    known_category_counts = skew_join(counts, bands, "product_cat", "left_semi")
    order_cols = [desc("n_purchases"), desc("n_views"), "product_id"]
    return top_per_group(
        known_category_counts, ["product_cat"], order_cols, limit
    ).select("product_cat", "position", "product_id", "n_purchases", "n_views")


def build_seller_scorecard(events: DataFrame) -> DataFrame:
    """Per seller: range, audience, action counts, revenue and purchases per view."""
    return (
        events.filter(all_not_null("seller_id"))
        .groupBy("seller_id")
        .agg(
            count_distinct("product_id").alias("n_products"),
            count_distinct("user_id").alias("n_users"),
            *action_counters(),
            revenue().alias("revenue"),
        )
        .withColumn("conversion", try_divide("n_purchases", "n_views"))
    )


def build_purchase_cube(events: DataFrame) -> DataFrame:
    """Aggregate purchases, buyers and revenue by city and category, with subtotals and a total."""
    # Indexed by grouping_id, which sets a bit for every column that is rolled up.
    grains = lit(["city_category", "city", "category", "total"])
    return (
        events.filter(is_action(PURCHASE))
        .cube("user_city", "product_cat")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            count("*").alias("n_purchases"),
            count_distinct("user_id").alias("n_buyers"),
            revenue().alias("revenue"),
        )
        .select(
            "grain", "user_city", "product_cat", "n_purchases", "n_buyers", "revenue"
        )
    )


def get_latest_prices(deliveries: DataFrame, *keys: str) -> DataFrame:
    """Return the latest valid ``price`` and its ``event_time`` for each non-null key."""
    return (
        deliveries.filter(all_not_null(*keys, "event_time") & has_valid_price())
        .groupBy(*keys)
        .agg(F.max(event_order_struct("price")).alias("latest"))
        .select(*keys, "latest.event_time", "latest.price")
    )


def rank_competing_offers(deliveries: DataFrame) -> DataFrame:
    """Rank sellers by latest price, lowest first, for each product with multiple sellers."""
    offers = materialize(
        get_latest_prices(deliveries, "product_id", "seller_id").drop("event_time")
    )
    price_levels = with_running_aggregates(
        offers.groupBy("product_id", "price").count(),
        ["product_id"],
        ["price"],
        cheaper=sum_before("count"),
        dearer=sum_after("count"),
        lowest=min_before("price"),
    ).select(
        "product_id",
        "price",
        least("lowest", "price").alias("best_price"),
        (zeroifnull("cheaper") + 1).cast("int").alias("price_rank"),
        (zeroifnull("cheaper") + col("count") + zeroifnull("dearer")).alias(
            "n_sellers"
        ),
    )
    multi_seller_levels = price_levels.filter(col("n_sellers") > 1)
    return (
        skew_join(offers, multi_seller_levels, ["product_id", "price"])
        .withColumnRenamed("price", "last_price")
        .select(
            "product_id",
            "seller_id",
            "last_price",
            "best_price",
            "price_rank",
            "n_sellers",
        )
    )


def find_price_drops(deliveries: DataFrame) -> DataFrame:
    """Find products a user liked but never bought whose price has dropped since the latest like."""
    pair_keys = ["user_id", "product_id"]
    likes = get_latest_prices(deliveries.filter(is_action(LIKE)), *pair_keys)
    likes = likes.toDF(*pair_keys, "liked_at", "liked_price")
    current_prices = get_latest_prices(deliveries, "product_id")
    current_prices = current_prices.select(
        "product_id", col("price").alias("current_price")
    )
    purchases = deliveries.filter(is_action(PURCHASE)).select(*pair_keys).distinct()
    return (
        skew_join(
            likes.join(purchases, pair_keys, "left_anti"), current_prices, "product_id"
        )
        .filter(col("current_price") < col("liked_price"))
        .select(*pair_keys, "liked_at", "liked_price", "current_price")
    )
