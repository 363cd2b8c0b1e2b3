"""Reports on sales, prices, sellers and buyer behaviour."""

from pyspark.sql import DataFrame, SparkSession

from marketgraph.operators import journeys, sales, sketches
from marketgraph.plans.sql_parts import FEED_CTE, IS_INTERACTION, HAS_VALID_PRICE
from marketgraph.sources.tables import feed_events, price_bands
from marketgraph.storage.scratch import resolve_output_folder
from marketgraph.storage.versions import publish_table


def purchases_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per product category over the full history and rank the categories.

    Category names are not normalized, so misspelled ones appear as separate rows.
    """
    return sales.count_purchases_by_category(feed_events(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each known category.

    Each row has the product's purchase count, view count (the tiebreaker) and ``position``.
    """
    events = feed_events(spark, data_dir)
    bands = price_bands(spark, data_dir)
    return sales.get_top_products_per_category(events, bands)


def purchase_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases, buyers and revenue by city and category, with all subtotals.

    ``grain`` identifies the grouping set, which distinguishes a subtotal from a null city or
    category. Distinct buyers are recounted at each grain because the counts are not additive.
    """
    return sales.build_purchase_cube(feed_events(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each seller's distinct products, distinct users, conversion rate and revenue.

    One row per non-null ``seller_id`` in the events. ``conversion`` is purchases per view.
    """
    return sales.build_seller_scorecard(feed_events(spark, data_dir))


def approx_seller_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily user sketches per seller and estimate daily and weekly reach from them.

    Distinct user counts are not additive across days, but sketches are mergeable, so
    ``week_users`` does not require a second scan of the events.
    """
    daily_sketches = sketches.build_daily_user_sketches(feed_events(spark, data_dir))
    published = publish_table(
        resolve_output_folder(spark, output_dir) / "daily_audiences", daily_sketches
    )
    return sketches.estimate_seller_reach(published)


def competing_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest prices of products offered by multiple sellers.

    One row per product and seller, with the ``last_price``, its rank and the ``best_price``.
    Sellers with the same price share a rank.
    """
    return sales.rank_competing_offers(feed_events(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price distribution of views, likes and purchases in each category.

    One row per category and action, with the 5th, 50th and 95th percentiles of the valid prices.
    """
    return sketches.estimate_price_quantiles(feed_events(spark, data_dir))


def price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users to notify of a price drop on a product they liked but have not purchased.

    Each row compares the price at the user's last like with the product's latest observed price.
    """
    return sales.find_price_drops(feed_events(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view-like-purchase funnel of user-product pairs for each category.

    Of the pairs with a view, each row counts those that converted to a like, to a like and then a
    purchase, and to a purchase by any path. This shows where users drop off in each category.
    """
    return journeys.compute_purchase_funnel(feed_events(spark, data_dir))


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive user actions.

    One row per ``from_action``, ``to_action`` and ``same_product`` flag, with its ``share`` of all
    transitions from that action.
    """
    return journeys.count_action_transitions(feed_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily user retention by cohort.

    A cohort consists of the users first seen on the same day. Each row gives the number and share
    of them who were active ``days_since`` days later.
    """
    return journeys.compute_retention_cohorts(feed_events(spark, data_dir))


PURCHASES_BY_CATEGORY_SQL = """
SELECT product_cat, count(*) AS achats,
    (row_number() OVER (ORDER BY count(*) DESC, product_cat))::INT AS position
FROM feed_events WHERE action_type = 'ACHAT' AND product_cat IS NOT NULL GROUP BY product_cat
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH counts AS (
    SELECT product_cat, product_id, count(*) FILTER (action_type = 'ACHAT') AS n_purchases,
        count(*) FILTER (action_type = 'VUES') AS n_views
    FROM feed_events JOIN price_bands USING (product_cat) WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT product_cat,
    (row_number() OVER (
        PARTITION BY product_cat ORDER BY n_purchases DESC, n_views DESC, product_id))::INT
        AS position,
    product_id, n_purchases, n_views
FROM counts WHERE n_purchases > 0 QUALIFY position <= 10
"""

PURCHASE_CUBE_SQL = f"""
SELECT
    ['city_category', 'city', 'category', 'total'][grouping(user_city, product_cat) + 1] AS grain,
    user_city, product_cat, count(*) AS n_purchases, count(DISTINCT user_id) AS n_buyers,
    coalesce(sum(price) FILTER ({HAS_VALID_PRICE}), 0) AS revenue
FROM feed_events WHERE action_type = 'ACHAT'
GROUP BY CUBE (user_city, product_cat) HAVING count(*) > 0
"""

SELLER_SCORECARD_SQL = f"""
SELECT seller_id, count(DISTINCT product_id) AS n_products, count(DISTINCT user_id) AS n_users,
    count(*) FILTER (action_type = 'VUES') AS n_views,
    count(*) FILTER (action_type = 'AIME') AS n_likes,
    count(*) FILTER (action_type = 'ACHAT') AS n_purchases,
    coalesce(sum(price) FILTER (action_type = 'ACHAT' AND {HAS_VALID_PRICE}), 0) AS revenue,
    n_purchases / nullif(n_views, 0) AS conversion
FROM feed_events WHERE seller_id IS NOT NULL GROUP BY seller_id
"""

COMPETING_OFFERS_SQL = f"""
WITH offers AS (
    SELECT product_id, seller_id, price AS last_price FROM feed_events
    WHERE product_id IS NOT NULL AND seller_id IS NOT NULL AND event_time IS NOT NULL AND {HAS_VALID_PRICE}
    QUALIFY row_number() OVER (
        PARTITION BY product_id, seller_id ORDER BY event_time DESC, delivery_id DESC) = 1)
SELECT *, min(last_price) OVER (PARTITION BY product_id) AS best_price,
    (rank() OVER (PARTITION BY product_id ORDER BY last_price))::INT AS price_rank,
    count(*) OVER (PARTITION BY product_id) AS n_sellers
FROM offers QUALIFY n_sellers >= 2
"""

PRICE_DROP_ALERTS_SQL = f"""
WITH {FEED_CTE},
priced AS (SELECT * FROM feed WHERE event_time IS NOT NULL AND {HAS_VALID_PRICE}),
prices AS (
    SELECT product_id, last(price ORDER BY event_time, delivery_id) AS current_price
    FROM priced GROUP BY ALL),
likes AS (
    SELECT user_id, product_id, max(event_time) AS liked_at,
        last(price ORDER BY event_time, delivery_id) AS liked_price
    FROM priced WHERE action_type = 'AIME' AND user_id IS NOT NULL GROUP BY ALL)
SELECT * FROM likes JOIN prices USING (product_id)
ANTI JOIN (FROM feed WHERE action_type = 'ACHAT') USING (user_id, product_id)
WHERE current_price < liked_price
"""

PURCHASE_FUNNEL_SQL = f"""
WITH timed AS (SELECT * FROM feed_events WHERE {IS_INTERACTION} AND event_time IS NOT NULL),
entries AS (
    SELECT user_id, product_id, product_cat, event_time AS entered
    FROM timed WHERE action_type = 'VUES'
    QUALIFY row_number() OVER (
        PARTITION BY user_id, product_id ORDER BY event_time, delivery_id) = 1),
pairs AS (
    SELECT user_id, product_id, e.product_cat,
        min(event_time) FILTER (action_type = 'AIME') AS liked,
        max(event_time) FILTER (action_type = 'ACHAT') AS bought
    FROM entries e JOIN timed USING (user_id, product_id) WHERE event_time >= entered GROUP BY ALL)
SELECT product_cat, count(*) AS n_viewed, count(liked) AS n_liked,
    count(*) FILTER (bought >= liked) AS n_liked_bought, count(bought) AS n_bought
FROM pairs GROUP BY product_cat
"""

ACTION_TRANSITIONS_SQL = f"""
WITH steps AS (
    SELECT lag(action_type) OVER timeline AS from_action, action_type AS to_action,
        product_id = lag(product_id) OVER timeline AS same_product
    FROM feed_events WHERE {IS_INTERACTION} AND event_time IS NOT NULL
    WINDOW timeline AS (PARTITION BY user_id ORDER BY event_time, delivery_id))
SELECT from_action, to_action, same_product, count(*) AS n_transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_action) AS share
FROM steps WHERE from_action IS NOT NULL GROUP BY from_action, to_action, same_product
"""

RETENTION_COHORTS_SQL = f"""
WITH {FEED_CTE},
active AS (
    SELECT DISTINCT user_id, event_time::DATE AS day
    FROM feed WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
members AS (
    SELECT user_id, min(day) AS cohort_day, count(*) OVER (PARTITION BY min(day)) AS cohort_size
    FROM active GROUP BY user_id)
SELECT cohort_day, (day - cohort_day)::INT AS days_since, count(*) AS n_active, cohort_size,
    count(*) / cohort_size AS retention
FROM active JOIN members USING (user_id) GROUP BY cohort_day, day, cohort_size
"""
