"""Model training and inference on the event history."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketgraph.models import (
    anomalies,
    collusion,
    forecast,
    listings,
    propensity,
    recommendations,
    segments,
)
from marketgraph.sources.tables import feed_events, price_bands

# By default, predictive models train only on events before this timestamp.
DEFAULT_CUTOFF = datetime(2026, 3, 13, tzinfo=timezone.utc)


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten new products to each user based on their views, likes and purchases.

    Trains only on events before ``cutoff``, holding out later events for evaluation. Each row has a
    ``position`` and a ``score``.
    """
    training_events = feed_events(spark, data_dir).filter(
        col("event_time") < lit(cutoff)
    )
    return recommendations.recommend(training_events)


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict which newly viewed or liked products a user will buy.

    One row per user-product pair first seen at or after ``cutoff``, with the predicted
    ``probability`` and the ground-truth label ``bought`` for evaluation.
    """
    return propensity.predict_purchase_propensity(feed_events(spark, data_dir), cutoff)


def forecast_action_counts(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast hourly views, likes and purchases three days ahead.

    One row per action and hour starting at ``cutoff``, with the ``forecast`` and the actual count
    ``n_events``.
    """
    return forecast.forecast_action_counts(feed_events(spark, data_dir), cutoff)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by category affinity.

    One row per user, with their ``segment`` and the number of events used to assign it.
    """
    return segments.segment_users(
        feed_events(spark, data_dir), price_bands(spark, data_dir)
    )


def estimate_fair_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fair prices from comparable listings to detect underpricing and data entry errors.

    One row per product, with its latest ``price`` and a ``fair_price`` estimated without using the
    product's own prices.
    """
    return listings.fair_prices(
        feed_events(spark, data_dir), price_bands(spark, data_dir)
    )


def infer_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its sellers, audience and prices.

    ``predicted_cat`` ignores the product's own labels. Use it to impute a missing ``known_cat`` or
    to flag a possible labelling error when the two differ.
    """
    return listings.infer_categories(
        feed_events(spark, data_dir), price_bands(spark, data_dir)
    )


def unusual_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a behavioural anomaly score for each user and seller.

    One row per account. A ``score`` above about 6 warrants review, and ``reason`` names the most
    anomalous feature, such as ``peak_minute`` for a crawler.
    """
    return anomalies.score_account_anomalies(feed_events(spark, data_dir))


def collusion_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect groups of accounts that coordinate likes and purchases of the same products.

    These rings inflate listing popularity. One row per member, with the ring, the member's linked
    accounts and their period of shared activity.
    """
    return collusion.collusion_rings(feed_events(spark, data_dir))
