"""Score how far each account's behaviour deviates from other accounts of the same type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    stack,
    struct,
)

from marketgraph.functions.events import is_action, has_valid_price, all_not_null
from marketgraph.functions.times import HOUR, MINUTE, time_bucket
from marketgraph.schema import ACTIONS, LIKE, PURCHASE, SELLER, USER
from marketgraph.storage.scratch import materialize

# Log-scaled counts and ratios. Only high values are anomalous.
_MAGNITUDE_FEATURES = (
    "volume",
    "peak_minute",
    "peak_hour",
    "products",
    "events_per_product",
    "partners",
)
# Fractions of the account's events. Both high and low values are anomalous.
_RATIO_FEATURES = ("likes", "purchases", "faulty")

# The 90th percentile of a normal distribution lies this many standard deviations above its median.
_P90_Z_SCORE = 1.2816
_MIN_LOG_SPREAD = 0.2
_PERCENTILE_ACCURACY = 100_000


def score_account_anomalies(events: DataFrame) -> DataFrame:
    """Return an anomaly ``score`` per user and seller, with the most extreme feature as ``reason``.

    The baseline is each feature's median and spread among accounts of the same type, both of which
    are robust to outliers. The score is the L2 norm of the robust z-scores, so a typical account
    scores below about 4.
    """
    accounts = materialize(_build_account_features(events))
    quantiles = (
        percentile_approx(feature, [0.5, 0.9], _PERCENTILE_ACCURACY).alias(
            f"usual_{feature}"
        )
        for feature in (*_MAGNITUDE_FEATURES, *_RATIO_FEATURES)
    )
    # Small enough to broadcast: one row for users and one for sellers.
    baselines = broadcast(accounts.groupBy("type").agg(*quantiles))

    z_scores = {
        feature: _deviation_score(feature)
        for feature in (*_MAGNITUDE_FEATURES, *_RATIO_FEATURES)
    }
    labelled_scores = (
        struct(z.alias("z"), lit(name).alias("trait")) for name, z in z_scores.items()
    )
    return accounts.join(baselines, "type").select(
        "type",
        "id",
        "n_events",
        sqrt(sum(z**2 for z in z_scores.values())).alias("score"),
        greatest(*labelled_scores)["trait"].alias("reason"),
    )


def _deviation_score(feature: str) -> Column:
    median = col(f"usual_{feature}")[0]
    p90 = col(f"usual_{feature}")[1]
    spread = (p90 - median) / _P90_Z_SCORE
    deviation = col(feature) - median
    if feature in _MAGNITUDE_FEATURES:
        return greatest(deviation / greatest(spread, lit(_MIN_LOG_SPREAD)), lit(0.0))
    # A ratio over few events is noisy, so widen the spread by its sampling variance.
    return F.abs(deviation) / sqrt(spread**2 + 0.25 / col("n_events"))


def _build_account_features(events: DataFrame) -> DataFrame:
    """Compute per-account features. Distinct counts run in two stages, mitigating hot-key skew."""
    roles = stack(
        lit(2), lit(USER), "user_id", "seller_id", lit(SELLER), "seller_id", "user_id"
    )
    account_events = events.select(roles.alias("type", "id", "partner"), "*").filter(
        all_not_null("id")
    )
    is_valid = (
        is_action(*ACTIONS)
        & has_valid_price()
        & all_not_null("event_time", "product_id")
    )
    n_events = count("*")
    n_products = count_distinct("product_id")
    activity_features = account_events.groupBy("type", "id").agg(
        n_events.alias("n_events"),
        log(n_events).alias("volume"),
        log1p(n_products).alias("products"),
        log(n_events / greatest(n_products, lit(1))).alias("events_per_product"),
        log1p(count_distinct("partner")).alias("partners"),
        (count_if(is_action(LIKE)) / n_events).alias("likes"),
        (count_if(is_action(PURCHASE)) / n_events).alias("purchases"),
        (1 - count_if(is_valid) / n_events).alias("faulty"),
    )
    hour = time_bucket("event_time", HOUR).alias("hour")
    minute = time_bucket("event_time", MINUTE)
    peak_rates = (
        account_events.groupBy("type", "id", hour, minute)
        .agg(count("event_time").alias("in_minute"))
        .groupBy("type", "id", "hour")
        .agg(F.max("in_minute").alias("in_minute"), F.sum("in_minute").alias("in_hour"))
        .groupBy("type", "id")
        .agg(
            log1p(F.max("in_minute")).alias("peak_minute"),
            log1p(F.max("in_hour")).alias("peak_hour"),
        )
    )
    return activity_features.join(peak_rates, ["type", "id"])
