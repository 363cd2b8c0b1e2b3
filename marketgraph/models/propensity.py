"""Predict whether a user who has viewed or liked a product will buy it."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from marketgraph.balanced.skew import skew_join
from marketgraph.functions.events import is_action
from marketgraph.operators.journeys import filter_timestamped_interactions
from marketgraph.schema import LIKE, PURCHASE, VIEW
from marketgraph.storage.scratch import materialize

_USER_PRODUCT_KEYS = ["user_id", "product_id"]

# User and product purchase rates are smoothed with this many pseudo-observations at the base rate.
_PRIOR_PAIRS = 5


def predict_purchase_propensity(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the purchase ``probability`` of each pair first viewed or liked from ``cutoff`` on.

    A logistic regression is trained on the user-product pairs as of the cutoff, using their views,
    their likes, and the user and product purchase rates as features. Later purchases affect only
    ``bought``, the ground truth for evaluating the prediction.
    """
    before_cutoff = col("event_time") < lit(cutoff)
    pairs = (
        filter_timestamped_interactions(events)
        .groupBy(*_USER_PRODUCT_KEYS)
        .agg(
            bool_or(before_cutoff & is_action(VIEW, LIKE)).alias("in_training"),
            count_if(before_cutoff & is_action(VIEW)).alias("early_views"),
            count_if(before_cutoff & is_action(LIKE)).alias("early_likes"),
            bool_or(before_cutoff & is_action(PURCHASE)).cast("int").alias("label"),
            count_if(is_action(VIEW)).alias("views"),
            count_if(is_action(LIKE)).alias("likes"),
            bool_or(is_action(PURCHASE)).alias("bought"),
        )
    )
    pairs = materialize(pairs.filter(col("views") + col("likes") > 0))
    training_pairs = pairs.filter("in_training")
    n_training, n_bought = training_pairs.agg(
        count("*"), zeroifnull(F.sum("label"))
    ).first()
    base_rate = (n_bought + 1) / (n_training + 2)

    enriched_pairs = pairs
    for key in _USER_PRODUCT_KEYS:
        aggregates = count("*").alias(f"{key}_pairs"), F.sum("label").alias(
            f"{key}_bought"
        )
        enriched_pairs = skew_join(
            enriched_pairs, training_pairs.groupBy(key).agg(*aggregates), key, "left"
        )
    features = _feature_columns(base_rate)

    probability = lit(base_rate)
    if 0 < n_bought < n_training:
        examples = enriched_pairs.filter("in_training").select(
            "label", array_to_vector(array(*features)).alias("features")
        )
        model = LogisticRegression(regParam=1e-4, maxIter=25, tol=1e-4).fit(
            materialize(examples)
        )
        terms = (
            float(weight) * feature
            for weight, feature in zip(model.coefficients, features)
        )
        probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))

    probability = when(col("label") == 1, 1.0).otherwise(F.round(probability, 6))
    return enriched_pairs.filter(~col("in_training")).select(
        *_USER_PRODUCT_KEYS, probability.alias("probability"), "bought"
    )


def _feature_columns(base_rate: float) -> list[Column]:
    in_training = col("in_training")
    views = when(in_training, col("early_views")).otherwise(col("views"))
    likes = when(in_training, col("early_likes")).otherwise(col("likes"))

    def log_odds(key: str) -> Column:
        # Exclude each training pair from its own purchase rates to avoid target leakage.
        self_count = in_training.cast("int")
        n_pairs = zeroifnull(f"{key}_pairs") - self_count + _PRIOR_PAIRS
        n_bought = (
            zeroifnull(f"{key}_bought")
            - self_count * col("label")
            + _PRIOR_PAIRS * base_rate
        )
        return log(n_bought / (n_pairs - n_bought))

    return [
        log1p(views),
        log1p(likes),
        (likes > 0).cast("double"),
        *map(log_odds, _USER_PRODUCT_KEYS),
    ]
