"""Detect collusion rings: accounts that like and buy the same products at the same time.

Shared products alone do not imply collusion. Two accounts are in lockstep on a product if their
first likes or purchases of it are close in time. They are linked if that holds for several products.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    count,
    explode,
    greatest,
    least,
    struct,
    unix_micros,
)

from marketgraph.algorithms.components import components
from marketgraph.algorithms.network import both_ways
from marketgraph.balanced import overlap
from marketgraph.balanced.skew import multiplying_join, skew_join, tiled_self_join
from marketgraph.functions.events import is_action
from marketgraph.functions.times import HOUR, MICROS_PER_SECOND, time_bucket
from marketgraph.operators.journeys import filter_timestamped_interactions
from marketgraph.schema import LIKE, PURCHASE
from marketgraph.storage.scratch import materialize


def collusion_rings(
    events: DataFrame,
    within_seconds: int = 3 * HOUR,
    min_products: int = 4,
    min_members: int = 3,
) -> DataFrame:
    """Return one row per member of a ring, a connected component of at least ``min_members`` users.

    The ring id is its smallest user id. ``n_accomplices`` is the member's degree, ``n_products``
    is the highest product count among its edges, and ``first_at`` and ``last_at`` give the time
    range of its lockstep activity.
    """
    first_engagements = materialize(
        filter_timestamped_interactions(events)
        .filter(is_action(LIKE, PURCHASE))
        .groupBy(col("user_id").alias("owner"), col("product_id").alias("token"))
        .agg(F.min("event_time").alias("at"))
    )
    edges = materialize(
        _find_lockstep_pairs(first_engagements, within_seconds, min_products)
    )
    member_stats = (
        both_ways(edges)
        .groupBy("id")
        .agg(
            count("*").alias("n_accomplices"),
            F.max("n_products").alias("n_products"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )
    return (
        components(edges)
        .filter(col("component_size") >= min_members)
        .join(member_stats, "id")
        .select("component_id", "component_size", *member_stats.columns)
        .withColumnsRenamed(
            {"component_id": "ring_id", "component_size": "ring_size", "id": "user_id"}
        )
    )


def _find_lockstep_pairs(
    first_engagements: DataFrame, within_seconds: int, min_products: int
) -> DataFrame:
    """Find the account pairs (a, b) that are in lockstep on at least ``min_products`` products.

    Uses prefix filtering: the least popular of those products is in neither account's suffix, so
    candidates are joined only on prefix products, which avoids pairing accounts on bestsellers.
    Each engagement is assigned to its own time bucket and the next, so that two engagements in
    lockstep always share a bucket.
    """
    marked_tokens = overlap.mark_suffix_tokens(first_engagements, min_products)
    bucket = time_bucket("at", within_seconds)
    bucketed_prefixes = (
        marked_tokens.filter(~col("in_tail"))
        .withColumn("slot", explode(array(bucket, bucket + 1)))
        .withColumn("place", struct("token", "slot"))
    )
    prefix_matches = tiled_self_join(
        bucketed_prefixes,
        "place",
        "profile",
        overlap.overlap_upper_bound() >= min_products,
    )
    # Order each pair so that the less active account's products are looked up in the other's.
    by_size = array_sort(
        array(*(struct(f"{side}.size", f"{side}.owner") for side in "ab"))
    )
    candidate_pairs = (
        prefix_matches.select(by_size[0]["owner"], by_size[1]["owner"])
        .toDF("a", "b")
        .distinct()
    )

    engagement_times = marked_tokens.select("owner", "token", "at")
    products_a = multiplying_join(
        candidate_pairs, engagement_times.toDF("a", "token", "at_a"), ["a"]
    )
    shared_products = skew_join(
        products_a, engagement_times.toDF("b", "token", "at_b"), ["b", "token"]
    )
    gap_micros = F.abs(unix_micros("at_a") - unix_micros("at_b"))
    return (
        shared_products.filter(gap_micros <= within_seconds * MICROS_PER_SECOND)
        .groupBy("a", "b")
        .agg(
            count("*").alias("n_products"),
            F.min(least("at_a", "at_b")).alias("first_at"),
            F.max(greatest("at_a", "at_b")).alias("last_at"),
        )
        .filter(col("n_products") >= min_products)
    )
