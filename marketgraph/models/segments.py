"""Cluster users by the product categories they interact with."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    from_json,
    lit,
    struct,
    to_json,
    transform,
    unwrap_udt,
)
from pyspark.sql.types import StructType

from marketgraph.balanced.running import with_row_number
from marketgraph.balanced.skew import skew_join
from marketgraph.functions.events import is_action, all_not_null
from marketgraph.schema import ACTIONS
from marketgraph.storage.scratch import materialize


def segment_users(
    events: DataFrame, bands: DataFrame, n_segments: int = 8, n_init: int = 2
) -> DataFrame:
    """Assign each user a ``segment`` by k-means on their share of events in each known category.

    Feature vectors are sparse, so there may be any number of categories. K-means can converge to a
    poor local optimum, so the lowest-cost model of ``n_init`` differently seeded fits is used.
    """
    categories = with_row_number(
        bands.select("product_cat"), [], ["product_cat"], "number"
    )
    user_events = events.filter(is_action(*ACTIONS) & all_not_null("user_id"))
    counts = skew_join(
        user_events.groupBy("user_id", "product_cat").count(), categories, "product_cat"
    )
    entries = array_sort(
        collect_list(struct((col("number") - 1).alias("index"), "count"))
    )
    shares = transform("entries.count", lambda count: count / col("n_events"))
    profiles = materialize(
        counts.groupBy("user_id")
        .agg(F.sum("count").alias("n_events"), entries.alias("entries"))
        .withColumn(
            "features", _sparse_vector(bands.count(), col("entries.index"), shares)
        )
        .drop("entries")
    )
    # Spark's k-means needs at least two distinct points.
    point = unwrap_udt("features")
    if not profiles.agg(F.min(point) != F.max(point)).first()[0]:
        return profiles.select("user_id", "n_events", lit(0).alias("segment"))

    kmeans = KMeans(k=n_segments, maxIter=50, tol=1e-3, predictionCol="segment")
    models = (kmeans.setSeed(seed).fit(profiles) for seed in range(n_init))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles).select("user_id", "n_events", "segment")


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector (VectorUDT type 0) via JSON, as Spark has no SQL function for it."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector_struct = struct(
        *(value.alias(name) for name, value in fields.items())
    ).alias("vector")
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector_struct)), schema)["vector"]
