"""Community detection by label propagation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from marketgraph.algorithms.network import Network
from marketgraph.balanced.skew import with_group_size
from marketgraph.storage.scratch import checkpoint


def label_propagation(network: Network, steps: int = 5) -> DataFrame:
    """Return each vertex's ``community_id`` and the size of that community.

    Each vertex starts with its own id as its label. In each step, every vertex adopts the most
    frequent label among its neighbours and itself. Ties go to the highest label.
    """
    labels = network.vertices.withColumn("community_id", col("id"))
    top_label = F.max(struct("count", "community_id"))["community_id"].alias(
        "community_id"
    )
    degree = (F.sum("count") - 1).alias("degree")
    for _ in range(steps):
        votes = labels.drop("degree").unionByName(network.send(labels))
        label_counts = votes.groupBy("id", "community_id").count()
        labels = checkpoint(label_counts.groupBy("id").agg(top_label, degree))
    labels_with_size = with_group_size(labels, "community_id", "community_size")
    return labels_with_size.select("id", "community_id", "community_size")
