"""Streaming heavy-hitter detection with a fixed number of counters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when, zeroifnull

from marketgraph.balanced.skew import top_per_group
from marketgraph.functions.events import all_not_null
from marketgraph.operators.graph import VERTEX_FIELDS
from marketgraph.storage.folder import Folder
from marketgraph.streaming.carried import StatefulJob, HighWaterMark, StepResult


class VertexHeavyHitters(StatefulJob):
    """Finds users, products and sellers that account for at least ``share`` of their column's values.

    The state is a Misra-Gries summary per vertex type, merged with each batch's exact counts
    (Agarwal et al., "Mergeable summaries", 2012). Counts are underestimated by at most
    ``total / counters``, so IDs within that error bound of the threshold are also reported. A row
    with a null ID holds the total for its type.
    """

    columns = ("user_id", "product_id", "seller_id")

    def __init__(
        self, folder: Folder, share: float = 0.005, counters: int = 1_000
    ) -> None:
        if share * counters <= 1:
            raise ValueError("too few counters to tell that share from none")
        super().__init__(
            folder, "type string, id string, weight bigint, n_events bigint"
        )
        self._share = share
        self._counters = counters

    def step(
        self, state: DataFrame, batch: DataFrame, high_water_mark: HighWaterMark
    ) -> StepResult:
        id_cols = [
            col(id_field).alias(kind) for kind, (id_field, _) in VERTEX_FIELDS.items()
        ]
        occurrences = (
            batch.unpivot([], id_cols, "type", "id")
            .filter(all_not_null("id"))
            .withColumns({"weight": lit(1), "n_events": lit(1)})
        )
        sums = F.sum("weight").alias("weight"), F.sum("n_events").alias("n_events")
        totals = (
            occurrences.unionByName(state.filter(~all_not_null("id")))
            .groupBy("type")
            .agg(*sums)
        )
        merged = (
            occurrences.unionByName(state.filter(all_not_null("id")))
            .groupBy("type", "id")
            .agg(*sums)
        )

        # Subtract the k-th largest weight from every counter; n_events keeps the observed count.
        top_k = top_per_group(merged, ["type"], [desc("weight"), "id"], self._counters)
        kth_weight = F.max(when(col("position") == self._counters, col("weight")))
        reduced_weight = col("weight") - zeroifnull(
            kth_weight.over(Window.partitionBy("type"))
        )
        summary = top_k.withColumn("weight", reduced_weight).filter(col("weight") > 0)
        return StepResult(summary.unionByName(totals, allowMissingColumns=True))

    def result(self) -> DataFrame:
        n_total = F.max("n_events").over(Window.partitionBy("type"))
        scaled_share = self._share * self._counters
        is_heavy_hitter = col("n_events") * self._counters >= col("n_total") * (
            scaled_share - 1
        )
        return (
            self.state()
            .withColumn("n_total", n_total)
            .filter(all_not_null("id") & is_heavy_hitter)
            .select("type", "id", "n_total", col("n_events").alias("approx_events"))
        )
