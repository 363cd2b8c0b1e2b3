"""Hash-bucketed arc storage for traversals whose frontier is usually a small part of the graph."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, pmod, when

from marketgraph.algorithms import network
from marketgraph.balanced.skew import skew_join
from marketgraph.storage.formats import PARQUET
from marketgraph.storage.scratch import create_scratch_folder

# Beyond this cap, buckets grow instead. A frontier's bucket ids are used as a partition filter.
_MAX_BUCKETS = 1_024

_BY_BUCKET = PARQUET.partitioned_by("bucket")


@dataclass(frozen=True)
class ObservedFrontier:
    """A DataFrame whose row count and frontier buckets are observed while it is written."""

    rows: DataFrame
    _observation: Observation

    def buckets(self) -> list[int]:
        """Return the frontier's bucket ids, or an empty list if the frontier is empty."""
        return self._observation.get["buckets"]

    def n_rows(self) -> int:
        """Return the total row count."""
        return self._observation.get["n_rows"]


class BucketedArcs:
    """A scratch table of arcs (id, neighbour, ...), partitioned by a hash of ``id``.

    A hub's bucket spans several files, each read by a separate task.
    """

    def __init__(self, arcs: DataFrame, n_arcs: int) -> None:
        n_buckets = min(max(1, math.ceil(n_arcs / network.MIN_TASK_ARCS)), _MAX_BUCKETS)
        self._bucket = pmod(F.hash("id"), lit(n_buckets))
        self._folder = create_scratch_folder(arcs.sparkSession, "arcs")
        path = (self._folder / "arcs").path
        bucketed = arcs.withColumn("bucket", self._bucket)
        _BY_BUCKET.write(bucketed, path)
        self._arcs = _BY_BUCKET.read(arcs.sparkSession, bucketed.schema, [path])

    def watch(self, vertices: DataFrame, is_frontier: Column) -> ObservedFrontier:
        """Attach an observation that collects frontier buckets on write, avoiding an extra scan."""
        observation = Observation()
        buckets = collect_set(when(is_frontier, self._bucket)).alias("buckets")
        n_rows = count("*").alias("n_rows")
        return ObservedFrontier(
            vertices.observe(observation, buckets, n_rows), observation
        )

    def leaving(self, frontier: DataFrame, buckets: list[int]) -> DataFrame:
        """Join the frontier to its outgoing arcs on ``id``, reading only the given buckets."""
        pruned_arcs = self._arcs.filter(col("bucket").isin(buckets)).drop("bucket")
        return skew_join(pruned_arcs, frontier, "id")

    def remove(self) -> None:
        """Delete the table."""
        self._folder.remove()
