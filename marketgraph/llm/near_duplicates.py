"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

Two documents are linked if the probability Jaccard similarity of their weighted word shingles meets
the threshold. This equals ordinary Jaccard similarity when no shingle repeats within a text. Each
connected component of the links is a duplicate cluster.

1. Compute a sketch for each document, with one byte per register.
2. Group documents that share a band of registers, and keep pairs whose full sketches are similar
   enough. Their connected components are the candidate clusters.
3. Group the texts by candidate cluster once, and link them by exact similarity.

Boilerplate shared by many documents can fill a band or cluster with dissimilar texts. To avoid
comparing all pairs, such groups are split by their rarest shingles, which loses no links.

Only texts in candidate clusters are compared. With the default settings, the false negative rate
is about 1 in 10,000 at the threshold and far lower above it. There are no false positives.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    lit,
    make_valid_utf8,
    struct,
    substring,
    xxhash64,
)

from marketgraph.algorithms.components import components, connected_components
from marketgraph.balanced.skew import skew_join, with_group_size
from marketgraph.llm.kernels.arrays import binary_column, flatten_binary, segment_ids
from marketgraph.llm.kernels.shingles import (
    JaccardMatcher,
    Shingles,
    shingles_of,
    compute_sketches,
)
from marketgraph.llm.linking import spanning_links
from marketgraph.llm.steps import look_up, checkpoint_to_storage
from marketgraph.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    slice_by_bytes,
    text_or_empty,
)

# Keep candidate pairs whose estimate is at most this many standard errors below the threshold.
_STANDARD_ERRORS = 4.2

_EPSILON = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, similarity threshold and LSH parameters for near-duplicate detection."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_registers: int = 5

    @property
    def registers(self) -> int:
        """The number of one-byte registers in a sketch."""
        return self.bands * self.band_registers

    def sketch(self, texts: list[str]) -> pa.Array:
        """Compute the ProbMinHash sketch of each text."""
        matrix = compute_sketches(
            shingles_of(texts, self.shingle_words), self.registers
        )
        return binary_column(matrix.ravel(), np.arange(len(texts) + 1) * self.registers)

    def list_shingles(self, batches: Batches) -> Batches:
        """Explode (id, text) rows into shingles: id, key and share of the text's total weight."""
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                shingles = shingles_of(
                    batch["text"][rows].to_pylist(), self.shingle_words
                )
                text_idx = segment_ids(shingles.counts)
                shares = (
                    shingles.weights / np.bincount(text_idx, shingles.weights)[text_idx]
                )
                columns = [
                    batch["id"][rows].take(text_idx),
                    shingles.keys.view(np.int64),
                    shares,
                ]
                yield pa.record_batch(columns, ["id", "key", "share"])

    def by_sketches(
        self, sketches: pa.Array
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a high-recall approximate matcher that may accept pairs below the threshold."""
        matrix = flatten_binary(sketches)[0].reshape(len(sketches), -1)
        expected = self.threshold * self.registers
        min_matches = expected - _STANDARD_ERRORS * math.sqrt(
            expected * (1 - self.threshold)
        )
        return (
            lambda query, candidates: (matrix[candidates] == matrix[query]).sum(
                1, np.uint16
            )
            >= min_matches
        )

    def by_texts(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a matcher that checks exact probability Jaccard against the threshold."""
        shingle_size = self.shingle_words
        shingle_batches = [
            shingles_of(texts[rows].to_pylist(), shingle_size)
            for rows in slice_by_bytes(texts)
        ]
        matcher = JaccardMatcher(Shingles(*map(np.concatenate, zip(*shingle_batches))))
        return lambda query, candidates: matcher.reach(
            query, candidates, self.threshold
        )


def find_duplicate_clusters(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, class_id (the cluster's minimum id), class_size and kept for each input row.

    Texts are lowercased and split on whitespace. A text shorter than a shingle counts as one
    shingle, so null, empty and blank texts form one cluster. Long texts are not truncated. Rows
    sharing a doc_id are treated as one document and get the same result. Rows with a null id are
    excluded from matching and kept, with a null class_id. Other columns are ignored. Empty input
    returns no rows. Words over a million characters are split every million characters.
    """
    ids = docs.select(col("doc_id").cast("long"))
    clustered = look_up(ids, _cluster_linked_docs(docs, likeness), "doc_id", "left")
    class_id = coalesce("class_id", "doc_id")
    return clustered.select(
        "doc_id",
        class_id.alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        class_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_duplicate_clusters` marks as kept, with all columns."""
    duplicate_ids = (
        _cluster_linked_docs(docs, likeness)
        .filter("doc_id != class_id")
        .select("doc_id")
    )
    keyed_docs = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    return look_up(keyed_docs, duplicate_ids, "doc_id", "left_anti").select("row.*")


def _cluster_linked_docs(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return doc_id, class_id and class_size for documents with at least one near duplicate."""
    text = make_valid_utf8(text_or_empty())
    texts = (
        docs.select(col("doc_id").cast("long"), text)
        .toDF("id", "text")
        .dropna(subset="id")
    )
    regroup = partial(_prefix_groups, texts, likeness)
    candidates = spanning_links(
        _band_collisions(texts, likeness), likeness.by_sketches, regroup
    )
    members = look_up(texts.toDF("id", "payload"), _component_groups(candidates), "id")
    links = spanning_links(members, likeness.by_texts, regroup)
    return checkpoint_to_storage(
        components(links, links.count()).toDF("doc_id", "class_id", "class_size")
    )


def _band_collisions(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each sketch once per LSH bucket that it shares with another sketch."""
    sketch = map_texts(texts, likeness.sketch, pa.binary())
    sketches = checkpoint_to_storage(texts.select("id", sketch.alias("payload")))
    band_size = likeness.band_registers
    band_hashes = [
        xxhash64(lit(band), substring("payload", band * band_size + 1, band_size))
        for band in range(likeness.bands)
    ]
    banded = sketches.select(explode(array(*band_hashes)).alias("group"), "id")
    collisions = banded.groupBy("group").count().filter("count > 1")
    # Most buckets hold a single document, so filter them out before joining the sketches.
    return skew_join(banded, collisions, "group", "left_semi").join(sketches, "id")


def _component_groups(links: DataFrame) -> DataFrame:
    return connected_components(links, links.count()).toDF("id", "group")


def _prefix_groups(
    texts: DataFrame, likeness: SimilarityConfig, ids: DataFrame
) -> DataFrame:
    """Group the documents in ``ids`` by exact prefix filtering (Xiao et al., WWW 2008).

    Accumulate each text's normalised shingle weights from most to least common. At threshold t,
    the shingles shared by two near duplicates make up at least t of each text's weight, and at
    least 2t / (1 + t) of one. The cumulative weights reach these bounds by the rarest shared
    shingle, so shingles below the bounds can be skipped without losing links.
    """
    selected_texts = look_up(texts, ids, "id", "left_semi")
    shingles = map_batches(
        selected_texts, likeness.list_shingles, "id long, key long, share double"
    )
    shared_shingles = with_group_size(
        checkpoint_to_storage(shingles), "key", "n_holders"
    ).filter("n_holders > 1")
    cum_weight = F.sum("share").over(
        Window.partitionBy("id").orderBy(desc("n_holders"), "key")
    )
    min_weight = likeness.threshold - _EPSILON
    prefixes = checkpoint_to_storage(
        shared_shingles.withColumn("reach", cum_weight).filter(
            col("reach") >= min_weight
        )
    )
    representatives = (
        prefixes.filter(col("reach") >= 2 * min_weight / (1 + min_weight))
        .groupBy("key")
        .min("id")
    )
    links = (
        skew_join(prefixes.select("key", "id"), representatives, "key")
        .drop("key")
        .toDF("a", "b")
    )
    return _component_groups(checkpoint_to_storage(links.filter("a != b").distinct()))
