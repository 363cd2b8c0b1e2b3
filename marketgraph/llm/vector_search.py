"""Exact top-k inner product search, with pruning based on segment means and deviations.

Queries are hash-partitioned into blocks and candidates into shards, and each task processes one
tile (a block-shard pair) at a time. Neither side is broadcast, so both may be of any size. Within a
tile, bounds from progressively finer segment statistics prune most pairs, and only the remaining
pairs are scored. Each tile returns its top ``k`` per query, and the results are merged.

Once there are enough tiles for all cores, tiles grow as far as memory allows. A larger tile means
fewer copies of each vector in the shuffle, and a higher score threshold, which prunes more pairs.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
    zeroifnull,
)

from marketgraph.balanced.skew import top_per_group
from marketgraph.llm.kernels.arrays import index_in
from marketgraph.llm.kernels.segment_search import top_k_matches
from marketgraph.llm.steps import gather, checkpoint_to_storage
from marketgraph.llm.tasks import Batches, iter_group_batches, map_batches

# Per-tile limits: the number of queries, and the number of vector components on either side.
BLOCK_QUERIES = 65_536
SHARD_COMPONENTS = 4_000_000

_LEAST_SHARD_COMPONENTS = 500_000
_QUERIES_AT_A_TIME = 4_096


class VectorTableSize(NamedTuple):
    """The size of a table of vectors. An id counts as one component."""

    n_vectors: int
    n_components: int


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` as floor(scale * x), returning vec_id and an integer ``vector``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def find_top_k_matches(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` by inner product: query_id, rank (1-based), vec_id and score.

    Both inputs have vec_id and an integer ``vector``. A query never matches its own vec_id, ties
    are broken by the smaller vec_id, and fewer than ``k`` candidates yield fewer rows.

    Rows with a null id, vector or component are dropped. Duplicate vec_ids keep the smallest
    vector. Shorter or empty vectors are zero-padded, and scores saturate at the limits of the
    64-bit range. Other columns are ignored. If either input is empty, the result is empty.
    """
    queries = checkpoint_to_storage(_deduplicate_valid_vectors(queries))
    candidates = checkpoint_to_storage(_deduplicate_valid_vectors(candidates))
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_blocks, n_shards = compute_tile_grid(
        _get_table_size(queries), _get_table_size(candidates), n_cores
    )

    def hash_bucket(n_buckets: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(n_buckets))

    def explode_buckets(n_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(n_buckets - 1)))

    tiled_queries = queries.select(
        "*", lit(True), hash_bucket(n_blocks), explode_buckets(n_shards)
    )
    tiled_candidates = candidates.select(
        "*", lit(False), explode_buckets(n_blocks), hash_bucket(n_shards)
    )
    tiled_vectors = tiled_queries.union(tiled_candidates).toDF(
        "vec_id", "vector", "is_query", "block", "shard"
    )
    tiles = gather(tiled_vectors, "block", "shard", order=["vec_id"])
    tile_matches = map_batches(
        tiles, partial(_search_tiles, k), "query_id long, vec_id long, score long"
    )
    top_matches = top_per_group(
        tile_matches, ["query_id"], [desc("score"), "vec_id"], k
    )
    return top_matches.select(
        "query_id", col("position").alias("rank"), "vec_id", "score"
    )


def compute_tile_grid(
    query_size: VectorTableSize, candidate_size: VectorTableSize, n_cores: int
) -> tuple[int, int]:
    """Return the smallest block and shard counts whose tiles fit in memory and occupy the cores."""
    blocks_for_memory = query_size.n_components / SHARD_COMPONENTS
    n_blocks = math.ceil(
        max(1, query_size.n_vectors / BLOCK_QUERIES, blocks_for_memory)
    )
    shards_for_cores = min(
        n_cores / n_blocks, candidate_size.n_components / _LEAST_SHARD_COMPONENTS
    )
    return n_blocks, math.ceil(
        max(1, shards_for_cores, candidate_size.n_components / SHARD_COMPONENTS)
    )


def _get_table_size(vectors: DataFrame) -> VectorTableSize:
    return VectorTableSize(
        *vectors.agg(count("*"), zeroifnull(F.sum(size("vector") + 1))).first()
    )


def _deduplicate_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep one null-free vector per id. Duplicates are combined map-side, so none skews a tile."""
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid = typed.dropna().filter(size(array_compact("vector")) == size("vector"))
    return valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _search_tiles(k: int, batches: Batches) -> Batches:
    for tile in iter_group_batches(batches, "block", "shard"):
        query_ids, queries = _to_padded_matrix(tile.filter(tile["is_query"]))
        candidate_ids, candidates = _to_padded_matrix(
            tile.filter(pc.invert(tile["is_query"]))
        )
        if len(query_ids) and len(candidate_ids):
            width = max(queries.shape[1], candidates.shape[1])
            queries, candidates = (
                np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))
                for matrix in (queries, candidates)
            )
            self_indices = index_in(query_ids, candidate_ids)
            for start in range(0, len(query_ids), _QUERIES_AT_A_TIME):
                query_slice = slice(start, start + _QUERIES_AT_A_TIME)
                matches = top_k_matches(
                    queries[query_slice], candidates, self_indices[query_slice], k
                )
                columns = [
                    query_ids[query_slice][matches.queries],
                    candidate_ids[matches.candidates],
                    matches.scores,
                ]
                yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _to_padded_matrix(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row ids and a matrix of their vectors, zero-padded to a common width."""
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    matrix = np.zeros((len(rows), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        rows["vector"].flatten().to_numpy()
    )
    return rows["vec_id"].to_numpy(), matrix
