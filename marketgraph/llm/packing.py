"""Best-fit packing of documents into training sequences (based on Ding et al., ICML 2024).

Documents are split only if they exceed the sequence capacity. Pieces are packed best-fit decreasing
across the whole corpus: longest first, each into the fullest sequence it fits. Pieces of equal
length fill sequences with equal free space identically, so the plan is computed from a histogram of
piece lengths. It consists of runs whose count is bounded by the capacity, regardless of corpus
size. Spark sorts the pieces in shards, and each piece's placement is looked up by its global rank.
"""

import math
from functools import lru_cache, partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    reduce,
    spark_partition_id,
    struct,
)

from marketgraph.llm.kernels.arrays import (
    binary_column,
    lengths_to_offsets,
    split_intervals,
)
from marketgraph.llm.kernels.tokens import TextEncoder, pack_ids
from marketgraph.llm.steps import checkpoint_to_storage
from marketgraph.llm.tasks import Batches, map_batches, slice_by_bytes, text_or_empty
from marketgraph.session import get_shuffle_partitions
from marketgraph.storage.scratch import release

SEQUENCE_TOKENS = 4096
END_ID = 1
SHARD_PIECES = 100_000

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_get_encoder = lru_cache(maxsize=1)(TextEncoder)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split every ``capacity`` tokens.

    Returns one row per piece: doc_id, piece (zero-based index), start (token offset in the
    document), length, and ids (little-endian uint32). A null or empty text yields a piece
    containing only the end id. Duplicate rows and rows with a null id are processed normally.
    Other columns are ignored.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    text = make_valid_utf8(text_or_empty()).cast("binary")
    texts = docs.select(col("doc_id").cast("long"), text.alias("text"))
    return map_batches(
        texts,
        partial(_chunk_batches, definition, capacity, pack_ids([end_id])),
        _PIECE_SCHEMA,
    )


def pack(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    Pieces of equal length are ordered by doc_id and piece. Other columns are shuffled with each
    piece, so drop ``ids`` first if only the placement is needed. Existing ``sequence_id`` and
    ``offset`` columns are overwritten. Empty input returns no rows.

    Placement is independent of input partitioning and of ``shard_pieces``, which only controls
    sort parallelism. Pieces that tie on length, doc_id and piece keep their input order.
    """
    unplaced = pieces.drop("sequence_id", "offset")
    pieces = checkpoint_to_storage(
        unplaced.withColumn("sequence_id", monotonically_increasing_id())
    )
    length_counts = dict(pieces.groupBy("length").count().collect())
    plan = _plan_packing(length_counts, capacity)

    n_shards = max(1, math.ceil(sum(length_counts.values()) / shard_pieces))
    n_partitions = min(n_shards, get_shuffle_partitions(pieces.sparkSession))
    sort_keys = desc("length"), "doc_id", "piece", "sequence_id"
    sorted_pieces = pieces.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    # Until placement, the two output columns temporarily hold the row id and sort partition id.
    index_cols = {
        "sequence_id": monotonically_increasing_id(),
        "offset": spark_partition_id(),
    }
    indexed = checkpoint_to_storage(sorted_pieces.withColumns(index_cols))
    release(pieces)

    shard_stats = (
        indexed.groupBy("offset").agg(F.min("sequence_id"), F.count("*")).drop("offset")
    )
    first_row_ids, shard_sizes = (
        np.array(sorted(shard_stats.collect()), np.int64).reshape(-1, 2).T
    )
    schema = indexed.withColumn("offset", col("sequence_id")).schema
    return map_batches(
        indexed,
        partial(_place, plan, first_row_ids, lengths_to_offsets(shard_sizes)),
        schema,
    )


def sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into sequence_id, ids, and per-piece doc_ids and lengths."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            reduce("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


class PlacementRun(NamedTuple):
    """A range of sequences filled in order with ``each`` equal-length pieces from ``offset``."""

    sequences: range
    each: int
    offset: int


class OpenSequences:
    """Open sequences indexed by free space, with a segment tree for best-fit lookup.

    Leaf ``r`` stores ``r`` if any sequence has exactly that much free space, and 0 otherwise. Each
    internal node stores the maximum of its children, so searches and updates are O(log capacity).
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._with_room: list[list[range]] = [[] for _ in range(capacity)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Reserve ``length`` tokens and return their sequence id and offset."""
        (run,) = self.place_many(length, 1)
        return run.sequences[0], run.offset

    def place_many(self, length: int, count: int) -> list[PlacementRun]:
        """Place ``count`` pieces of ``length`` tokens, each in its best-fit sequence."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit {self._capacity}"
            )
        runs = []
        while count:
            free_space = (
                self._least_room_for(length)
                if self._most_room[1] >= length
                else self._capacity
            )
            # A sequence remains the best fit as long as another piece fits in it.
            per_sequence = min(free_space // length, count)
            sequence_ids = self._take(free_space, count // per_sequence)
            if remaining_space := free_space - per_sequence * length:
                self._with_room[remaining_space].append(sequence_ids)
                self._update(remaining_space)
            runs.append(
                PlacementRun(sequence_ids, per_sequence, self._capacity - free_space)
            )
            count -= per_sequence * len(sequence_ids)
        return runs

    def _take(self, free_space: int, limit: int) -> range:
        """Take up to ``limit`` sequences with exactly ``free_space`` tokens left, in LIFO order."""
        if free_space == self._capacity:
            self._opened += limit
            return range(self._opened - limit, self._opened)
        latest_ids = self._with_room[free_space].pop()
        if remaining_ids := latest_ids[:-limit]:
            self._with_room[free_space].append(remaining_ids)
        self._update(free_space)
        return latest_ids[::-1][:limit]

    def _least_room_for(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._first_leaf

    def _update(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        max_free = free_space if self._with_room[free_space] else 0
        while node and self._most_room[node] != max_free:
            self._most_room[node] = max_free
            max_free = max(max_free, self._most_room[node ^ 1])
            node //= 2


def _chunk_batches(
    definition: str, capacity: int, ending: bytes, batches: Batches
) -> Batches:
    for batch in batches:
        encoder = _get_encoder(definition)
        for rows in slice_by_bytes(batch["text"]):
            encoded = [
                encoder.encode(text) + ending
                for text in batch["text"][rows].to_pylist()
            ]
            ids = np.frombuffer(b"".join(encoded), "<u4")
            doc_bounds = lengths_to_offsets(
                [len(row) // ids.itemsize for row in encoded]
            )
            doc_idx, starts, ends = split_intervals(
                doc_bounds[:-1], doc_bounds[1:], capacity
            )
            token_offsets = starts - doc_bounds[doc_idx]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(doc_idx),
                    "piece": (token_offsets // capacity).astype(np.int32),
                    "start": token_offsets,
                    "length": ends - starts,
                    "ids": binary_column(ids, np.append(starts, len(ids))),
                }
            )


def _plan_packing(length_counts: dict[int, int], capacity: int) -> np.ndarray:
    """Return one row per run: piece count, first sequence id, step, pieces per sequence, offset."""
    open_sequences = OpenSequences(capacity)
    runs = [
        (
            len(sequence_ids) * per_sequence,
            sequence_ids.start,
            sequence_ids.step,
            per_sequence,
            offset,
        )
        for length in sorted(length_counts, reverse=True)
        for sequence_ids, per_sequence, offset in open_sequences.place_many(
            length, length_counts[length]
        )
    ]
    return np.array(runs, np.int64).reshape(-1, 5)


def _place(
    plan: np.ndarray, firsts: np.ndarray, before: np.ndarray, batches: Batches
) -> Batches:
    """Look up placements by global rank, given each shard's first row id and starting rank."""
    run_starts = lengths_to_offsets(plan[:, 0])
    for batch in batches:
        row_ids = batch["sequence_id"].to_numpy()
        shard_idx = np.searchsorted(firsts, row_ids, "right") - 1
        ranks = before[shard_idx] + row_ids - firsts[shard_idx]
        run_idx = np.searchsorted(run_starts, ranks, "right") - 1
        _, first_sequence_id, step, per_sequence, offset = plan[run_idx].T
        sequence_idx, slot = np.divmod(ranks - run_starts[run_idx], per_sequence)
        placed = batch.drop_columns(["sequence_id", "offset"])
        placed = placed.append_column(
            "sequence_id", first_sequence_id + sequence_idx * step
        )
        yield placed.append_column("offset", offset + slot * batch["length"].to_numpy())
