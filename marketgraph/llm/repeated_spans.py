"""Exact substring deduplication against earlier documents, using run-length indexes.

A single task cannot index the whole corpus, so the corpus is partitioned by content such that
identical windows of ``width`` bytes are always co-located:

1. Pack documents into compressed blocks (slabs). Each window's anchor is its minimizer: the shorter
   substring with the smallest hash. A window can only be a duplicate if its anchor is.
2. Shuffle the anchors, at six bytes each. Assign each anchor shared by several documents an origin:
   the location of its first occurrence in the corpus.
3. Merge adjacent windows with the same origin into passages. Copies of a text share their origins,
   so they are grouped as long passages, the repetitive input that suits a run-length index.
   Oversized groups are split by anchor and, if necessary, by window.
4. Index each shard of groups, and stream later documents through the index of earlier ones. Mark
   bytes for removal wherever the matching statistic reaches ``width``.
5. Shuffle the marked spans back to their slabs.

Hashes only determine partitioning. Every match is verified on the bytes, so the result is exact.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from marketgraph.llm.kernels.arrays import (
    binary_column,
    lengths_to_offsets,
    split_intervals,
    flatten_binary,
    index_in,
    mix64,
    is_run_start,
    segment_ids,
    concat_ranges,
)
from marketgraph.llm.kernels.passages import (
    WindowRuns,
    minimizer_runs,
    find_repeated_windows,
)
from marketgraph.llm.steps import gather, look_up, checkpoint_to_storage
from marketgraph.llm.tasks import (
    Batches,
    iter_group_batches,
    map_batches,
    slice_by_bytes,
    text_or_empty,
)
from marketgraph.storage.scratch import release

WINDOW_BYTES = 50

# Target bytes of text per slab, anchor bucket and index shard, and the group split threshold.
SLAB_BYTES = 2 << 20
BUCKET_BYTES = 16 << 20
SHARD_BYTES = 2 << 20
GROUP_BYTES = 2 << 20

_PASSAGE_WINDOWS = 1024

# An origin is a 512-byte cell. For the shuffle, its index and a flag are packed into 16 bits.
_CELL_BITS = 9
_SEEN_TWICE = 1 << 15

_LAST_DOCUMENT = np.iinfo(np.int64).max

_SLABS = "doc_ids array<long>, lengths array<long>, n_bytes long, text binary"
_ANCHORS = "slab long, bucket long, keys binary, places binary"
_PASSAGES = "slab long, start long, end long, document long, group long, text binary"
_MARKS = "slab long, start long, end long"
_RESULT = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_spans(docs: DataFrame, width: int = WINDOW_BYTES) -> DataFrame:
    """Remove every window of ``width`` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns one row per input row: doc_id, n_bytes, ``removed`` (the maximal removed spans, as start
    and end), and ``kept`` (the remaining bytes, which can end mid-character). Matches never cross
    document boundaries, may overlap, and are computed on the original input. ``width`` must be at
    least 16.

    Null text is treated as empty, and long text is not truncated. Rows with the same doc_id are not
    deduplicated against each other, and null ids sort last. Other columns are ignored. Empty input
    produces empty output.
    """
    if width < 16:
        raise ValueError("width must be at least 16")
    text = make_valid_utf8(text_or_empty())
    texts = docs.select(col("doc_id").cast("long"), text.alias("text"))
    packed_df = map_batches(texts, partial(_pack_slabs, SLAB_BYTES), _SLABS)
    slabs = checkpoint_to_storage(
        packed_df.withColumn("slab", monotonically_increasing_id())
    )
    (n_bytes,) = slabs.agg(F.sum("n_bytes")).first()
    partitioner = _AnchorPartitioner(
        width, max(1, math.ceil((n_bytes or 0) / BUCKET_BYTES))
    )

    anchors = map_batches(slabs, partitioner.list_anchors, _ANCHORS)
    shared_anchors = checkpoint_to_storage(
        map_batches(
            gather(anchors, "bucket", order=["slab"]), _find_shared_anchors, _ANCHORS
        )
    )
    passages = map_batches(
        _colocate_with_slabs(slabs, shared_anchors), partitioner.cut_passages, _PASSAGES
    )
    removal_spans = reduce(DataFrame.union, _find_removal_spans(passages, width))
    release(shared_anchors)
    return map_batches(
        _colocate_with_slabs(slabs, removal_spans), _remove_marked_spans, _RESULT
    )


def _colocate_with_slabs(slabs: DataFrame, notes: DataFrame) -> DataFrame:
    """Partition both inputs by slab, sorting each slab's ``notes`` rows before the slab row."""
    return gather(
        slabs.unionByName(notes, allowMissingColumns=True), "slab", order=["n_bytes"]
    )


def _find_removal_spans(passages: DataFrame, width: int) -> Iterator[DataFrame]:
    """Yield DataFrames of byte spans to remove, reprocessing oversized groups with finer keys."""
    for next_anchor_bytes in (width // 2, width, None):
        # Rebalancing splits partitions skewed by identical passages; each is deduplicated separately.
        rebalanced_df = passages.hint("rebalance", "group").sortWithinPartitions(
            xxhash64("text")
        )
        deduped_df = checkpoint_to_storage(
            map_batches(rebalanced_df, _strip_duplicate_text, _PASSAGES)
        )
        yield deduped_df.filter("text is null").select("slab", "start", "end")

        remaining_df = deduped_df.filter("text is not null")
        group_sizes = checkpoint_to_storage(
            remaining_df.groupBy("group").agg(F.sum(length("text")).alias("n_bytes"))
        )
        total_bytes, max_group_bytes = group_sizes.agg(
            F.sum("n_bytes"), F.max("n_bytes")
        ).first()
        if total_bytes is None:
            return
        if next_anchor_bytes is None or max_group_bytes <= GROUP_BYTES:
            yield _match_passages(remaining_df, total_bytes, width)
            return
        oversized_groups = group_sizes.filter(col("n_bytes") > GROUP_BYTES).select(
            "group"
        )
        yield _match_passages(
            look_up(remaining_df, oversized_groups, "group", "left_anti"),
            total_bytes,
            width,
        )
        rekey = partial(_rekey_passages, width, next_anchor_bytes)
        passages = map_batches(
            look_up(remaining_df, oversized_groups, "group", "left_semi"),
            rekey,
            _PASSAGES,
        )


def _match_passages(passages: DataFrame, n_bytes: int, width: int) -> DataFrame:
    n_shards = math.ceil(n_bytes / SHARD_BYTES)
    keyed_df = passages.withColumn("shard", pmod(xxhash64("group"), lit(n_shards)))
    shards = gather(keyed_df, "shard")
    return checkpoint_to_storage(
        map_batches(shards, partial(_match_shards, width), _MARKS)
    )


class _Slab(NamedTuple):
    number: int
    doc_ids: pa.Array
    bounds: np.ndarray
    data: np.ndarray

    @classmethod
    def at(cls, batch: pa.RecordBatch, row: int) -> "_Slab":
        data = np.frombuffer(
            zstandard.decompress(batch["text"][row].as_buffer()), np.uint8
        )
        offsets = lengths_to_offsets(batch["lengths"][row].values.to_numpy())
        return cls(
            batch["slab"][row].as_py(), batch["doc_ids"][row].values, offsets, data
        )

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1


def _pack_slabs(slab_bytes: int, batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], slab_bytes):
            data, offsets = flatten_binary(batch["text"][row_slice])
            list_offsets = [0, len(offsets) - 1]
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        list_offsets, batch["doc_id"][row_slice]
                    ),
                    "lengths": pa.ListArray.from_arrays(list_offsets, np.diff(offsets)),
                    "n_bytes": [len(data)],
                    "text": [zstandard.compress(data, level=1)],
                }
            )


class _AnchorPartitioner(NamedTuple):
    """Identifies each anchor by a bucket and a 32-bit key, consistently in both passes over a slab."""

    width: int
    n_buckets: int

    def list_anchors(self, batches: Batches) -> Batches:
        """Yield the distinct anchors per slab and bucket, with the cell where each first occurs."""
        for slab in (
            _Slab.at(batch, row) for batch in batches for row in range(len(batch))
        ):
            starts, _, anchor_ids = self._stretches(slab)
            order = np.argsort(anchor_ids)
            run_starts = np.flatnonzero(is_run_start(anchor_ids[order]))
            first, last = (
                ufunc.reduceat(order, run_starts) for ufunc in (np.minimum, np.maximum)
            )
            doc_rows = segment_ids(np.diff(np.searchsorted(starts, slab.bounds)))
            cells = (starts[first] >> _CELL_BITS) % _SEEN_TWICE
            cells += _SEEN_TWICE * (doc_rows[first] != doc_rows[last])
            slab_ids = np.full(len(first), slab.number)
            yield _pack_anchors(
                slab_ids,
                anchor_ids[first] >> 32,
                anchor_ids[first],
                cells.astype(np.uint16),
            )

    def cut_passages(self, batches: Batches) -> Batches:
        """Extract each slab's passages, given the origins of its shared anchors."""
        for group in iter_group_batches(batches, "slab"):
            slab = _Slab.at(group, len(group) - 1)
            packed_anchors = group[:-1]
            row_idx, keys, origins = _unpack_anchors(packed_anchors, np.uint32)
            starts, ends, anchor_ids = self._stretches(slab)
            match_idx = index_in(
                anchor_ids, packed_anchors["bucket"].to_numpy()[row_idx] << 32 | keys
            )
            starts = starts[match_idx >= 0]
            ends = ends[match_idx >= 0]
            origins = origins[match_idx[match_idx >= 0]]

            is_start = is_run_start(origins) | (starts != np.roll(ends, 1))
            merged_runs = WindowRuns(
                starts[is_start], ends[np.roll(is_start, -1)], origins[is_start]
            )
            sources = pa.record_batch(
                {
                    "slab": np.full(len(slab.doc_ids), slab.number),
                    "start": slab.bounds[:-1],
                    "document": slab.doc_ids.fill_null(_LAST_DOCUMENT),
                }
            )
            yield _build_passage_batch(
                sources, slab.data, slab.bounds, merged_runs, self.width
            )

    def _stretches(self, slab: _Slab) -> WindowRuns:
        runs = minimizer_runs(slab.data, slab.bounds, self.width, self.width // 2)
        return runs._replace(
            keys=(runs.keys % np.uint64(self.n_buckets << 32)).view(np.int64)
        )


def _pack_anchors(
    slab_ids: np.ndarray, buckets: np.ndarray, keys: np.ndarray, places: np.ndarray
) -> pa.RecordBatch:
    """Pack each run of anchors with the same slab and bucket into one row."""
    run_starts = np.flatnonzero(is_run_start(slab_ids, buckets))
    offsets = np.append(run_starts, len(keys))
    return pa.record_batch(
        {
            "slab": slab_ids[run_starts],
            "bucket": buckets[run_starts],
            "keys": binary_column(keys.astype(np.uint32), offsets),
            "places": binary_column(places, offsets),
        }
    )


def _unpack_anchors(
    packed_anchors: pa.RecordBatch, location_dtype: type
) -> tuple[np.ndarray, ...]:
    """Return the source row index, key and location of each packed anchor."""
    keys, offsets = flatten_binary(packed_anchors["keys"])
    locations = flatten_binary(packed_anchors["places"])[0].view(location_dtype)
    return segment_ids(np.diff(offsets) // 4), keys.view(np.uint32), locations


def _find_shared_anchors(batches: Batches) -> Batches:
    """Yield the anchors shared by several documents, per source slab, with their origin hashes."""
    for packed_anchors in iter_group_batches(batches, "bucket"):
        row_idx, keys, cells = _unpack_anchors(packed_anchors, np.uint16)
        order = (
            np.sort(keys.astype(np.int64) << 31 | np.arange(len(keys))) & (1 << 31) - 1
        )
        is_start = is_run_start(keys[order])
        is_shared = ~(is_start & np.roll(is_start, -1)) | (cells[order] >= _SEEN_TWICE)
        order = order[is_shared]
        is_start = is_start[is_shared]

        slab_ids = packed_anchors["slab"].to_numpy()
        first_idx = order[is_start]
        origins = mix64(
            mix64(slab_ids[row_idx[first_idx]].view(np.uint64))
            + cells[first_idx] % _SEEN_TWICE
        )
        inverse_order = np.argsort(order)
        origins = origins[np.cumsum(is_start) - 1][inverse_order].astype(np.uint32)
        order = order[inverse_order]
        source_rows = row_idx[order]
        yield _pack_anchors(
            slab_ids[source_rows],
            packed_anchors["bucket"].to_numpy()[source_rows],
            keys[order],
            origins,
        )


def _build_passage_batch(
    sources: pa.RecordBatch,
    data: np.ndarray,
    offsets: np.ndarray,
    runs: WindowRuns,
    width: int,
) -> pa.RecordBatch:
    """Convert window runs to passage rows. ``sources`` has each string's slab, start and document."""
    run_idx, starts, ends = split_intervals(runs.starts, runs.ends, _PASSAGE_WINDOWS)
    ends = ends + width - 1
    text = binary_column(
        data[concat_ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    )
    slab_spans = _to_slab_spans(sources, offsets, starts, ends)
    return pa.record_batch(
        {**slab_spans, "group": runs.keys[run_idx].astype(np.int64), "text": text}
    )


def _to_slab_spans(
    sources: pa.RecordBatch, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict[str, np.ndarray]:
    """Map spans in a buffer of concatenated strings to spans in their source slabs."""
    source_rows = np.searchsorted(offsets, starts, "right") - 1
    shift = sources["start"].to_numpy()[source_rows] - offsets[source_rows]
    return {
        "slab": sources["slab"].to_numpy()[source_rows],
        "start": starts + shift,
        "end": ends + shift,
        "document": sources["document"].to_numpy()[source_rows],
    }


def _strip_duplicate_text(batches: Batches) -> Batches:
    """Null the text of passages that exactly duplicate one from an earlier document in the batch."""
    for batch in batches:
        text_ids = batch["text"].dictionary_encode().indices.to_numpy()
        doc_ids = batch["document"].to_numpy()
        min_doc_ids = np.full(len(batch), _LAST_DOCUMENT)
        np.minimum.at(min_doc_ids, text_ids, doc_ids)
        text = pc.if_else(doc_ids > min_doc_ids[text_ids], None, batch["text"])
        yield batch.drop_columns("text").append_column("text", text)


def _rekey_passages(width: int, anchor_bytes: int, batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], SLAB_BYTES // width):
            data, offsets = flatten_binary(batch["text"][row_slice])
            runs = minimizer_runs(data, offsets, width, anchor_bytes)
            yield _build_passage_batch(batch[row_slice], data, offsets, runs, width)


def _match_shards(width: int, batches: Batches) -> Batches:
    for shard in iter_group_batches(batches, "shard"):
        shard = shard.sort_by([("group", "ascending"), ("document", "ascending")])
        data, offsets = flatten_binary(shard["text"])
        keys = shard["group"].to_numpy(), shard["document"].to_numpy()
        starts, ends = find_repeated_windows(data, offsets, *keys, width)
        removal_spans = pa.record_batch(
            _to_slab_spans(shard, offsets, starts, ends + width - 1)
        )
        yield removal_spans.drop_columns("document")


def _remove_marked_spans(batches: Batches) -> Batches:
    for group in iter_group_batches(batches, "slab"):
        slab = _Slab.at(group, len(group) - 1)
        removal_spans = group[:-1].sort_by("start")
        starts = removal_spans["start"].to_numpy()
        ends = np.maximum.accumulate(removal_spans["end"].to_numpy())
        is_start = is_run_start(slab.rows_of(starts)) | (starts > np.roll(ends, 1))
        starts = starts[is_start]
        ends = ends[np.roll(is_start, -1)]

        keep_mask = np.ones(len(slab.data), bool)
        keep_mask[concat_ranges(starts, ends - starts)] = False
        span_offsets = np.searchsorted(starts, slab.bounds)
        kept_offsets = slab.bounds - lengths_to_offsets(ends - starts)[span_offsets]
        doc_starts = slab.bounds[slab.rows_of(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": slab.doc_ids,
                "n_bytes": np.diff(slab.bounds),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
                "kept": binary_column(slab.data[keep_mask], kept_offsets),
            }
        )
