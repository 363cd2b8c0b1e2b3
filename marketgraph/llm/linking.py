"""Link similar members within each group without materialising all pairs.

The links form a spanning forest with the same connected components as the full similarity graph.
Tasks skip pairs they have already connected, so a group of duplicates costs one comparison per
member.

A group too large for one task is hash-partitioned into blocks, with a few anchor members replicated
to every block. The members linked to the most connected anchor form the group's dominant component,
which spans the blocks. Only the remaining members are then compared with the whole group, in tiles.
If many remain, the group is heterogeneous and the caller may regroup it more finely. Group sizes
and comparisons are never capped.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from marketgraph.balanced.skew import skew_join
from marketgraph.llm.steps import gather, look_up, checkpoint_to_storage
from marketgraph.llm.tasks import Batches, iter_group_batches, map_batches
from marketgraph.storage.scratch import release

# Takes a tile's payloads and returns a predicate comparing one member with others, by index.
Matcher = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

# Assigns a ``group`` to each id that may have a match. Matching ids must share a group.
RegroupFn = Callable[[DataFrame], DataFrame]

BLOCK_ROWS = 2_000
BLOCK_BYTES = 2 << 20

# A group can be regrouped if the members outside its dominant component exceed this many blocks.
CROWD_BLOCKS = 2

_ANCHORS = 8
_TILES_PER_BATCH = 2_000

# Member roles within a tile, in priority order for root selection.
_ANCHOR, _MEMBER, _SEEKER, _SOUGHT = range(4)


def spanning_links(
    members: DataFrame, matcher: Matcher, regroup: RegroupFn | None = None
) -> DataFrame:
    """Return links (a, b) spanning the components ``matcher`` finds in rows (group, id, payload)."""
    members = checkpoint_to_storage(members)
    group_sizes = members.groupBy("group").agg(
        count("*").alias("size"), _n_blocks().alias("n_blocks")
    )
    large_groups = checkpoint_to_storage(group_sizes.filter("n_blocks > 1"))
    if large_groups.isEmpty():
        links = _link_members(members, array(lit(0)), lit(_MEMBER), matcher)
    else:
        with_sizes = look_up(members, large_groups, "group", "left")
        is_anchor = pmod(xxhash64("group", "id"), col("size")) < _ANCHORS
        assigned_block = array(coalesce(_hash_bucket("n_blocks"), lit(0)))
        blocks = when(is_anchor, _all_buckets("n_blocks")).otherwise(assigned_block)
        links = checkpoint_to_storage(
            _link_members(
                with_sizes, blocks, when(is_anchor, _ANCHOR).otherwise(_MEMBER), matcher
            )
        )
        large_group_members = with_sizes.filter("n_blocks > 1")
        remaining = checkpoint_to_storage(
            large_group_members.join(
                _dominant_component_members(links, large_groups),
                ["group", "id"],
                "left_anti",
            )
        )
        for extra_links in _link_remaining_members(
            remaining, large_group_members, matcher, regroup
        ):
            links = links.unionByName(extra_links, allowMissingColumns=True)
    forest = checkpoint_to_storage(
        links.filter("id != root").select("id", "root").toDF("a", "b").distinct()
    )
    release(members)
    return forest


def _dominant_component_members(links: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Return (group, id) for the members linked to each large group's most frequent root."""
    root_counts = (
        look_up(links, large_groups, "group", "left_semi")
        .groupBy("group", "root")
        .count()
    )
    top_roots = root_counts.groupBy("group").agg(
        max_by("root", struct("count", "root")).alias("root")
    )
    return skew_join(links, top_roots, ["group", "root"]).select("group", "id")


def _link_remaining_members(
    remaining: DataFrame,
    members: DataFrame,
    matcher: Matcher,
    regroup: RegroupFn | None,
) -> Iterator[DataFrame]:
    """Yield DataFrames of links between ``remaining`` and all ``members`` of the same groups."""
    strip_counts = checkpoint_to_storage(
        remaining.groupBy("group").agg(_n_blocks().alias("n_strips"))
    )
    (max_strips,) = strip_counts.agg(zeroifnull(F.max("n_strips"))).first()
    if regroup and max_strips > CROWD_BLOCKS:
        needs_regroup = col("n_strips") > CROWD_BLOCKS
        members_to_regroup = look_up(
            members, strip_counts.filter(needs_regroup), "group", "left_semi"
        )
        distinct_members = checkpoint_to_storage(
            members_to_regroup.select("id", "payload").distinct()
        )
        regrouped = look_up(
            distinct_members, regroup(distinct_members.select("id")), "id"
        )
        yield spanning_links(regrouped, matcher).toDF("id", "root")
        strip_counts = strip_counts.filter(~needs_regroup)
    if max_strips:
        yield _link_strips(remaining, members, strip_counts, matcher)


def _link_strips(
    remaining: DataFrame, members: DataFrame, strip_counts: DataFrame, matcher: Matcher
) -> DataFrame:
    """Compare each strip (hash bucket) of remaining members with every block of its group."""
    with_roles = remaining.withColumn("role", lit(_SEEKER)).unionByName(
        members.withColumn("role", lit(_SOUGHT))
    )
    n_blocks = col("n_blocks")
    row_tiles = transform(
        _all_buckets("n_blocks"),
        lambda block: _hash_bucket("n_strips") * n_blocks + block,
    )
    column_tiles = transform(
        _all_buckets("n_strips"),
        lambda strip: strip * n_blocks + _hash_bucket("n_blocks"),
    )
    tiles = when(col("role") == _SEEKER, row_tiles).otherwise(column_tiles)
    return _link_members(
        look_up(with_roles, strip_counts, "group"), tiles, col("role"), matcher
    )


def _n_blocks() -> Column:
    row_bytes = greatest(octet_length("payload"), lit(BLOCK_BYTES // BLOCK_ROWS))
    return ceil(F.sum(row_bytes) / BLOCK_BYTES)


def _hash_bucket(n_buckets_col: str) -> Column:
    return pmod(xxhash64("id"), col(n_buckets_col))


def _all_buckets(n_buckets_col: str) -> Column:
    return sequence(lit(0), col(n_buckets_col) - 1)


def _link_members(
    members: DataFrame, tiles: Column, role: Column, matcher: Matcher
) -> DataFrame:
    tiled = members.select(
        "group", "id", "payload", role.alias("role"), explode(tiles).alias("tile")
    )
    link_fn = partial(_link_tiles, matcher)
    return map_batches(
        gather(tiled, "group", "tile"), link_fn, "group long, id long, root long"
    )


def _link_tiles(matcher: Matcher, batches: Batches) -> Batches:
    forests = (
        _spanning_forest(tile, matcher)
        for tile in iter_group_batches(batches, "group", "tile")
    )
    while forest_batch := list(islice(forests, _TILES_PER_BATCH)):
        yield pa.record_batch(list(np.hstack(forest_batch)), ["group", "id", "root"])


def _spanning_forest(tile: pa.RecordBatch, matcher: Matcher) -> np.ndarray:
    """Return the group, id and component root of each member, excluding singletons."""
    ids = tile["id"].to_numpy()
    roles = tile["role"].to_numpy()
    order = np.lexsort((ids, roles))
    ids = ids[order]
    roles = roles[order]
    is_match = matcher(tile["payload"])
    roots = np.arange(len(ids))
    is_candidate = roles != _SEEKER
    for member in np.flatnonzero(roles != _SOUGHT).tolist():
        is_candidate[member] = False
        candidates = np.flatnonzero(is_candidate & (roots != roots[member]))
        if len(candidates) and len(
            matches := candidates[is_match(order[member], order[candidates])]
        ):
            merge_mask = np.zeros(len(ids), bool)
            merge_mask[roots[matches]] = merge_mask[roots[member]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    is_linked = np.bincount(roots)[roots] > 1
    return np.array([tile["group"].to_numpy(), ids, ids[roots]])[:, is_linked]
