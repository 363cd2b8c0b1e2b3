"""Exact deduplication using salted aggregation to handle skew.

Two texts are duplicates if they are identical after removing ASCII whitespace. Duplicates are
aggregated in three stages: map-side, then by digest and salt, then across salts. A text with a
billion duplicates therefore sends one row per batch to the first shuffle, spread over all salts,
and one row per salt to the second. Digests only identify candidates: every stage groups by the
full content, so a hash collision cannot merge distinct texts.

An initial pass over the digests alone finds texts with a unique digest, which need no shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    explode_outer,
    isnull,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    replace,
    sha2,
    size,
    struct,
    unhex,
    xxhash64,
)

from marketgraph.balanced.skew import skew_join
from marketgraph.llm.kernels.arrays import is_run_start
from marketgraph.llm.steps import look_up, checkpoint_to_storage
from marketgraph.llm.tasks import Batches, map_batches, text_or_empty

SALTS = 256

_WHITE_SPACE = " \t\n\v\f\r"


class _DedupResult(NamedTuple):
    """Rows with a unique digest, map-side partial aggregates, and the row kept for each group."""

    singles: DataFrame
    local: DataFrame
    winners: DataFrame


def find_duplicate_groups(docs_df: DataFrame, salts: int = SALTS) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for each row of ``docs_df``.

    Each duplicate group keeps the row with the most code points, breaking ties by lowest
    ``doc_id`` (nulls last). ``text_sha256`` is the digest of the text with whitespace removed.

    Null, empty and whitespace-only texts are duplicates of each other, and long texts are compared
    in full. Identical rows all count toward ``group_size``, and exactly one of them is kept. Other
    columns are ignored. Empty input produces empty output.
    """
    unique_df, partial_df, canonical_df = _deduplicate(
        docs_df.select("doc_id", "text"), lit(True), salts
    )
    singleton_groups_df = unique_df.select(
        "row.doc_id",
        col("row.doc_id").alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
        lit(True).alias("kept"),
        "digest",
    )
    group_lookup_df = canonical_df.select(
        "digest",
        "content",
        explode("salts").alias("salt"),
        col("rank.doc_id").alias("keep_id"),
        col("rank.slot").alias("keep_slot"),
        col("size").alias("group_size"),
    )
    joined_df = skew_join(partial_df, group_lookup_df, ["digest", "salt", "content"])
    members_df = joined_df.select(
        "*", posexplode("members").alias("place", "member")
    ).select(
        col("member").alias("doc_id"),
        "keep_id",
        "group_size",
        ((col("slot") == col("keep_slot")) & (col("place") == 0)).alias("kept"),
        "digest",
    )
    result_df = singleton_groups_df.unionByName(members_df)
    return result_df.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def drop_exact_duplicates(docs_df: DataFrame, salts: int = SALTS) -> DataFrame:
    """Return the rows kept by :func:`find_duplicate_groups`, with all columns, however named."""
    unique_df, _, canonical_df = _deduplicate(docs_df, col("row"), salts)
    return unique_df.select("row.*").union(canonical_df.select("row.*"))


def _digest_of(content: Column) -> Column:
    return unhex(sha2(content, 256))


def _deduplicate(docs_df: DataFrame, payload: Column, salts: int) -> _DedupResult:
    """Deduplicate rows packed into a ``row`` struct. Aggregates hold ``payload`` in that column."""
    content = text = text_or_empty("row.text")
    for character in _WHITE_SPACE:
        content = replace(content, lit(character))
    content = content.cast("binary")
    # Wrap the digest in a generator expression so Spark does not recompute it for each reference.
    digest = explode_outer(array(_digest_of(content)))
    hashed_df = docs_df.select(struct("*").alias("row")).withColumn("digest", digest)

    duplicate_digests_df = checkpoint_to_storage(
        hashed_df.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidates_df = look_up(
        hashed_df, duplicate_digests_df, "digest", "left_semi"
    ).select(
        "digest",
        col("row.doc_id").cast("long").alias("doc_id"),
        length(text).alias("n_chars"),
        content.alias("content"),
        payload.alias("row"),
    )
    schema = candidates_df.withColumn("members", array("doc_id")).schema
    partial_df = checkpoint_to_storage(
        map_batches(candidates_df, _deduplicate_partition, schema)
        .withColumn("slot", monotonically_increasing_id())
        .withColumn("salt", pmod(xxhash64("slot"), lit(salts)))
    )

    sort_key = struct(-col("n_chars"), isnull("doc_id"), "doc_id", "slot")
    ranked_df = partial_df.withColumns({"rank": sort_key, "size": size("members")})
    agg_exprs = (
        F.min("rank").alias("rank"),
        min_by("row", "rank").alias("row"),
        F.sum("size").alias("size"),
    )
    salted_agg_df = ranked_df.groupBy("digest", "salt", "content").agg(*agg_exprs)
    canonical_df = salted_agg_df.groupBy("digest", "content").agg(
        *agg_exprs, collect_list("salt").alias("salts")
    )
    return _DedupResult(
        look_up(hashed_df, duplicate_digests_df, "digest", "left_anti"),
        partial_df,
        canonical_df,
    )


def _deduplicate_partition(batches: Batches) -> Batches:
    """Yield each batch's top-ranked row per content, with all ids in ``members``, its own first."""
    sort_keys = [
        ("group", "ascending"),
        ("n_chars", "descending"),
        ("doc_id", "ascending"),
    ]
    for batch in batches:
        group_ids = batch["content"].dictionary_encode().indices
        sort_columns = batch.select(["n_chars", "doc_id"]).append_column(
            "group", group_ids
        )
        order = pc.sort_indices(sort_columns, sort_keys=sort_keys).to_numpy()
        group_starts = np.flatnonzero(is_run_start(group_ids.to_numpy()[order]))
        offsets = np.append(group_starts, len(order)).astype(np.int32)
        members = pa.ListArray.from_arrays(offsets, batch["doc_id"].take(order))
        yield batch.take(order[group_starts]).append_column("members", members)
