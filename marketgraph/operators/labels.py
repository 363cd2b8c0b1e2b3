"""Conflict detection, change history and upserts for vertex types and labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
    zeroifnull,
)

from marketgraph.balanced.running import (
    next_row,
    previous_row,
    sum_before,
    with_running_aggregates,
)
from marketgraph.functions.events import all_not_null
from marketgraph.operators import graph
from marketgraph.schema import PRODUCT, USER
from marketgraph.storage.scratch import materialize
from marketgraph.storage.upserts import UpsertTable


def find_vertex_conflicts(events: DataFrame) -> DataFrame:
    """Find ids that occur with multiple types or labels; a vertex keeps only one of each."""
    type_flags = (
        bool_or(col("type") == vertex_type).alias(vertex_type)
        for vertex_type in graph.VERTEX_FIELDS
    )
    return (
        graph.extract_vertex_occurrences(events)
        .groupBy("id", "label")
        .agg(count("*").alias("n_offers"), *type_flags)
        .groupBy("id")
        .agg(
            sum(
                bool_or(vertex_type).cast("int") for vertex_type in graph.VERTEX_FIELDS
            ).alias("n_types"),
            count("label").alias("n_labels"),
            F.sum("n_offers").alias("n_offers"),
        )
        .filter((col("n_types") > 1) | (col("n_labels") > 1))
    )


def build_label_history(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's city and each product's category."""
    keys = ["id", "type"]
    order_cols = ["event_time", "delivery_id"]
    occurrences = graph.extract_vertex_occurrences(
        deliveries.filter(all_not_null("event_time")),
        *order_cols,
        types=(USER, PRODUCT)
    ).filter(all_not_null("label"))
    with_adjacent_rows = with_running_aggregates(
        occurrences,
        keys,
        order_cols,
        n_earlier=sum_before(lit(1)),
        previous=previous_row(struct(*order_cols, "label")),
        next_time=next_row("event_time"),
    )

    # A version runs from one label change up to the next, or through the last occurrence.
    is_new_version = ~col("label").eqNullSafe(col("previous.label"))
    boundaries = with_adjacent_rows.filter(
        is_new_version | ~all_not_null("next_time")
    ).select(
        *keys,
        *order_cols,
        "label",
        is_new_version.alias("opens"),
        zeroifnull("n_earlier").alias("index")
    )
    intervals = with_running_aggregates(
        materialize(boundaries),
        keys,
        order_cols,
        n_earlier=sum_before(lit(1)),
        end=next_row(struct(*order_cols, "opens", "index")),
    )
    index_after_last = coalesce("end.index", "index") + 1
    stop_index = when(col("end.opens"), col("end.index")).otherwise(index_after_last)
    return intervals.filter("opens").select(
        "type",
        "id",
        (zeroifnull("n_earlier") + 1).cast("int").alias("version"),
        "label",
        col("event_time").alias("valid_from"),
        when(col("end.opens"), col("end.event_time")).alias("valid_to"),
        (stop_index - col("index")).alias("n_events"),
    )


def merge_vertices(table: UpsertTable, events: DataFrame) -> DataFrame:
    """Upsert the type and label of each id's latest event into ``table``, skipping unchanged rows.

    Returns every stored or incoming id with its ``outcome``: inserted, updated or unchanged.
    """
    stored = table.current().select("id", struct("type", "label").alias("stored"))
    incoming = graph.vertices(events).select(
        "id", struct("type", "label").alias("offered")
    )
    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(col("stored") != col("offered"), "updated")
        .otherwise("unchanged")
    )
    merged = materialize(
        stored.join(incoming, "id", "full")
        .select(
            "id",
            coalesce("offered", "stored").alias("winner"),
            outcome.alias("outcome"),
        )
        .select("id", "winner.*", "outcome")
    )
    table.upsert(merged.filter(col("outcome") != "unchanged"))
    return merged
