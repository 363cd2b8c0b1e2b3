"""Archived CSV exports of the graph, stored as one row of raw text per file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, get, posexplode

from marketgraph.balanced.skew import skew_join
from marketgraph.functions.csv_text import csv_fields, csv_records
from marketgraph.schema import EDGE_COLUMNS, VERTEX_COLUMNS, Graph
from marketgraph.storage.scratch import materialize

# The two files of an export.
VERTEX_FILE = "graph_vertices.csv"
EDGE_FILE = "graph_edges.csv"

# Both files have three string columns, so they are parsed in a single pass.
_N_FIELDS = 3


def decode_exports(files: DataFrame) -> Graph:
    """Parse every complete export into vertices and edges tagged with its ``export_id``.

    An export with a missing or empty file is incomplete and produces no rows.
    """
    non_empty_files = files.filter(
        col("file_name").isin(VERTEX_FILE, EDGE_FILE) & (col("content") != "")
    )
    non_empty_files = non_empty_files.withColumn(
        "is_vertex", col("file_name") == VERTEX_FILE
    )
    has_both_files = bool_or("is_vertex") & ~bool_and("is_vertex")
    complete_exports = (
        non_empty_files.groupBy("export_id")
        .agg(has_both_files.alias("has_both"))
        .filter("has_both")
    )

    records = materialize(
        skew_join(non_empty_files, complete_exports, "export_id", "left_semi")
        .select("export_id", "is_vertex", posexplode(csv_records(col("content"))))
        .filter(col("pos") > 0)
        .select("export_id", "is_vertex", csv_fields(col("col")).alias("fields"))
        .withColumns({f"field_{i}": get("fields", i) for i in range(_N_FIELDS)})
        .drop("fields")
    )
    vertices, edges = (
        records.filter(col("is_vertex") == is_vertex) for is_vertex in (True, False)
    )
    return Graph(
        vertices.drop("is_vertex").toDF("export_id", *VERTEX_COLUMNS),
        edges.drop("is_vertex").toDF("export_id", *EDGE_COLUMNS),
    )
