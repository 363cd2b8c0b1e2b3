"""Source table readers. Each table is a ``<name>.parquet`` file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from marketgraph.schema import DELIVERY_SCHEMA, EDGE_SCHEMA, VERTEX_SCHEMA, Graph
from marketgraph.storage.folder import Folder

SCHEMAS = {
    "feed_events": DELIVERY_SCHEMA,
    "event_files": "file_id bigint, file_name string, modified_at timestamp, content string",
    "snapshot_vertices": f"snapshot_id bigint, {VERTEX_SCHEMA}",
    "snapshot_edges": f"snapshot_id bigint, {EDGE_SCHEMA}",
    "export_files": (
        "file_id bigint, export_id bigint, file_name string, modified_at timestamp, content string"
    ),
    "price_bands": "product_cat string, min_price double, max_price double",
}

# Tables up to this size on disk are broadcast to avoid a shuffle.
_BROADCAST_BYTES = 1 << 20

# Parsing raw text justifies a task at a much smaller input size than a scan split.
_PARSE_TASK_BYTES = 128 << 10
_SCAN_TASK_BYTES = 4 << 20


def get_table_location(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return the storage location of a table."""
    return Folder(spark, data_dir) / f"{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        get_table_location(spark, data_dir, name).path
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw files, repartitioning it if the scan is too small to use all cores."""
    files_df = read(spark, data_dir, name)
    n_bytes = get_table_location(spark, data_dir, name).size_in_bytes()
    n_tasks = min(spark.sparkContext.defaultParallelism, n_bytes // _PARSE_TASK_BYTES)
    needs_repartition = n_tasks > max(1, n_bytes / _SCAN_TASK_BYTES)
    return files_df.repartition(n_tasks, "file_id") if needs_repartition else files_df


def feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed but uncleaned event history, with one row per delivery."""
    return read(spark, data_dir, "feed_events")


def event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived landing folder, with one row per file holding its raw text."""
    return read(spark, data_dir, "event_files")


def snapshot_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vertices of historical micro-batch graphs, identified by ``snapshot_id``."""
    return read(spark, data_dir, "snapshot_vertices")


def snapshot_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the edges of historical micro-batch graphs, identified by ``snapshot_id``."""
    return read(spark, data_dir, "snapshot_edges")


def snapshots(spark: SparkSession, data_dir: str) -> Graph:
    """Read the vertices and edges of historical micro-batch graphs."""
    return Graph(snapshot_vertices(spark, data_dir), snapshot_edges(spark, data_dir))


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the allowed price range of each known category, with a broadcast hint if small."""
    bands_df = read(spark, data_dir, "price_bands")
    should_broadcast = (
        get_table_location(spark, data_dir, "price_bands").size_in_bytes()
        <= _BROADCAST_BYTES
    )
    return broadcast(bands_df) if should_broadcast else bands_df
