"""Readers for the landing folder, where producers deliver JSON Lines files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    make_valid_utf8,
    posexplode,
    split,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from marketgraph.functions.json_events import (
    event_fields,
    is_non_blank,
    parse_json_object,
)
from marketgraph.schema import EVENT_FIELDS
from marketgraph.settings import Pacing

# By default, Spark skips files that are more than a week older than the latest file.
_MAX_FILE_AGE_DAYS = 10_000_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def decode_events(df: DataFrame, json_col: str) -> DataFrame:
    """Parse the JSON in ``json_col``, adding a ``malformed`` flag and the eight event fields."""
    # The generator blocks predicate pushdown, which would otherwise parse the JSON a second time.
    parsed_df = df.withColumn(
        "_raw", explode_outer(array(parse_json_object(col(json_col))))
    )
    raw_event = col("_raw")
    return parsed_df.select(
        *df.columns, raw_event.isNull().alias("malformed"), *event_fields(raw_event)
    )


def decode_files(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Decode each non-blank line of each file's ``content`` into a row, in batch or streaming mode.

    ``line_no`` is 1-based and counts blank lines; ``line`` holds the raw text.
    """
    lines = (
        files.select(
            "file_id",
            *passthrough_cols,
            posexplode(split("content", "\n")).alias("i", "line"),
        )
        .select("file_id", *passthrough_cols, (col("i") + 1).alias("line_no"), "line")
        .filter(is_non_blank(col("line")))
    )
    return decode_events(lines, "line")


def create_file_stream_reader(spark: SparkSession, pacing: Pacing) -> DataStreamReader:
    """Create a stream reader with the files-per-trigger and file age limits from ``pacing``."""
    max_file_age = f"{pacing.max_file_age_days or _MAX_FILE_AGE_DAYS}d"
    return spark.readStream.options(
        maxFilesPerTrigger=pacing.files_per_batch, maxFileAge=max_file_age
    )


def stream_events(
    spark: SparkSession,
    events_dir: str,
    pacing: Pacing = Pacing(),
    **metadata_cols: Column,
) -> DataFrame:
    """Stream the well-formed events in ``events_dir``, oldest files first.

    Each file is read once, so producers should write it elsewhere and move it in when complete.
    ``metadata_cols`` are additional columns derived from the source file's ``_metadata``.
    """
    lines = (
        create_file_stream_reader(spark, pacing)
        .text(events_dir, lineSep="\n")
        .withColumns(metadata_cols)
    )
    return (
        decode_events(lines, "value")
        .filter(~col("malformed"))
        .select(*EVENT_FIELDS, *metadata_cols)
    )


def read_files(spark: SparkSession, events_dir: str) -> DataFrame:
    """Read ``events_dir`` as one row per file, with the schema of the ``event_files`` table.

    Files pruned by a filter on name or modification time are not opened.
    """
    return _as_event_files(spark.read.format("binaryFile").load(events_dir))


def stream_files(
    spark: SparkSession, events_dir: str, pacing: Pacing = Pacing()
) -> DataFrame:
    """Stream the same rows as :func:`read_files`, oldest files first."""
    reader = (
        create_file_stream_reader(spark, pacing)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return _as_event_files(reader.load(events_dir))


def _as_event_files(files: DataFrame) -> DataFrame:
    return files.select(
        xxhash64("_metadata.file_name").alias("file_id"),
        "_metadata.file_name",
        col("_metadata.file_modification_time").alias("modified_at"),
        make_valid_utf8(col("content").cast("string")).alias("content"),
    )
