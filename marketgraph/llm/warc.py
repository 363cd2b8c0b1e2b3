"""Read and write web archives (WARC) as a chunked record table.

On both the write and read paths, a record is a sequence of contiguous rows keyed by record_id and
chunk_no. The writer and reader process one chunk at a time and update the digest incrementally, so
neither ever allocates a whole record, however large it is.

Executors open the archives through ``pyarrow.fs``, so the folder must be on a mounted shared disk,
HDFS or an object store.
"""

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    make_valid_utf8,
    md5,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketgraph.balanced.skew import skew_join
from marketgraph.llm.kernels.warc_format import Chunk, RecordWriter, read_records
from marketgraph.llm.steps import gather, look_up, checkpoint_to_storage
from marketgraph.llm.tasks import Batches, map_batches, slice_by_bytes, text_or_empty
from marketgraph.storage.folder import Folder

CHUNK_BYTES = 64 << 10
FILE_BYTES = 256 << 20

# Shorter payloads are not deduplicated, as a revisit record would save no space.
LEAST_REVISIT_BYTES = 100

_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 512

_READ_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "stored_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "sha256_so_far": pa.string(),
    }
)


def build_page_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Build a chunk table with one record per page (page_id, url, html), using html as the payload.

    Identical payloads of at least :data:`LEAST_REVISIT_BYTES` are deduplicated: the smallest page_id
    (nulls last) gets the ``response``, and the others get a ``revisit`` of it with no payload.

    Null html becomes an empty payload with a single empty chunk. A null url is written as
    ``about:blank``. Exact duplicate rows produce duplicate records. Other columns are ignored.
    Empty input yields no rows.
    """
    records = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("payload_digest", sha2("payload", 256))
    records = records.withColumn("record_id", _record_id())

    first_record_id = F.min(struct(isnull("page_id"), "page_id", "record_id"))[
        "record_id"
    ]
    originals = checkpoint_to_storage(
        records.where(F.length("payload") >= LEAST_REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(first_record_id.alias("original"), count("*").alias("n_pages"))
        .where("n_pages > 1")
        .drop("n_pages")
    )
    is_revisit = col("original") != col("record_id")
    typed_records = look_up(records, originals, "payload_digest", "left").withColumns(
        {
            "record_type": when(is_revisit, "revisit").otherwise("response"),
            "refers_to_record": when(is_revisit, col("original")),
            "stored_bytes": when(is_revisit, 0)
            .otherwise(F.length("payload"))
            .cast("long"),
        }
    )
    last_chunk_no = (greatest(col("stored_bytes") - 1, lit(0)) / chunk_bytes).cast(
        "int"
    )
    offset = col("chunk_no") * chunk_bytes
    length = least(col("stored_bytes") - offset, lit(chunk_bytes)).cast("int")
    return (
        typed_records.withColumn("chunk_no", explode(sequence(lit(0), last_chunk_no)))
        .withColumn("is_last", col("chunk_no") == last_chunk_no)
        .withColumn("data", substring("payload", offset + 1, length))
        .select(*Chunk._fields)
    )


def sort_chunks_by_record(chunks: DataFrame) -> DataFrame:
    """Make each record's chunks contiguous and ordered after the table was stored or shuffled."""
    return gather(chunks, "record_id", order=["chunk_no"])


def write_archives(
    chunks: DataFrame,
    folder: Folder,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write ``.warc.gz`` files to a new folder; return their manifest: path, n_records, n_bytes.

    Each record's chunks must be contiguous and ordered, as returned by :func:`build_page_chunks`,
    :func:`read_chunks` and :func:`sort_chunks_by_record`. The manifest is stored in the folder and
    is the source of truth: a retried task writes new files, and only those from its successful
    attempt are listed.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_files, (folder / "archives").create().uri(), date, file_bytes
    )
    schema = "path string, n_records long, n_bytes long"
    manifest_path = (folder / "manifest").path
    map_batches(chunks.select(*Chunk._fields), write_partition, schema).write.parquet(
        manifest_path
    )
    return chunks.sparkSession.read.schema(schema).parquet(manifest_path)


def read_chunks(
    files: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True
) -> DataFrame:
    """Read the plain or gzipped archive at each ``path`` into a chunk table, one task per file.

    Each chunk also has the payload's cumulative size and digest, ``bytes_so_far`` and
    ``sha256_so_far``. A truncated file or a digest mismatch fails the job. If ``with_data`` is
    false, the payload is validated but not returned.
    """
    paths = files.select("path").dropna()
    partitioned_paths = paths.repartition(max(1, paths.count()))
    read_partition = partial(_read_files, chunk_bytes, with_data)
    return map_batches(
        partitioned_paths, read_partition, from_arrow_schema(_READ_SCHEMA)
    )


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record read, with each revisit resolved to its response.

    Columns: page_id, payload_bytes and payload_digest (both of the full payload), record_type,
    refers_to (the response's page_id, for revisits) and record_id.
    """
    records = checkpoint_to_storage(
        chunks.where("is_last").select(
            "page_id",
            "record_type",
            "record_id",
            "refers_to_record",
            struct("bytes_so_far", "sha256_so_far").alias("payload"),
        )
    )
    is_revisit = col("record_type") == "revisit"
    originals = records.where(~is_revisit)
    targets = originals.select("record_id", "page_id", "payload").distinct()
    revisits = skew_join(
        records.where(is_revisit).drop("payload"),
        targets.toDF("refers_to_record", "refers_to", "payload"),
        "refers_to_record",
        "left",
    )
    return originals.unionByName(revisits, allowMissingColumns=True).select(
        "page_id",
        col("payload.bytes_so_far").alias("payload_bytes"),
        col("payload.sha256_so_far").alias("payload_digest"),
        "record_type",
        "refers_to",
        "record_id",
    )


def _record_id() -> Column:
    """Build a name-based UUID, so that a page's record id is stable across task retries."""
    digest = md5(to_json(struct("page_id", "url", "payload_digest")))
    fields = [
        substring(digest, *span)
        for span in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
    ]
    version = concat(lit("3"), fields[2])
    variant = concat(lit("8"), fields[3])
    return concat(
        lit("urn:uuid:"), concat_ws("-", *fields[:2], version, variant, fields[4])
    )


def _iter_chunks(batches: Batches) -> Iterator[Chunk]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["data"]):
            yield from map(
                Chunk, *(column.to_pylist() for column in batch[row_slice].columns)
            )


def _write_files(
    folder_uri: str, date: str, file_bytes: int, batches: Batches
) -> Batches:
    fs, folder = FileSystem.from_uri(folder_uri)
    chunks, written_files = _iter_chunks(batches), []
    for first_chunk in chunks:
        name = f"{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        writer = None
        with fs.open_output_stream(
            f"{folder}/{name}.open", None, _BUFFER_BYTES
        ) as sink:
            for chunk in chain([first_chunk], chunks):
                writer = writer or RecordWriter(sink, chunk, date)
                writer.write(chunk)
                if chunk.is_last:
                    n_records, writer = n_records + 1, None
                    if sink.tell() >= file_bytes:
                        break
            if writer:
                raise ValueError(f"the last chunk of {chunk.record_id} is missing")
            written_files.append((name, n_records, sink.tell()))
    # Keep the .open suffix until all files are written, so it marks a failed attempt's output.
    for name, n_records, n_bytes in written_files:
        fs.move(f"{folder}/{name}.open", f"{folder}/{name}")
        entry = {
            "path": f"{folder_uri}/{name}",
            "n_records": n_records,
            "n_bytes": n_bytes,
        }
        yield pa.RecordBatch.from_pylist([entry])


def _read_files(chunk_bytes: int, with_data: bool, batches: Batches) -> Batches:
    rows, n_bytes = [], 0
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        fs, path = FileSystem.from_uri(uri)
        with io.BufferedReader(fs.open_input_stream(path), _BUFFER_BYTES) as source:
            for chunk, *progress in read_records(source, chunk_bytes):
                rows.append((*chunk[:-1], chunk.data if with_data else None, *progress))
                n_bytes += _ROW_BYTES + len(chunk.data)
                if n_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=_READ_SCHEMA)
                    rows, n_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_READ_SCHEMA)
