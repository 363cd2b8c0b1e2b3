"""Helpers to run NumPy code in Spark tasks on bounded-size chunks of rows."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

import marketgraph
from marketgraph.llm.kernels.arrays import is_run_start
from marketgraph.storage.scratch import get_application_folder

Batches = Iterator[pa.RecordBatch]

# This chunk size keeps NumPy's intermediate arrays roughly within the CPU cache.
PORTION_BYTES = 400_000

# Overhead added to each row's size, which caps the number of rows per chunk.
_ROW_BYTES = 64

# Several copies of each batch are held off-heap, so the batch size is kept well below Spark's
# 64 MB default unless the session sets it explicitly.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 6 << 20

_shipped_to: set[str] = set()
_shipping_lock = threading.Lock()


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, ensuring that executors can import this library."""
    _prepare_executors(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[list[str]], pa.Array | list],
    return_type: pa.DataType,
) -> Column:
    """Return a column that applies ``func`` to chunks of ``text``, producing one value per row.

    Nulls are passed to ``func`` as empty strings, and invalid UTF-8 bytes as U+FFFD.
    """
    _prepare_executors(docs.sparkSession)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts):
                values = func(texts[row_slice].to_pylist())
                yield (
                    values
                    if isinstance(values, pa.Array)
                    else pa.array(values, return_type)
                )

    # Mark the UDF as nondeterministic so Spark does not duplicate it in every filter on its result.
    text_udf = arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()
    return text_udf(make_valid_utf8(text_or_empty()))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting existing columns of the same name."""
    temp_col = "_" * max(map(len, df.columns)) + "fields"
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def slice_by_bytes(column: pa.Array, n_bytes: int = PORTION_BYTES) -> list[slice]:
    """Split a string or binary column into slices of about ``n_bytes``, keeping values intact."""
    sizes = (
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = np.flatnonzero(is_run_start((np.cumsum(sizes) - sizes) // n_bytes))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(column)])
    ]


def iter_group_streams(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[Batches]:
    """Yield a lazy batch iterator for each group of consecutive rows with equal numeric ``keys``."""

    def iter_keyed_slices() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(
                [*np.flatnonzero(is_run_start(*key_columns)).tolist(), len(batch)]
            ):
                yield [column[start] for column in key_columns], batch.slice(
                    start, end - start
                )

    return (
        map(itemgetter(1), group)
        for _, group in groupby(iter_keyed_slices(), itemgetter(0))
    )


def iter_group_batches(batches: Iterable[pa.RecordBatch], *keys: str) -> Batches:
    """Yield one batch per group of consecutive rows with equal numeric ``keys``.

    Each group is held in memory, so group sizes must be bounded.
    """
    for group_batches in map(list, iter_group_streams(batches, *keys)):
        yield (
            group_batches[0]
            if len(group_batches) == 1
            else pa.concat_batches(group_batches)
        )


def _prepare_executors(spark: SparkSession) -> None:
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Ship the library to executors once per application, unless it was loaded from an archive."""
    package_dir = Path(marketgraph.__file__).parent
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(module_path.relative_to(package_dir.parent)),
                    module_path.read_bytes(),
                )
        folder = get_application_folder(spark)
        folder.write_bytes("marketgraph-tasks.zip", zip_buffer.getvalue())
        sc.addPyFile((folder / "marketgraph-tasks.zip").path)
        _shipped_to.add(sc.applicationId)
