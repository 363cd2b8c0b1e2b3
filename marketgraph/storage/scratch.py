"""Intermediate results, stored in the cluster's shared folder to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from marketgraph.session import is_local_mode
from marketgraph.storage.folder import Folder, OwnedFolder

_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="marketgraph-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def get_application_folder(spark: SparkSession) -> Folder:
    """Return this application's subfolder of the shared folder."""
    return get_shared_folder(spark) / f"marketgraph-{spark.sparkContext.applicationId}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Create an empty, uniquely named folder under the application folder."""
    folder = get_application_folder(spark).claim(f"{prefix}-{uuid.uuid4().hex}")
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the folder at ``output_dir``, or a new scratch folder if none is given."""
    return (
        Folder(spark, output_dir)
        if output_dir
        else create_scratch_folder(spark, "output")
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch folders created in a ``with`` block and delete them on exit."""
    tracked_folders: list[OwnedFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def materialize(rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage, gives the optimizer accurate size statistics for join planning, and
    enables column pruning downstream. Iterative callers can pass the previous materialized result
    as ``replacing`` to release it after the write.
    """
    folder = create_scratch_folder(rows.sparkSession, "table")
    rows.write.parquet((folder / "rows").path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        (folder / "rows").path
    )
    _materialized_folders[materialized_df] = folder
    if replacing is not None:
        release(replacing)
    return materialized_df


def release(df: DataFrame) -> None:
    """Delete the files backing a result of :func:`materialize`. No-op for any other DataFrame."""
    if df in _materialized_folders:
        _materialized_folders.pop(df).remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of an iterative computation with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame, fill: bool = False) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost blocks are recomputed.

    ``fill`` populates the cache eagerly. Only then can downstream plans rely on its partitioning.
    """
    rows.persist()
    try:
        if fill:
            rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
