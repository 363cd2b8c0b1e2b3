"""Run a pipeline of stages over a stored corpus, with checkpoints for resuming a failed run."""

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketgraph.llm.steps import shuffle_cleanup
from marketgraph.sources.tables import get_table_location
from marketgraph.storage.folder import Folder, OwnedFolder
from marketgraph.storage.scratch import create_scratch_folder, scratch_scope
from marketgraph.storage.versions import VersionedTables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    output_dir: str | None = None,
) -> DataFrame:
    """Run named stages on the stored documents, writing each output as Parquet for the next stage.

    With ``output_dir``, each stage publishes its table under ``<number>-<name>``. A rerun skips
    completed stages unless the documents' path or size has changed or an upstream stage was
    recomputed. Code changes are not detected and require a new output directory.

    Without ``output_dir``, each table is deleted once the next is written, so at most two copies of
    the corpus exist. In both cases, a stage's scratch tables are deleted when it finishes.
    """
    source = get_table_location(spark, data_dir, "documents")
    docs = spark.read.parquet(source.path)
    version_token = f"{source.uri()} {source.size_in_bytes()}"
    previous_folder = None
    for stage_number, (name, stage) in enumerate(stages, 1):
        label = f"{stage_number}-{name}"
        folder = (
            Folder(spark, output_dir) / label
            if output_dir
            else create_scratch_folder(spark, label)
        )
        docs, version_token = _stored(
            folder, version_token, partial(stage, spark, docs, data_dir)
        )
        if isinstance(previous_folder, OwnedFolder):
            previous_folder.remove()
        previous_folder = folder
    return docs


def _stored(
    folder: Folder, input_token: str, compute: Callable[[], DataFrame]
) -> tuple[DataFrame, str]:
    """Return the stored table and its version token, computing it if missing or its input changed."""
    version = VersionedTables(folder, {}).latest()
    if version is None or version.notes["input"] != input_token:
        with scratch_scope():
            df = compute()
            store = VersionedTables(folder, {"rows": df.schema})
            output_token = uuid.uuid4().hex
            schema = df.schema.jsonValue()
            metadata = {"input": input_token, "stamp": output_token, "schema": schema}
            with shuffle_cleanup(folder.spark):
                version = store.publish({"rows": df}, notes=metadata)
    store = VersionedTables(
        folder, {"rows": StructType.fromJson(version.notes["schema"])}
    )
    return store.read("rows", version), version.notes["stamp"]
