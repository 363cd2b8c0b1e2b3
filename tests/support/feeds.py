"""Landing directories that tests populate one file at a time to control each micro-batch."""

import os
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from marketgraph.schema import DELIVERY_SCHEMA
from marketgraph.settings import Pacing
from marketgraph.sources.landing import stream_events
from marketgraph.streaming.job import StreamJob
from tests.support.marketplace import make_arrow_table, as_json
from tests.support.tables import rows_of

ONE_FILE_PER_BATCH = Pacing(files_per_batch=1, drain=True)


class JsonFeed:
    """A streaming source of JSON Lines files. Each line is given as an event or as raw text."""

    suffix = "json"

    def __init__(self, spark: SparkSession, path: Path) -> None:
        self.spark = spark
        self.path = path
        self._n_files = 0

    def land(self, *events) -> Path:
        self.path.mkdir(exist_ok=True)
        self._n_files += 1
        temp_path = self.path / f".{self._n_files}"
        self._write(temp_path, events)
        os.utime(temp_path, (self._n_files, self._n_files))
        return temp_path.rename(self.path / f"event_{self._n_files}.{self.suffix}")

    def run(self, job: StreamJob) -> list[tuple]:
        """Run the job with one micro-batch per new file and return its result rows."""
        job.run(self.stream(), ONE_FILE_PER_BATCH)
        return rows_of(job.result())

    def stream(self) -> DataFrame:
        return stream_events(self.spark, str(self.path), ONE_FILE_PER_BATCH)

    def _write(self, path: Path, events) -> None:
        path.write_text(
            "\n".join(e if isinstance(e, str) else as_json(e) for e in events)
        )


class ParquetFeed(JsonFeed):
    """A streaming source of Parquet files containing delivery records."""

    suffix = "parquet"

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(DELIVERY_SCHEMA).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(str(self.path))

    def _write(self, path: Path, events) -> None:
        pq.write_table(make_arrow_table("feed_events", events), path)


def delete_last_commit(job: StreamJob) -> None:
    """Simulate a crash between writing a batch's output and committing it to the checkpoint."""
    commits_dir = Path(job.checkpoint.path) / "commits"
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
