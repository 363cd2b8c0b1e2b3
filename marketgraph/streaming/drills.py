"""Recovery drills: deliberately interrupt a job and restart it from its checkpoint.

They verify that recovery on a given cluster and file system causes no data loss or double counting.
"""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from marketgraph.schema import Graph
from marketgraph.sources.replay import Replay
from marketgraph.storage.folder import Folder
from marketgraph.streaming.counts import ActionCounts
from marketgraph.streaming.graphs import GraphExport


class _FailingGraphExport(GraphExport):
    """Injects a failure after publishing batch ``fail_at``, before Spark commits the batch."""

    def __init__(self, folder: Folder, fail_at: int) -> None:
        super().__init__(folder)
        self.interrupted = False
        self._fail_at = fail_at

    def export_batch(self, batch: DataFrame, batch_id: int) -> None:
        super().export_batch(batch, batch_id)
        if batch_id == self._fail_at:
            self.interrupted = True
            raise InterruptedError(
                f"recovery drill: batch {batch_id} is interrupted on purpose"
            )


def stop_and_resume_counts(
    replay: Replay, folder: Folder, stop_fraction: float = 0.5
) -> DataFrame:
    """Count a fraction of the input, stop with windows still open, then resume on the remainder."""
    ActionCounts(folder).run_replay(replay, stop_fraction)
    resumed_job = ActionCounts(folder)
    resumed_job.run_replay(replay)
    resumed_job.table.compact()
    return resumed_job.result()


def fail_and_recover_export(replay: Replay, folder: Folder) -> Graph:
    """Fail the graph job at its middle batch, then restart it so that the batch is reprocessed."""
    failing_job = _FailingGraphExport(folder, fail_at=replay.n_batches // 2)
    try:
        failing_job.run_replay(replay)
    except StreamingQueryException:
        if not failing_job.interrupted:
            raise
    recovered_job = GraphExport(folder)
    recovered_job.run_replay(replay)
    return recovered_job.cumulative()
