"""Compact small files from the landing folder into a checksum-verified archive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, octet_length, sha2

from marketgraph.functions.times import utc_day
from marketgraph.operators.dashboard import RECENT_LIMIT
from marketgraph.sources.tables import SCHEMAS
from marketgraph.storage.folder import Folder
from marketgraph.storage.formats import PARQUET
from marketgraph.storage.scratch import materialize, scratch_scope
from marketgraph.storage.versions import VersionedTables

_MANIFEST_SCHEMA = (
    "file_id bigint, file_name string, modified_at timestamp, archive_day date, n_bytes bigint, "
    "sha256 string"
)


class FileArchive:
    """Archive of landed files, partitioned by UTC modification date and tracked in a manifest.

    A run is committed only when its manifest entries are published. The next run overwrites an
    interrupted one, so no files are lost or duplicated.
    """

    def __init__(self, folder: Folder) -> None:
        schemas = {"files": f"{SCHEMAS['event_files']}, archive_day date"}
        self._days = VersionedTables(
            folder / "days", schemas, PARQUET.partitioned_by("archive_day")
        )
        self._manifest = VersionedTables(
            folder / "manifest", {"files": _MANIFEST_SCHEMA}
        )

    def add(self, files: DataFrame, spared: int = RECENT_LIMIT) -> None:
        """Archive ``*.json`` files not yet in the manifest, skipping the newest ``spared`` files."""
        files = files.filter(col("file_name").endswith(".json"))
        latest_files = files.orderBy(desc("modified_at"), desc("file_id")).limit(spared)
        pending_files = (
            files.join(latest_files.select("file_id"), "file_id", "left_anti")
            .join(self.manifest(), "file_id", "left_anti")
            .withColumn("archive_day", utc_day("modified_at"))
        )
        with scratch_scope():
            expected = materialize(_build_manifest_entries(pending_files))
            if expected.isEmpty():
                return
            version_number = self._manifest.next_number()
            archived_files = self._days.read(
                "files", self._days.publish({"files": pending_files}, version_number)
            )
            actual = materialize(_build_manifest_entries(archived_files))
            if (
                actual.count() != expected.count()
                or not expected.exceptAll(actual).isEmpty()
            ):
                raise OSError(
                    f"the archive in {self._days.folder.path} differs from its input"
                )
            self._manifest.publish({"files": actual}, version_number)
        self._manifest.fold()

    def manifest(self) -> DataFrame:
        """Return the manifest of verified files, which are safe to delete from the landing folder."""
        return self._manifest.read_all("files")

    def restore(self, day: date) -> DataFrame:
        """Return the original files for ``day``, reading only that day's partitions."""
        next_version_number = self._manifest.next_number()
        committed_versions = (
            version
            for version in self._days.newest_first()
            if version.number < next_version_number
        )
        files = self._days.read_all("files", committed_versions)
        return files.filter(col("archive_day") == day).drop("archive_day")


def _build_manifest_entries(files: DataFrame) -> DataFrame:
    n_bytes = octet_length("content").cast("bigint")
    return files.withColumns({"n_bytes": n_bytes, "sha256": sha2("content", 256)}).drop(
        "content"
    )
