"""Publish multiple tables atomically, so that readers never see a partial version.

Example folder layout::

    0000000007.001/vertices/     first attempt at version 7, interrupted by a failure
    0000000007.002/vertices/     second attempt
    0000000007.002/edges/
    _CURRENT                     {"current": "0000000007.002", "versions": [...]}

Tables are never overwritten. A version is committed once it is listed in the pointer file, which is
replaced atomically. A retry supersedes the earlier attempt in that file, which turns Spark's
at-least-once batch delivery into exactly-once output. Readers never list the folder. Each folder
supports a single writer.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from itertools import accumulate, count
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from marketgraph.storage.folder import Folder, OwnedFolder
from marketgraph.storage.formats import PARQUET, FileFormat

POINTER = "_CURRENT"

# Tables that gain a version per batch are compacted when they exceed this many versions.
MAX_VERSIONS = 24


@dataclass(frozen=True)
class Version:
    """A published version, whose tables are subfolders of the folder ``name``.

    ``notes`` holds small JSON-serializable metadata. ``folded`` marks a compacted version, which
    supersedes the versions merged into it.
    """

    name: str
    number: int
    n_bytes: int
    folded: bool
    notes: Mapping[str, Any]


class VersionedTables:
    """A versioned store for a set of tables, defined by a mapping from table name to schema."""

    def __init__(
        self,
        folder: Folder,
        schemas: Mapping[str, StructType | str],
        file_format: FileFormat = PARQUET,
    ) -> None:
        self.folder = folder
        self._schemas = {
            name: StructType.fromDDL(schema) if isinstance(schema, str) else schema
            for name, schema in schemas.items()
        }
        self._format = file_format
        self._folded_format = (
            file_format if file_format.name == PARQUET.name else PARQUET
        )
        self._own: dict[str, OwnedFolder] = {}
        self._folded_away: list[Version] = []

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        version_number: int | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Version:
        """Publish the next version, or ``version_number``, replacing any earlier attempt at it."""
        versions = self.newest_first()
        version_number = (
            self.next_number() if version_number is None else version_number
        )
        if any(
            version.folded and version.number >= version_number for version in versions
        ):
            raise ValueError(
                f"version {version_number} of {self.folder.path} has been folded into others"
            )
        new_version = self._write(tables, version_number, notes or {}, folded=False)
        self._point_at(
            [new_version, *(v for v in versions if v.number != version_number)]
        )
        return new_version

    def publish_each(
        self,
        tables: Mapping[str, DataFrame],
        version_column: str,
        version_numbers: Iterable[int],
    ) -> None:
        """Publish each of ``version_numbers``, assigning rows to versions by ``version_column``.

        Each table is written in one pass, and all versions are committed atomically. Numbers at or
        below the latest published version are skipped, so the call is idempotent.
        """
        next_number = self.next_number()
        pending_numbers = [
            number for number in version_numbers if number >= next_number
        ]
        if not pending_numbers:
            return
        staging = self.folder.claim(f"draft-{uuid.uuid4().hex}")
        try:
            folder_names = {number: self._claim(number) for number in pending_numbers}
            for table_name in self._schemas:
                df = tables[table_name].select(
                    *self._columns(table_name), version_column
                )
                self._format.partitioned_by(version_column).write(
                    df, (staging / table_name).path
                )
                written_partitions = set((staging / table_name).names())
                for number, folder_name in folder_names.items():
                    target = self._own[folder_name] / table_name
                    if f"{version_column}={number}" in written_partitions:
                        staging.hand_over(
                            f"{table_name}/{version_column}={number}", target
                        )
                    else:
                        self._format.write(self.read(table_name, None), target.path)
        finally:
            staging.remove()
        new_versions = (
            Version(name, n, self._own[name].size_in_bytes(), False, {})
            for n, name in folder_names.items()
        )
        self._point_at([*new_versions, *self.newest_first()])

    def newest_first(self) -> list[Version]:
        """Return the published versions, newest first."""
        if not (self.folder / POINTER).exists():
            return []
        entries = json.loads(self.folder.read_text(POINTER))["versions"]
        return [Version(**entry) for entry in entries]

    def latest(self, before: int | None = None) -> Version | None:
        """Return the latest version, optionally limited to those numbered below ``before``."""
        return next(
            (v for v in self.newest_first() if before is None or v.number < before),
            None,
        )

    def next_number(self) -> int:
        """Return the next version number, starting at 0."""
        latest = self.latest()
        return latest.number + 1 if latest else 0

    def read(self, name: str, version: Version | None) -> DataFrame:
        """Read a table from one version, or return an empty DataFrame if ``version`` is None."""
        return self.read_all(name, [version] if version else [])

    def read_all(
        self, name: str, versions: Iterable[Version] | None = None
    ) -> DataFrame:
        """Read the union of a table across ``versions``, defaulting to all published versions."""
        spark = self.folder.spark
        schema = self._schemas[name]
        versions = self.newest_first() if versions is None else list(versions)
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        result_df = None if versions else spark.range(1).select(*null_columns).limit(0)
        for is_compacted in {version.folded for version in versions}:
            paths = [
                (self.folder / v.name / name).path
                for v in versions
                if v.folded == is_compacted
            ]
            df = (self._folded_format if is_compacted else self._format).read(
                spark, schema, paths
            )
            result_df = df if result_df is None else result_df.union(df)
        return result_df

    def fold(
        self,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        max_versions: int | None = None,
    ) -> None:
        """Compact when there are more than ``max_versions``, for tables read across versions.

        Recent versions are rewritten as one, with ``compact_fn`` applied to their rows. An older
        version is included only once they exceed half its size, so small batches do not rewrite a
        large base. The latest version is excluded because its batch may still be replayed.
        """
        candidates = self.newest_first()[1:]
        cumulative_bytes = list(accumulate(version.n_bytes for version in candidates))
        older_versions = enumerate(candidates[1:], 1)
        eligible_indices = [
            i for i, v in older_versions if v.n_bytes < 2 * cumulative_bytes[i - 1]
        ]
        if eligible_indices and len(candidates) >= (max_versions or MAX_VERSIONS):
            self.merge(candidates[: eligible_indices[-1] + 1], compact_fn)

    def merge(
        self,
        source_versions: list[Version],
        compact_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge consecutive versions, given newest first, applying ``compact_fn`` to their rows."""
        tables = {
            name: compact_fn(self.read_all(name, source_versions))
            for name in self._schemas
        }
        merged = self._write(
            tables, source_versions[0].number, source_versions[0].notes, folded=True
        )
        self._point_at(
            [merged, *(v for v in self.newest_first() if v not in source_versions)]
        )
        # Retain the replaced versions until the next merge, as readers may still be using them.
        self._remove_own(self._folded_away)
        self._folded_away = source_versions

    def retire(self, before: int) -> None:
        """Delete versions numbered below ``before``, but only those this instance published."""
        versions = self.newest_first()
        if expired := [
            v for v in versions if v.number < before and v.name in self._own
        ]:
            self._point_at([version for version in versions if version not in expired])
            self._remove_own(expired)

    def _write(
        self,
        tables: Mapping[str, DataFrame],
        version_number: int,
        notes: Mapping[str, Any],
        folded: bool,
    ) -> Version:
        folder_name = self._claim(version_number)
        target = self._own[folder_name]
        file_format = self._folded_format if folded else self._format
        for table_name in self._schemas:
            file_format.write(
                tables[table_name].select(*self._columns(table_name)),
                (target / table_name).path,
            )
        return Version(
            folder_name, version_number, target.size_in_bytes(), folded, notes
        )

    def _claim(self, version_number: int) -> str:
        candidate_names = (
            f"{version_number:010d}.{attempt:03d}" for attempt in count(1)
        )
        folder_name = next(
            name for name in candidate_names if not (self.folder / name).exists()
        )
        self._own[folder_name] = self.folder.claim(folder_name)
        return folder_name

    def _columns(self, table_name: str) -> list[str]:
        return [
            "`" + column.replace("`", "``") + "`"
            for column in self._schemas[table_name].names
        ]

    def _point_at(self, versions: list[Version]) -> None:
        entries = [
            vars(version) for version in sorted(versions, key=lambda v: -v.number)
        ]
        pointer = {
            "current": entries[0]["name"] if entries else None,
            "versions": entries,
        }
        self.folder.swap_text(POINTER, json.dumps(pointer))

    def _remove_own(self, versions: list[Version]) -> None:
        for name in self._own.keys() & {version.name for version in versions}:
            self._own.pop(name).remove()


def publish_tables(
    folder: Folder, tables: Mapping[str, DataFrame], file_format: FileFormat = PARQUET
) -> dict[str, DataFrame]:
    """Atomically publish ``tables`` as the current version in ``folder`` and read them back."""
    schemas = {name: df.schema for name, df in tables.items()}
    store = VersionedTables(folder, schemas, file_format)
    version = store.publish(tables)
    return {name: store.read(name, version) for name in tables}


def publish_table(folder: Folder, rows: DataFrame) -> DataFrame:
    """Publish a single table as the current version in ``folder`` and read it back."""
    return publish_tables(folder, {"rows": rows})["rows"]
