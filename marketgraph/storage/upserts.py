"""A keyed table that supports upserts without a full rewrite."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, rank

from marketgraph.storage.folder import Folder
from marketgraph.storage.versions import Version, VersionedTables


class UpsertTable:
    """A merge-on-read Parquet table with last-write-wins semantics per key.

    An upsert writes only its input rows. Rows hold full values rather than increments, so upserts
    are idempotent. Above ``compact_after`` versions, the updates are compacted together. They are
    merged into the base version only once they are comparable to it in size.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        compact_after: int | None = None,
    ) -> None:
        self._store = VersionedTables(folder, {"rows": f"{schema}, _version bigint"})
        self._keys = keys
        self._compact_after = compact_after

    def upsert(self, df: DataFrame) -> None:
        """Insert rows for new keys and replace the rows of existing keys."""
        self.upsert_in_turns(df, lit(0), 1)

    def upsert_in_turns(
        self, df: DataFrame, upsert_index: Column, n_upserts: int
    ) -> None:
        """Apply ``n_upserts`` upserts in one write, ordered by the zero-based ``upsert_index``."""
        first_version = self._store.next_number()
        versioned_df = df.withColumn(
            "_version", upsert_index.cast("bigint") + first_version
        )
        self._store.publish({"rows": versioned_df}, first_version + n_upserts - 1)
        self._store.fold(self._newest, self._compact_after)

    def current(self) -> DataFrame:
        """Return the latest rows for each key."""
        versions = self._store.newest_first()
        df = self._store.read_all("rows", versions)
        return (self._newest(df) if _has_unmerged_upserts(versions) else df).drop(
            "_version"
        )

    def compact(self) -> None:
        """Compact the base and all updates into one version containing every current row."""
        versions = self._store.newest_first()
        if _has_unmerged_upserts(versions):
            self._store.merge(versions, self._newest)

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self._keys).orderBy(desc("_version"))
        )
        return df.withColumn("_age", version_rank).filter(col("_age") == 1).drop("_age")


def _has_unmerged_upserts(versions: list[Version]) -> bool:
    """Return whether multiple upserts are unmerged. A version is numbered by its last upsert."""
    return len(versions) > 1 or any(v.number > 0 and not v.folded for v in versions)
