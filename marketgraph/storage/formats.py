"""File formats for stored tables. All are read with an explicit schema."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with the read and write options needed for a lossless round trip."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)
    partition_column: str | None = None

    def in_files_of(self, max_rows: int) -> FileFormat:
        """Return a copy that writes at most ``max_rows`` rows per file."""
        return replace(
            self,
            write_options={**self.write_options, "maxRecordsPerFile": str(max_rows)},
        )

    def partitioned_by(self, column: str) -> FileFormat:
        """Return a copy that partitions tables by ``column`` when that column is present."""
        return replace(self, partition_column=column)

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new folder."""
        writer = df.write
        if self.partition_column in df.columns:
            rebalanced_df = df.hint("rebalance", self.partition_column)
            writer = rebalanced_df.write.partitionBy(self.partition_column)
        writer.save(path, self.name, **self.write_options)

    def read(
        self, spark: SparkSession, schema: StructType, paths: Sequence[str]
    ) -> DataFrame:
        """Read all ``paths`` into a single DataFrame."""
        load = partial(
            spark.read.load, format=self.name, schema=schema, **self.read_options
        )
        if self.partition_column not in schema.names:
            return load(list(paths))
        # Partition discovery supports only one root path per read.
        return reduce(DataFrame.union, map(load, paths)).select(*schema.names)


PARQUET = FileFormat("parquet")

TEXT = FileFormat("text")

# RFC 4180 quoting: a quote is escaped by doubling it and a backslash is an ordinary character.
_QUOTING_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_DIALECT = {
    **_QUOTING_OPTIONS,
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# UTF-8 CSV with a header. Null is an empty field and an empty string is a pair of quotes. Multiline
# fields make files non-splittable, so the number of rows per file is capped.
CSV = FileFormat(
    "csv",
    write_options=_CSV_DIALECT,
    # By default Spark also reads quoted empty strings as null. With a null sentinel that never
    # occurs in the data, only unquoted empty fields become null.
    read_options={**_CSV_DIALECT, "multiLine": "true", "nullValue": uuid.uuid4().hex},
).in_files_of(2_000_000)
