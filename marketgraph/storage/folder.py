"""Folder operations using the Hadoop FileSystem API, which supports every scheme Spark reads."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# File systems with atomic rename. Object stores instead expose a file only once it is complete.
_ATOMIC_RENAME_SCHEMES = ("hdfs", "viewfs", "webhdfs", "swebhdfs")


@dataclass(frozen=True)
class Folder:
    """A path on a local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._location).toUri().toString()

    def is_mounted(self) -> bool:
        """Return whether the path is on a locally mounted file system."""
        return self._files.getUri().getScheme() == "file"

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        if not self._files.mkdirs(self._location):
            raise OSError(f"cannot create {self.path}")
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as one string to avoid several Py4J calls per entry.
        statuses = self._files.listStatus(self._location)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def size_in_bytes(self) -> int:
        """Return the total size of all files under this path."""
        return self._files.getContentSummary(self._location).getLength()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file. Fails if it exists."""
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def swap_text(self, name: str, text: str) -> None:
        """Atomically replace the contents of a small pointer file."""
        target_path = (self / name)._location
        temp_path = (self / f"{name}.next")._location
        use_rename = (
            self.is_mounted()
            or self._files.getUri().getScheme() in _ATOMIC_RENAME_SCHEMES
        )
        # Bypass the checksum file, which could not be replaced in the same atomic operation.
        fs = self._files.getRawFileSystem() if self.is_mounted() else self._files
        stream = fs.create(temp_path if use_rename else target_path, True)
        stream.write(text.encode())
        stream.close()
        if self.is_mounted():
            if not fs.rename(temp_path, target_path):
                raise OSError(f"cannot update {name} in {self.path}")
        elif use_rename:
            rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
            options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context_cls = self._java("org.apache.hadoop.fs.FileContext")
            context_cls.getFileContext(fs.getUri(), fs.getConf()).rename(
                temp_path, target_path, options
            )

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def deliver(self, name: str, target: Folder, modified_millis: int) -> None:
        """Set a completed file's modification time and move it into ``target``."""
        source_path = (self / name)._location
        self._files.setTimes(source_path, modified_millis, -1)
        if not self._files.rename(source_path, (target / name)._location):
            raise OSError(f"cannot move {name} from {self.path} to {target.path}")

    def claim(self, name: str) -> OwnedFolder:
        """Create a subfolder owned by this run. Fails if it exists."""
        child = OwnedFolder(self.spark, (self / name).path)
        if child.exists():
            raise FileExistsError(child.path)
        child.create()
        return child

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _location(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedFolder(Folder):
    """A folder created by :meth:`Folder.claim` in this run. Only these folders are ever deleted."""

    def hand_over(self, name: str, target: Folder) -> None:
        """Move one of the folder's entries to the new path ``target``."""
        if not self._files.rename((self / name)._location, target._location):
            raise OSError(f"cannot move {name} from {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._location, True)
