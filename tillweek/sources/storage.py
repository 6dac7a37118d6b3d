"""File system operations used for publishing, on any storage that Spark supports."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class StoragePath:
    """A path on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._location}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, such as ``hdfs://host/folder``."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Like ``create``, for UTF-8 text."""
        self.create(text.encode("utf-8"))

    def create(self, content: bytes) -> None:
        """Create this file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self} was created by another writer")

    def move_to(self, destination: StoragePath) -> None:
        """Move this file or folder to ``destination``, which must not already exist."""
        self._files.mkdirs(destination._path.getParent())
        if destination.exists() or not self._files.rename(
            self._path, destination._path
        ):
            raise OSError(f"Could not move {self} to {destination}")

    def new_folder(self, prefix: str) -> ManagedFolder:
        """Return the path of a uniquely named subfolder."""
        return ManagedFolder(self._spark, f"{self._location}/{prefix}-{uuid4().hex}")


class ManagedFolder(StoragePath):
    """A folder owned by the current run. Only managed folders can be deleted."""

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and mark it for deletion when the Spark application ends."""
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
