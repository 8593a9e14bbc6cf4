"""Hadoop FileSystem wrappers for lightweight metadata operations on any storage Spark can access."""

import uuid
from collections import defaultdict
from typing import ClassVar

from pyspark.sql import SparkSession


class Location:
    """A local, HDFS or object-store path, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the folder does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries(pattern))

    def data_files(self) -> dict[str, int]:
        """Return file sizes by name for this folder, excluding the hidden files that Spark's readers skip."""
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in self._entries("[^_.]*")
            if entry.isFile()
        }

    def move_to(self, target: "Location") -> None:
        """Move this file or folder to `target`, which must not exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(target.path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, text: str) -> None:
        """Atomically create a file containing `text` in this folder. Raises `FileExistsError` if it exists."""
        temp_file = self / f"draft-{uuid.uuid4().hex}"
        target = self / name
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if target.exists() or not self._fs.rename(temp_file._path, target._path):
            self._fs.delete(temp_file._path, False)
            raise FileExistsError(target.path)

    def _entries(self, pattern: str) -> list:
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return (
            list(self._fs.listStatus(self._path, glob_filter)) if self.exists() else []
        )


class OwnFolder(Location):
    """A new, randomly named folder owned by the current run. These are the only folders the library deletes."""

    _made: ClassVar[dict[str, dict[str, "OwnFolder"]]] = defaultdict(dict)

    def __init__(self, parent: Location, prefix: str = ""):
        self.name = prefix + uuid.uuid4().hex
        super().__init__(parent.spark, f"{parent.path}/{self.name}")
        self._siblings = self._made[parent.path]
        self._siblings[self.name] = self

    @classmethod
    def made_in(cls, parent: Location) -> list["OwnFolder"]:
        """Return the folders that this run created in `parent` and has not yet removed."""
        return list(cls._made[parent.path].values())

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._siblings.pop(self.name, None)

    def remove_entry(self, name: str) -> None:
        """Delete a file or subfolder of this folder."""
        self._fs.delete((self / name)._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
        self._siblings.pop(self.name, None)
