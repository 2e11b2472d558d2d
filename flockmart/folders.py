"""Directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self._location.getName()

    def path_of(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    def address_of(self, name: str) -> str:
        """Return the fully qualified URI of an entry."""
        return self._files.makeQualified(self._location.suffix(f"/{name}")).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._location.suffix(f"/{name}"))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def create_empty_file(self, name: str) -> None:
        self._files.create(self._location.suffix(f"/{name}"), False).close()

    def move(self, name: str, target: Folder) -> None:
        """Move an entry to another directory on the same file system without overwriting."""
        self._files.mkdirs(target._location)
        paths = (folder._location.suffix(f"/{name}") for folder in (self, target))
        if target.has(name) or not self._files.rename(*paths):
            raise OSError(f"could not move {self.path_of(name)} into {target.path}")

    def set_modified(self, name: str, epoch_millis: int) -> None:
        self._files.setTimes(self._location.suffix(f"/{name}"), epoch_millis, -1)


class OwnedFolder(Folder):
    """A directory with a unique random name, created on first write.

    Only this subclass supports removal, so the library never deletes data it did not create.
    """

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, parent.path_of(f"{prefix}-{uuid4().hex}"))

    def remove(self) -> None:
        self._files.delete(self._location, True)
