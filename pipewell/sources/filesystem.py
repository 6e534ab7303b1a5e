"""Hadoop FileSystem operations that Spark's reader and writer lack, for any storage that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or local disk. The file system is resolved from the path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def absolute(self) -> str:
        """Return the fully qualified path without URL encoding, as Spark's readers and catalog expect."""
        return self._fs.makeQualified(self._path).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._fs.makeQualified(self._path).depth()

    def size(self) -> int:
        """Return the total size of the folder's files in bytes."""
        return self._fs.getContentSummary(self._path).getLength()

    def contains(self, name: str) -> bool:
        """Return whether the relative path exists under the folder."""
        return self._fs.exists(self._path.suffix(f"/{name}"))

    def read_text(self, name: str) -> str:
        """Read a small text file from the folder."""
        stream = self._fs.open(self._path.suffix(f"/{name}"))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def move_to(self, destination: "Folder") -> None:
        """Move the folder to ``destination``, which must not exist."""
        self._fs.mkdirs(destination._path.getParent())
        if destination.exists() or not self._fs.rename(self._path, destination._path):
            raise OSError(f"Cannot move {self.path} to {destination.path}")


class OwnFolder(Folder):
    """A uniquely named subfolder. Only this class supports deletion, as it cannot hold another writer's files."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    def create(self) -> None:
        """Create the empty folder. Spark's writer does this automatically."""
        self._fs.mkdirs(self._path)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically."""
        temp_path = self._path.suffix(f"/{name}.draft")
        stream = self._fs.create(temp_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path.suffix(f"/{name}")):
            raise OSError(f"Cannot write {name} in {self.path}")

    def move_entry(self, name: str, destination: "OwnFolder") -> None:
        """Move an entry to another folder atomically."""
        if not self._fs.rename(
            self._path.suffix(f"/{name}"), destination._path.suffix(f"/{name}")
        ):
            raise OSError(f"Cannot move {name} from {self.path} to {destination.path}")

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion on application exit. It must already exist."""
        self._fs.deleteOnExit(self._path)
