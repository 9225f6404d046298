"""Hadoop FileSystem operations that the DataFrame API does not provide."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def child_names(self) -> list[str]:
        """Return the names of this directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path.suffix(f".{uuid4().hex}.pending")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(content)
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self._location)

    def delete_tree(self) -> None:
        self._system.delete(self._path, True)
