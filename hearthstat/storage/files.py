"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Never overwrites or deletes files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._glob = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self.path_of(name)))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the entry names matching a glob, or an empty list if the directory is missing."""
        if not self.has(""):
            return []
        entries = self._files.listStatus(
            self._hadoop_path(self.path), self._glob(pattern)
        )
        return [entry.getPath().getName() for entry in entries]

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not already exist."""
        paths = (
            self._hadoop_path(self.path_of(entry_name))
            for entry_name in (name, new_name)
        )
        if self.has(new_name) or not self._files.rename(*paths):
            raise OSError(f"Could not rename {self.path_of(name)} to {new_name}.")

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file, which must not already exist."""
        with closing(
            self._files.create(self._hadoop_path(self.path_of(name)), False)
        ) as stream:
            stream.write(content)

    def read_bytes(self, name: str) -> bytes:
        with closing(self._files.open(self._hadoop_path(self.path_of(name)))) as stream:
            return bytes(stream.readAllBytes())

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()
