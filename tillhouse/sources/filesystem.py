"""Metadata operations on any Hadoop-compatible file system. No table data is read or written."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed with the session's Hadoop configuration and credentials.

    `path` is fully qualified, because the catalog would resolve a relative path differently.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._spark = spark
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._hadoop_path = self._files.makeQualified(hadoop_path)
        self.path: str = self._hadoop_path.toString()

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return (
            self.exists() and self._files.getFileStatus(self._hadoop_path).isDirectory()
        )

    def size_bytes(self) -> int:
        """Return the size of this file, or the total size of all files under this folder."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def modified_millis(self) -> int:
        return self._files.getFileStatus(self._hadoop_path).getModificationTime()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._hadoop_path.depth()

    def child_names(self) -> list[str]:
        """Return the names of this folder's children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            child.getPath().getName()
            for child in self._files.listStatus(self._hadoop_path)
        ]

    def child_numbers(self) -> list[int]:
        """Return the numeric child names as sorted integers."""
        return sorted(map(int, filter(str.isdigit, self.child_names())))

    def make_folder(self) -> str:
        """Create this folder if it does not exist, and return its path."""
        self._files.mkdirs(self._hadoop_path)
        return self.path

    def make_temporary_folder(self) -> None:
        """Create this folder, which must not exist yet, and delete it on application exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        self._files.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        """Recursively delete this path. Only use on paths that the caller created in this run."""
        self._files.delete(self._hadoop_path, True)

    def claim(self) -> str:
        """Mark this folder as job output that a rerun may overwrite, and return its path.

        Raises `FileExistsError` for a non-empty folder with no marker file, since no job wrote it.
        The marker is stored next to the folder so that it survives an overwrite.
        """
        parent, _, name = self.path.rpartition("/")
        marker = Location(self._spark, f"{parent}/_{name}.job_output")
        if not marker.exists():
            if self.child_names():
                raise FileExistsError(
                    f"{self.path} was not written by a job and is left as it is"
                )
            marker.publish_text("")
        return self.path

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        self.publish(text.encode("utf-8"))

    def publish(self, content: bytes) -> None:
        """Create this small file atomically, so that readers never see a partial write."""
        temp_path = self._hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._hadoop_path):
            raise FileExistsError(self.path)
