"""File operations used by the jobs, for any file system that Spark can write to."""

import copy
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or the local disk, accessed using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(str(location))
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(raw_path)

    def __str__(self) -> str:
        return self._path.toString().removesuffix("/")

    def __add__(self, suffix: str) -> "SharedPath":
        new_path = copy.copy(self)
        new_path._path = self._hadoop_path(f"{self}{suffix}")
        return new_path

    def __truediv__(self, name: str) -> "SharedPath":
        return self + f"/{name}"

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def count_files(self) -> int:
        """Count the files under this path recursively."""
        return (
            self._fs.getContentSummary(self._path).getFileCount()
            if self.exists()
            else 0
        )

    def hidden_paths(self) -> Iterator[str]:
        """Recursively yield the relative paths of files and directories whose names Spark treats as hidden."""
        for entry in self._fs.listStatus(self._path):
            name = entry.getPath().getName()
            if (
                name.startswith(".")
                or (name.startswith("_") and "=" not in name)
                or name.endswith("._COPYING_")
            ):
                yield name
            elif entry.isDirectory():
                yield from (
                    f"{name}/{subpath}" for subpath in (self / name).hidden_paths()
                )

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a UTF-8 text file using `create_bytes`."""
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self + f".{uuid.uuid4().hex}.tmp"
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.move_to(self)

    def modified_millis(self) -> int:
        """Return the file's modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def move_to(self, target: "SharedPath") -> None:
        """Move this file or directory. Raise `FileExistsError` if `target` exists or the rename fails."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(str(target))

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._fs.mkdirs(self._path)

    def new_session_folder(self, prefix: str) -> "SharedPath":
        """Create a uniquely named subdirectory that is deleted when the Spark application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.make_folder()
        self._fs.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def new_temporary_folder(self, prefix: str) -> Iterator["SharedPath"]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        folder = self.new_session_folder(prefix)
        try:
            yield folder
        finally:
            self._fs.delete(folder._path, True)
            self._fs.cancelDeleteOnExit(folder._path)
