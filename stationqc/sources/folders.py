"""File utilities for any Hadoop-compatible file system (local, HDFS, object store)."""

import uuid

from pyspark.sql import SparkSession

# Uniquely named directories created by this process. Only these and their contents can be deleted.
_CREATED_DIRS: set[str] = set()


class HadoopDirectory:
    """A directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._root = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._root)

    def create_unique(self, prefix: str) -> str:
        """Create a uniquely named subdirectory and return its name."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        _CREATED_DIRS.add(f"{self.path}/{name}")
        return name

    def create_temporary(self, prefix: str) -> str:
        """Create a unique subdirectory that is deleted on application exit and return its path."""
        name = self.create_unique(prefix)
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    def discard(self, name: str) -> None:
        """Delete a directory this process created with `create_unique`, or one nested inside it.

        This is a no-op for any other directory.
        """
        if (
            f"{self.path}/{name.partition('/')[0]}" in _CREATED_DIRS
            and ".." not in name.split("/")
        ):
            self._fs.cancelDeleteOnExit(self._child(name))
            self._fs.delete(self._child(name), True)
            _CREATED_DIRS.discard(f"{self.path}/{name}")

    def holds(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._fs.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        matches = self._fs.globStatus(self._child(pattern)) or []
        return [match.getPath().getName() for match in matches]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name, or None, without fetching the others from the JVM."""
        matches = self._fs.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def move(self, name: str, new_name: str) -> None:
        """Atomically rename an entry, raising OSError if the destination already exists."""
        if self.holds(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_name, name)

    def _child(self, name: str):
        return self._root.suffix(f"/{name}")
