"""Basic file operations for any file system that Spark can read."""

from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on the cluster's file system. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark

    @cached_property
    def _fs(self) -> JavaObject:
        return self._resolve("").getFileSystem(self._spark._jsc.hadoopConfiguration())

    def _resolve(self, name: str) -> JavaObject:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of a file or directory."""
        return self._fs.makeQualified(self._resolve(name)).toUri().toString()

    def has(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._resolve(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted names that match the pattern."""
        matches = self._fs.globStatus(self._resolve(pattern)) or []
        return [_relative_name(match, pattern) for match in matches]

    def last_match(self, pattern: str) -> str | None:
        """Return the last :meth:`glob` match, if any, without fetching the others from the JVM."""
        matches = self._fs.globStatus(self._resolve(pattern))
        return _relative_name(matches[-1], pattern) if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new UTF-8 file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file. Existing files are never overwritten."""
        stream = self._fs.create(self._resolve(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination exists."""
        if self.has(new_name):
            raise FileExistsError(f"{self.path}/{new_name} exists already")
        self.make(new_name.rpartition("/")[0])
        if not self._fs.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def swap_in(self, staging_name: str, target_name: str, backup_name: str) -> None:
        """Back up any existing target and move the staged path into place. Roll back on failure."""
        if self.has(target_name):
            self.rename(target_name, backup_name)
        try:
            self.rename(staging_name, target_name)
        finally:
            if not self.has(target_name) and self.has(backup_name):
                self.rename(backup_name, target_name)

    def make(self, name: str) -> None:
        """Create a directory and its parents if they do not exist."""
        if not self._fs.mkdirs(self._resolve(name)):
            raise OSError(f"Could not make {name} in {self.path}")

    def make_temporary(self, name: str) -> "OwnFolder":
        """Create a new directory and mark it for deletion when the application exits."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name} exists already")
        self.make(name)
        self._fs.deleteOnExit(self._resolve(name))
        return OwnFolder(self._spark, f"{self.path}/{name}")


class OwnFolder(Folder):
    """A directory created by the current run. Only these directories support deletion."""

    def remove(self, name: str = "") -> None:
        """Delete an entry recursively, or the whole directory if no name is given."""
        self._fs.delete(self._resolve(name), True)
        self._fs.cancelDeleteOnExit(self._resolve(name))


def _relative_name(file_status: JavaObject, pattern: str) -> str:
    depth = pattern.count("/") + 1
    return "/".join(file_status.getPath().toString().split("/")[-depth:])
