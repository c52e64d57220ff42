"""Basic file operations for any file system that Spark can access."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem that contains `directory`."""

    def __init__(self, spark: SparkSession, directory: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(directory).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names visible to Spark, or [] if the directory is missing."""
        if not self.exists(directory):
            return []
        entries = self._system.listStatus(self._path(directory))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(
            name for name in names if "=" in name or not name.startswith(("_", "."))
        )

    def last_name(self, directory: str, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, if any."""
        escaped_dir = "".join(
            f"\\{char}" if char in "*?[]{}\\" else char for char in directory
        )
        matches = self._system.globStatus(self._path(f"{escaped_dir}/{pattern}"))
        return matches[-1].getPath().getName() if matches else None

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def make_temporary_folder(self, parent_dir: str) -> str:
        """Create a directory under `parent_dir` that is deleted on application exit."""
        temp_dir = self.qualified(f"{parent_dir}/fleetlens-{uuid4().hex}")
        self.make_folder(temp_dir)
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir

    def remove_own_folder(self, directory: str) -> None:
        """Recursively delete a scratch directory that the caller created during this run."""
        self._system.cancelDeleteOnExit(self._path(directory))
        self._system.delete(self._path(directory), True)

    def read_text(self, path: str, default: str | None = None) -> str:
        """Read a small text file. If it is missing and `default` is given, return `default`."""
        if default is not None and not self.exists(path):
            return default
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        if self.exists(path):
            raise FileExistsError(f"Another job has written {path}")
        temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}"
        self._put(temp_path, text)
        if not self._system.rename(self._path(temp_path), self._path(path)):
            raise OSError(f"Could not write {path}")

    def overwrite_text(self, path: str, text: str) -> None:
        (self._put if self.exists(path) else self.write_text)(path, text)

    def _put(self, path: str, text: str) -> None:
        stream = self._system.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
