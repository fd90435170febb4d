"""File system operations that the DataFrame API does not provide."""

from collections.abc import Iterable
from contextlib import closing
from datetime import date

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop file system, which is resolved from the URI scheme."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def children(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def parents_of_matches(self) -> list[str]:
        """Expand the path as a glob pattern and return the parent directory name of each match."""
        matches = self._files.globStatus(self._path) or []
        return [match.getPath().getParent().getName() for match in matches]

    def any_data_file(self) -> str | None:
        """Return the path of any non-hidden file in the directory, or None if there is none."""
        if not self.exists():
            return None
        paths = (entry.getPath() for entry in self._files.listStatus(self._path))
        data_files = (
            path for path in paths if not path.getName().startswith(("_", "."))
        )
        return next((path.toString() for path in data_files), None)


class MarkerFile(HadoopPath):
    """A small text file that persists state between runs."""

    def read(self) -> str:
        """Return the file's contents, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write(self, text: str) -> None:
        """Overwrite the file with ``text``."""
        with closing(self._files.create(self._path)) as stream:
            stream.write(bytearray(text.encode()))

    def read_days(self) -> set[date]:
        """Return the dates listed in the file."""
        return set(map(date.fromisoformat, self.read().split()))

    def write_days(self, days: Iterable[date]) -> None:
        """Overwrite the file with the sorted dates, one per line."""
        self.write("".join(f"{day}\n" for day in sorted(days)))


class ManagedFolder(HadoopPath):
    """A directory created and owned by this object. Only such directories may be deleted.

    It exists until :meth:`remove` is called or the application exits.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.path = path
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
