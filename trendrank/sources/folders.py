"""Folder operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system, with the few operations that the tables need."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the folder's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        ]

    def values_of(self, column: str) -> list[str]:
        """Return the partition values of entries named ``column=value``."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def next_run(self) -> str:
        """Return the ``run=N`` path that follows the highest existing run number."""
        return f"{self.path}/run={max(map(int, self.values_of('run')), default=0) + 1}"

    def files_and_bytes(self) -> tuple[int, int]:
        """Return the number of files under the path and their total size in bytes."""
        summary = self._files.getContentSummary(self._location)
        return summary.getFileCount(), summary.getLength()

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def rename_to(self, target: "Folder") -> None:
        """Rename the folder to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by the current run."""
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._files.deleteOnExit(self._location)
