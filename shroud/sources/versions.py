"""Tables kept in whole versions, which readers switch to only after checks.

Every version is a folder of Parquet files below the table's root. A version counts once it holds the
file ``_READY``, written last; readers take the newest such version. So a job that fails, or whose result
fails its checks, leaves readers where they were, and older versions stay readable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class CheckFailed(ValueError):
    """A new version did not pass its checks; readers stay on the current one."""


class VersionedTable:
    """A table at ``root``, a folder on storage that every executor sees."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _folders(self) -> list[int]:
        fs, root = self._path("")
        names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
        return sorted(int(n.removeprefix("version=")) for n in names if n.startswith("version="))

    def versions(self) -> list[int]:
        """The versions that readers may use, oldest first."""
        ready = (self._path(f"version={v}/_READY") for v in self._folders())
        return [v for v, (fs, path) in zip(self._folders(), ready) if fs.exists(path)]

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version, by default the current one."""
        ready = self.versions()
        if not ready or version not in (None, *ready):
            raise FileNotFoundError(f"{self.root} has no version {version or ''}".rstrip())
        # The folder is named in the path, so its number does not become a column.
        return self.spark.read.parquet(f"{self.root}/version={version or ready[-1]}")

    def publish(self, rows: DataFrame, check: Callable[[DataFrame], None] | None = None) -> int:
        """Write ``rows`` as a new version; make it current if ``check`` accepts what was written.

        ``check`` raises :class:`CheckFailed` to refuse. Of two jobs that publish at once, one fails.
        """
        version = max(self._folders(), default=0) + 1
        rows.write.mode("errorifexists").parquet(f"{self.root}/version={version}")
        if check:
            check(self.spark.read.schema(rows.schema).parquet(f"{self.root}/version={version}"))
        fs, path = self._path(f"version={version}/_READY")
        fs.create(path, False).close()
        return version
