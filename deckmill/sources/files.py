"""Helpers for small files and temporary tables on any file system available to the session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Folder:
    """A directory accessed via Spark's Hadoop client, using its URI schemes and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._make_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._make_path(self._path, name)

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a glob pattern."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._glob(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def last(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or None."""
        statuses = self._glob(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def _glob(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or ()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        ):
            return True
        self._files.delete(temp_path, False)
        return False


def shared_folder(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="deckmill-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/deckmill/{purpose}-{uuid.uuid4().hex}"


class Scratch(Folder):
    """A temporary directory on shared storage, deleted on context exit or application shutdown."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.location = new_temp_path(spark, purpose)
        super().__init__(spark, self.location)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def hold(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to a new Parquet table in this directory and read it back."""
        table_path = f"{self.location}/{uuid.uuid4().hex}"
        rows.write.parquet(table_path)
        return rows.sparkSession.read.schema(rows.schema).parquet(table_path)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        self.remove()


def materialize(rows: DataFrame, purpose: str = "scratch") -> DataFrame:
    """Materialize `rows` to a temporary table that lasts until the application ends.

    This truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    return Scratch(rows.sparkSession, purpose).hold(rows)
