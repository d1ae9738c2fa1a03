"""Small-file I/O and folder listings on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Name prefixes of the files and folders that Spark creates in an output folder.
_SPARK_OUTPUT_PREFIXES = ("part-", "_SUCCESS", "_temporary")


class Folder:
    """A folder on a Hadoop file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> list[str]:
        """List file and subfolder names in sorted order."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._files.exists(self._to_path(self._path, name))

    def read(self, name: str) -> str:
        """Read a file in this folder as text."""
        stream = self._files.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. The target must not already exist."""
        temp_path = self._to_path(self._path, f".{uuid.uuid4().hex}")
        target_path = self._to_path(self._path, name)
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"another job has already written {target_path.toString()}"
            )


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Create a writer that overwrites ``path``. Raise if the path contains anything other than Spark output."""
    if unexpected_names := [
        name
        for name in Folder(df.sparkSession, path).names()
        if not name.startswith(_SPARK_OUTPUT_PREFIXES)
    ]:
        raise FileExistsError(
            f"{path} is not an earlier output, since it holds {unexpected_names[0]}"
        )
    return df.write.mode("overwrite").option("path", path)


def create_file_stream_reader(
    spark: SparkSession, ddl: str, batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a file stream reader. ``batch_bytes`` splits a backlog into micro-batches, oldest files first."""
    reader = spark.readStream.schema(ddl)
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
