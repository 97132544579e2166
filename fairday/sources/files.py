"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

import json
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def remove(self) -> None:
        self._system.delete(self._hadoop_path(self.path), True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def names(self) -> list[str]:
        if not self.has(""):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._child(""))
        )

    def write_text(self, name: str, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._system.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> None:
        self.write_text(
            name, json.dumps(document, ensure_ascii=False, indent=2, default=str)
        )

    def read_json(self, name: str) -> Any:
        return json.loads(self.read_text(name))
