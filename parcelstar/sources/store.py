"""A folder-based store for warehouse tables with whole-warehouse replacement.

Each refresh writes every table under a new version folder ``<root>/v=<version>/<table>`` and then
publishes it by atomically creating the marker ``<root>/_published/<version>``. Version names
sort by creation time, and readers take the greatest published one, so they see either the
previous warehouse or the new one, never a mix; a run that fails before publishing leaves the
previous warehouse in force. Nothing is deleted: old versions are left for the caller's
retention policy.

Paths go through Hadoop's FileSystem API, so the same code works on local disks, HDFS or object
stores.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

PUBLISHED = "_published"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file atomically: write a temporary sibling, then rename it to
    ``path``, which must not exist yet."""
    fs, target = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, target):
        raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, target = _fs(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


class TableStore:
    """Versioned set of Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version_path(self, version: str) -> str:
        return os.path.join(self.root, f"v={version}")

    def current_version(self) -> str | None:
        fs, folder = _fs(self.spark, os.path.join(self.root, PUBLISHED))
        if not fs.exists(folder):
            return None
        names = [st.getPath().getName() for st in fs.listStatus(folder)]
        names = [n for n in names if not n.endswith(".tmp")]
        return max(names) if names else None

    def table_path(self, name: str, version: str | None = None) -> str:
        version = version or self.current_version()
        if version is None:
            raise FileNotFoundError(f"no published tables under {self.root}")
        return os.path.join(self.version_path(version), name)

    def read(self, name: str, columns: Iterable[str] | None = None) -> DataFrame:
        df = self.spark.read.parquet(self.table_path(name))
        return df.select(*columns) if columns else df

    def new_version(self) -> str:
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"

    def write(self, version: str, name: str, df: DataFrame,
              sort_within: list[str] | None = None) -> int:
        """Write one table of an unpublished version and return its stored row count."""
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        path = self.table_path(name, version)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path).count()

    def publish(self, version: str) -> None:
        write_text(self.spark, os.path.join(self.root, PUBLISHED, version), version)
