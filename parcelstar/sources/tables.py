"""Readers for the operational tables.

Tables are read with their declared schemas. A file that lacks a column or holds it in another type
is refused, as Spark would otherwise read nulls. Parquet reads are lazy: Catalyst prunes the columns and pushes
filters into the scan of each consumer.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ..session import bound_tasks, fit_shuffles
from .schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from .store import _fs


class Sources(Mapping):
    """Lazy mapping from table name to a DataFrame read from ``<source_dir>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.source_dir, f"{name}.{self.fmt}")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = read_source(self.spark, self.path(name), name, self.fmt)
        return self._frames[name]

    def __iter__(self):
        return iter(SOURCE_TABLES)

    def __len__(self):
        return len(SOURCE_TABLES)


def read_source(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source table with its declared schema, after a look at the schema of the files."""
    declared = SOURCE_SCHEMAS[name]
    found = {f.name: f.dataType for f in spark.read.format(fmt).load(path).schema.fields}
    wrong = [f"{f.name}: {found[f.name].simpleString() if f.name in found else 'missing'}, expected {f.dataType.simpleString()}"
             for f in declared.fields if found.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"{path} does not have the columns of {name}: " + "; ".join(wrong))
    return spark.read.schema(declared).format(fmt).load(path)


def read_sources(spark: SparkSession, source_dir: str) -> Sources:
    """All twelve source tables of a folder, read lazily on first use. The session gets enough shuffle partitions for them
    and tasks of bounded size."""
    src = Sources(spark, source_dir)
    files = [_fs(spark, src.path(name)) for name in src]
    fit_shuffles(spark, sum(fs.getContentSummary(path).getLength() for fs, path in files if fs.exists(path)))
    bound_tasks(spark)
    return src


def from_frames(frames: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Use in-memory or already loaded frames as sources, projected to the declared columns."""
    out = {}
    for name, df in frames.items():
        schema = SOURCE_SCHEMAS[name]
        out[name] = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return out


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    schema_name: str | None = None) -> DataFrame:
    """Read an operational table over JDBC in parallel slices of ``partition_column``.

    The slices are ``num_partitions`` equal ranges between the bounds, each read by its own task,
    so a large table never passes through one connection. The result is cast to the declared
    schema when ``schema_name`` names a source table.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    if schema_name:
        df = from_frames({schema_name: df})[schema_name]
    return df


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
                     batch_size: int = 10_000, mode: str = "overwrite") -> None:
    """Replace a table over JDBC with batched inserts from every partition in parallel."""
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()


