"""The warehouse that the report jobs read.

Reports are cheap once the star schema exists; rebuilding the fact for every report would repeat
the expensive joins and key assignment. :func:`warehouse_for` therefore builds the warehouse of a
source folder once per session, writes it to the session's shared work folder
(``spark.checkpoint.dir``), and hands out DataFrames that read the written tables, which also cuts
the lineage. The entry is keyed by the source folder and the size and modification time of every
source file, so changed inputs are rebuilt and different folders never share a warehouse.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.schemas import SOURCE_TABLES
from ..sources.store import TableStore, _fs
from ..sources.tables import read_sources
from . import warehouse as wh
from .etl import build_warehouse, read_warehouse

_LOCK = threading.RLock()
_BUILT: dict[tuple, dict[str, str]] = {}


def _fingerprint(spark: SparkSession, source_dir: str) -> tuple:
    parts = []
    for name in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        fs, jpath = _fs(spark, path)
        if fs.exists(jpath):
            summary = fs.getContentSummary(jpath)
            status = fs.getFileStatus(jpath)
            parts.append((name, summary.getLength(), status.getModificationTime()))
        else:
            parts.append((name, None, None))
    return (spark.sparkContext.applicationId, os.path.abspath(source_dir)
            if "://" not in source_dir else source_dir, tuple(parts))


def _cached(spark: SparkSession, source_dir: str, kind: str, build) -> str:
    """Run ``build(folder)`` once per (kind, source fingerprint) and return its folder."""
    key = (kind, *_fingerprint(spark, source_dir))
    with _LOCK:
        folder = _BUILT.get(key)
        if folder is None:
            folder = new_work_dir(spark, kind)
            build(folder)
            _BUILT[key] = folder
    return folder


def warehouse_root_for(spark: SparkSession, source_dir: str) -> str:
    """Folder of the published warehouse of ``source_dir``, built once per session."""
    return _cached(spark, source_dir, "warehouse",
                   lambda folder: build_warehouse(read_sources(spark, source_dir), folder))


def warehouse_for(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The ten warehouse tables of ``source_dir``, built once per session and read back."""
    return read_warehouse(spark, warehouse_root_for(spark, source_dir))


def exact_time_fact_for(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored fact with time keys only for times exactly on a minute."""
    fact = TableStore(spark, warehouse_root_for(spark, source_dir)).read("fact_state_change")
    return fact.withColumn("time_key", F.when(F.col("on_minute"), F.col("time_key"))).select(*wh.FACT_COLUMNS)
