"""Session settings and the shared work folder.

The settings keep adaptive execution on (runtime coalescing, broadcast conversion for sides that
turn out small, and skew-join splitting for hot keys such as a standing-route service) and pin the
session time zone so that naive timestamps never shift.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Settings applied by :func:`session`; callers on a cluster add their own sizing on top.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: The most compressed bytes that a task reads from files or shuffles, and that a join leaves unsplit for a hot key.
#: In memory they take several times as much.
TASK_BYTES = 32 << 20
TASK_SIZES = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes")
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def session(master: str | None = None, app_name: str = "parcelstar",
            shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build or reuse a session with :data:`DEFAULT_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def sizing_conf(input_bytes: int, executor_cores: int, partition_bytes: int = 256 << 20,
                shuffle_bytes: int = 128 << 20) -> dict[str, str]:
    """Partition settings for a given input size on a cluster with ``executor_cores`` cores in
    total.

    File splits of ``partition_bytes`` keep scan tasks at a few hundred MB; the initial shuffle
    partition count is high enough that each reducer receives about ``shuffle_bytes`` even before
    adaptive coalescing (which then merges small partitions), and never below three tasks per
    core. Hot keys are split by adaptive skew-join handling, enabled in :data:`DEFAULT_CONF`.
    """
    shuffles = max(3 * executor_cores, -(-input_bytes // shuffle_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffles),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(shuffles),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(shuffle_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
    }


def fit_shuffles(spark: SparkSession, input_bytes: int, bytes_each: int = 16 << 20) -> None:
    """Raise the session's number of shuffle partitions to one per ``bytes_each`` of compressed input.

    A fixed number lets the rows of one task grow with the input until they no longer fit its memory. More than
    needed do no harm, as adaptive execution merges small ones."""
    needed = -(-input_bytes // bytes_each)
    for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"):
        if int(spark.conf.get(name, None) or needed) < needed:
            spark.conf.set(name, str(needed))


def bound_tasks(spark: SparkSession) -> None:
    """Lower the session's sizes of tasks to ``TASK_BYTES``; smaller ones stay."""
    to_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for name in TASK_SIZES:
        if to_bytes(spark.conf.get(name)) > TASK_BYTES:
            spark.conf.set(name, str(TASK_BYTES))


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is ``spark.checkpoint.dir`` as the cluster names it. Only a local-mode session without
    that setting (a developer machine or a test) gets a fresh temporary folder, which is then
    recorded in the session so that later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="parcelstar-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused sub-folder of :func:`work_root` for one run of a job."""
    return os.path.join(work_root(spark), "parcelstar", name, uuid.uuid4().hex)


@contextmanager
def shuffles_dropped(spark: SparkSession):
    """Queries started here drop their shuffle files when they end. Spark otherwise keeps these until the
    driver collects its garbage, so that the files of all steps of a job pile up on the executors' disks."""
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(DROP_SHUFFLES)
        else:
            spark.conf.set(DROP_SHUFFLES, before)


def stored(df, name: str):
    """Write ``df`` to a fresh folder of the shared work area and read it back: its work is done once
    however often it is used, and losing an executor doesn't repeat it."""
    path = new_work_dir(df.sparkSession, name)
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage (reliable, so it
    survives the loss of an executor)."""
    spark = df.sparkSession
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)
