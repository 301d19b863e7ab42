from pathlib import Path

import pytest
from pyspark.sql import functions as F

from parcelstar.session import DROP_SHUFFLES, TASK_BYTES, TASK_SIZES, bound_tasks, fit_shuffles, shuffles_dropped, stored


def shuffle_files(spark):
    """Shuffle files on the disk of a local session."""
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {path for folder in folders for path in Path(folder).rglob("shuffle_*.data")}


def test_stored_tables_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    rows = stored(spark.range(10_000).repartition(3, "id").withColumn("half", F.col("id") / 2), "halves")
    assert rows.agg(F.sum("half")).first()[0] == 9999 * 10_000 / 4
    # Only the small sum above may have left any.
    assert sum(path.stat().st_size for path in shuffle_files(spark) - before) < 10_000


def test_setting_is_put_back(spark):
    with pytest.raises(ValueError), shuffles_dropped(spark):
        assert spark.conf.get(DROP_SHUFFLES) == "true"
        raise ValueError
    assert spark.conf.get(DROP_SHUFFLES, None) is None


def test_shuffles_grow_with_the_input(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    try:
        fit_shuffles(spark, 1000)
        assert spark.conf.get(name) == before
        fit_shuffles(spark, 1 << 30)
        assert int(spark.conf.get(name)) == 64
    finally:
        spark.conf.set(name, before)


def test_tasks_are_bounded_and_smaller_ones_stay(spark):
    before = {name: spark.conf.get(name) for name in TASK_SIZES}
    try:
        for name, size in zip(TASK_SIZES, ("256MB", "1g", "5m")):
            spark.conf.set(name, size)
        bound_tasks(spark)
        assert [spark.conf.get(name) for name in TASK_SIZES] == [str(TASK_BYTES), str(TASK_BYTES), "5m"]
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)
