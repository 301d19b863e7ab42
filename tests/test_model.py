"""The delivery-delay model: every delivered service scored once, a repeatable split, and a
held-out ranking better than chance."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from parcelstar.plans import jobs, model, reports
from parcelstar.plans.materialize import warehouse_for


def test_held_out_services_are_ranked_better_than_chance(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scored = jobs.delivery_delay_model(spark, folder).cache()
    delivered = reports.delivered_services(warehouse_for(spark, folder)).select("service_id")
    assert scored.count() == scored.select("service_id").distinct().count()
    assert scored.join(delivered, "service_id", "left_anti").count() == 0
    test = scored.where(F.col("split") == "test").withColumn("late", F.col("late").cast("double"))
    n_test = test.count()
    assert 0.1 * scored.count() < n_test < 0.3 * scored.count()
    auc = BinaryClassificationEvaluator(labelCol="late",
                                        rawPredictionCol="probability_late").evaluate(test)
    assert auc > 0.6
    stats = test.agg(F.avg((F.col("late") == F.col("prediction")).cast("double")).alias("acc"),
                     F.avg("late").alias("late_rate")).first()
    # Held-out accuracy is at least that of always predicting the more common outcome.
    assert stats["acc"] >= max(stats["late_rate"], 1 - stats["late_rate"]) - 1e-9
    again = jobs.delivery_delay_model(spark, folder).select("service_id", "split")
    assert again.exceptAll(scored.select("service_id", "split")).count() == 0
    scored.unpersist()


def test_no_more_gradients_travel_than_tasks_run_at_once(spark, monkeypatch):
    class Shown:
        def __init__(self, stages):
            pass

        def fit(self, rows):
            return rows

    monkeypatch.setattr(model, "Pipeline", Shown)
    rows = model.fit(spark.range(0, 1000, 1, 50))
    assert rows.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert rows.count() == 1000
