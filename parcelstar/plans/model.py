"""Delivery-delay model: will a requested service finish later than its urgency promises?

Training rows are the delivered services (finished, ``0 <= hours < 1000``) with a known urgency.
The label is *late*: not delivered within the promise of the urgency category (see
:data:`parcelstar.plans.reports.PROMISES`). Features are what is known at request time: urgency
category, client, origin site, destination city, courier, and hour and weekday of the first state
change. The identifiers are high-cardinality categories, so they are feature-hashed (no
dictionary is collected to the driver) into a sparse vector for a logistic regression. Services
are split into training and held-out sets by a hash of their id, so the split is repeatable and
needs no sampling pass. All steps are Spark ML stages running on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import iso_weekday
from ..session import stored
from . import reports

CATEGORICAL = ["urgency_category", "client_key", "origin_site_key",
               "destination_geography_key", "courier_key", "request_hour", "request_weekday"]
#: One service in this many is held out for evaluation.
HOLDOUT_MODULUS = 5
#: Regularisation strengths tried; the one with the best validation AUC is used.
REG_CANDIDATES = (0.01, 0.1, 1.0)


def training_rows(w: Mapping[str, DataFrame]) -> DataFrame:
    per_service = w["fact_state_change"].groupBy("service_id").agg(
        *[F.max(c).alias(c) for c in ["client_key", "origin_site_key",
                                      "destination_geography_key", "courier_key",
                                      "urgency_key"]])
    urgency = w["dim_urgency"].select("urgency_key", "urgency_category")
    delivered = reports.delivered_services(w)
    on_time = F.lit(False)
    for category, limit in reports.PROMISES.items():
        rule = (F.to_date("end_ts") == F.to_date("start_ts")) if limit is None \
            else (F.col("micros") <= limit * reports.MICROS_PER_HOUR)
        on_time = F.when(F.col("urgency_category") == category, rule).otherwise(on_time)
    rows = (delivered.join(per_service, "service_id")
            .join(F.broadcast(urgency), "urgency_key")
            .withColumn("late", (~on_time).cast("double"))
            .withColumn("request_hour", F.hour("start_ts"))
            .withColumn("request_weekday", iso_weekday(F.to_date("start_ts"))))
    split = F.when(F.pmod(F.xxhash64("service_id"), F.lit(HOLDOUT_MODULUS)) == 0,
                   F.lit("test")).otherwise(F.lit("train"))
    return rows.select("service_id", *[F.col(c).cast("string").alias(c) for c in CATEGORICAL],
                       "late", split.alias("split"))


def fit(train: DataFrame, num_features: int = 1 << 18, reg: float = 0.01) -> PipelineModel:
    hasher = FeatureHasher(inputCols=CATEGORICAL, outputCol="features",
                           categoricalCols=CATEGORICAL, numFeatures=num_features)
    lr = LogisticRegression(featuresCol="features", labelCol="late", maxIter=50, regParam=reg,
                            elasticNetParam=0.0)
    # Each partition sends a whole gradient in every step: no more of them than run at once.
    return Pipeline(stages=[hasher, lr]).fit(train.coalesce(train.sparkSession.sparkContext.defaultParallelism))


def held_out_auc(model: PipelineModel, rows: DataFrame) -> float:
    """Area under the ROC curve of ``model`` on ``rows`` (a distributed evaluation)."""
    evaluator = BinaryClassificationEvaluator(labelCol="late", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(model.transform(rows))


def choose_regularisation(train: DataFrame, candidates=REG_CANDIDATES) -> float:
    """The candidate strength with the best AUC on a validation slice of the training services
    (chosen by a second hash of the id, so the held-out services are never looked at)."""
    slice_ = F.pmod(F.xxhash64(F.col("service_id"), F.lit("validation")),
                    F.lit(HOLDOUT_MODULUS)) == 0
    fit_rows, valid_rows = train.where(~slice_), train.where(slice_)
    scores = {reg: held_out_auc(fit(fit_rows, reg=reg), valid_rows) for reg in candidates}
    return max(scores, key=lambda reg: (scores[reg], reg))


def delivery_delay_model(w: Mapping[str, DataFrame]) -> DataFrame:
    """Scores every delivered service with the model trained on the training split: service_id,
    split, late (the observed label), prediction and probability_late. The regularisation
    strength is chosen on a validation slice of the training split."""
    # The rows are scanned once per candidate fit: materialise them once.
    rows = stored(training_rows(w), "training_rows")
    train = rows.where(F.col("split") == "train")
    model = fit(train, reg=choose_regularisation(train))
    scored = model.transform(rows)
    return scored.select("service_id", "split", F.col("late").cast("int").alias("late"),
                         F.col("prediction").cast("int").alias("prediction"),
                         vector_to_array("probability")[1].alias("probability_late"))
