"""Machine-to-machine device classifier.

Records carry an ``m2m_flag`` that is often missing. Per device the usage is
summarized (record volume, mix of event types, data volumes, call durations,
SIMs, the device type it most often reports), a logistic regression learns the
flag from devices whose records carry one, and every device gets a predicted
probability, so devices without a flag can be marked too.

All features are Spark aggregations per device (combined in each task before
the shuffle); training and scoring run in Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tacfreq.schema import DEVICE, EVENT_TYPE, EVENT_TYPES, M2M_FLAG, SIM

NUMERIC_FEATURES = [
    "log_records",
    *[f"share_{t}" for t in EVENT_TYPES],
    "log_volume",
    "log_duration",
    "log_sims",
    "share_called",
]


def _log1p(column):
    return F.log1p(F.coalesce(column, F.lit(0)).cast("double"))


def device_features(records: DataFrame) -> DataFrame:
    """One row per device: usage features, ``label`` (the majority of its
    non-NULL flags, NULL when it has none) and ``main_type``."""
    rows = records.where(F.col(DEVICE).isNotNull())
    volume = F.coalesce(F.col("data_volume_incoming"), F.lit(0)) + F.coalesce(
        F.col("data_volume_outgoing"), F.lit(0)
    )
    usage = rows.groupBy(DEVICE).agg(
        F.count(F.lit(1)).alias("records"),
        *[F.avg((F.col(EVENT_TYPE) == t).cast("double")).alias(f"share_{t}") for t in EVENT_TYPES],
        F.avg(_log1p(volume)).alias("log_volume"),
        F.avg(_log1p(F.col("total_call_event_duration"))).alias("log_duration"),
        _log1p(F.count_distinct(SIM)).alias("log_sims"),
        F.avg(F.col("called_number_hash").isNotNull().cast("double")).alias("share_called"),
        F.sum(F.col(M2M_FLAG).cast("int")).alias("flag_true"),
        F.count(M2M_FLAG).alias("flag_known"),
    )
    per_type = rows.groupBy(DEVICE, F.coalesce(F.col("device_type"), F.lit("unknown")).alias("main_type")).agg(
        F.count(F.lit(1)).alias("n")
    )
    first = Window.partitionBy(DEVICE).orderBy(F.col("n").desc(), F.col("main_type"))
    main_type = per_type.withColumn("k", F.row_number().over(first)).where(F.col("k") == 1)
    label = F.when(F.col("flag_known") > 0, (F.col("flag_true") * 2 >= F.col("flag_known")).cast("double"))
    return usage.join(main_type.select(DEVICE, "main_type"), on=DEVICE).select(
        DEVICE,
        F.log1p(F.col("records").cast("double")).alias("log_records"),
        *[f"share_{t}" for t in EVENT_TYPES],
        "log_volume",
        "log_duration",
        "log_sims",
        "share_called",
        "main_type",
        label.alias("label"),
    )


def classifier() -> Pipeline:
    """Feature encoding, scaling and a logistic regression."""
    return Pipeline(stages=[
        StringIndexer(inputCol="main_type", outputCol="type_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="type_index", outputCol="type_vector", handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "type_vector"], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def train(features: DataFrame) -> PipelineModel:
    """Fit the classifier on devices with a known flag."""
    return classifier().fit(features.where(F.col("label").isNotNull()))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Per device: whether its records carry a flag, that flag, the predicted
    probability of being machine-to-machine and the predicted flag."""
    scored = model.transform(features)
    return scored.select(
        DEVICE,
        F.col("label").isNotNull().alias("labeled"),
        F.col("label").cast("boolean").alias(M2M_FLAG),
        vector_to_array(F.col("probability"))[1].alias("m2m_probability"),
        (F.col("prediction") == 1.0).alias("predicted_m2m"),
    )
