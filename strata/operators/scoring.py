"""Learning the upstream suspicious flag and scoring every enriched event.

A Spark ML pipeline (distributed fitting, no data on the driver): categorical
event attributes are hashed to a fixed number of features, so values that
scanners invent don't add any, numeric ones are log-scaled, and a logistic regression is fit on events before a split date whose flag is
a clean 0 or 1.  The flag itself is never a feature.  Events sharing an
event id (replayed lines, fanned-out joins) get the mean of their scores.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SPLIT_DATE = "2024-03-25"

CATEGORICAL = ["ip_risk_level", "ip_threat_type", "ip_source", "http_method", "status_code_text",
               "status_class", "hour_of_day", "path_head", "agent_family", "user_role",
               "premium_text"]
NUMERIC = ["log_latency", "log_bytes", "path_length", "agent_length"]
HASHED_FEATURES = 1 << 14


def suspicion_features(events: DataFrame) -> DataFrame:
    """Model inputs derived from enriched events (all JVM-side expressions)."""
    return events.select(
        "*",
        F.col("status_code").cast("string").alias("status_code_text"),
        (F.col("status_code") / 100).cast("int").cast("string").alias("status_class"),
        F.hour("event_ts").cast("string").alias("hour_of_day"),
        # First path segment (e.g. /admin, /.git) and the client software's leading token.
        F.lower(F.regexp_extract("url_path", r"^(/[^/?]*)", 1)).alias("path_head"),
        F.lower(F.regexp_extract("user_agent", r"^([^/ ;(]*)", 1)).alias("agent_family"),
        F.col("user_is_premium").cast("string").alias("premium_text"),
        F.log1p(F.greatest(F.col("response_time_ms"), F.lit(0)).cast("double")).alias("log_latency"),
        F.log1p(F.greatest(F.col("bytes_sent"), F.lit(0)).cast("double")).alias("log_bytes"),
        F.length("url_path").cast("double").alias("path_length"),
        F.length("user_agent").cast("double").alias("agent_length"),
    )


def suspicion_pipeline(max_iter: int = 50, reg_param: float = 0.001) -> Pipeline:
    hasher = FeatureHasher(inputCols=CATEGORICAL + NUMERIC, outputCol="features", numFeatures=HASHED_FEATURES)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                               regParam=reg_param)
    return Pipeline(stages=[hasher, model])


def labelled(events: DataFrame) -> DataFrame:
    """Events whose flag is a clean 0 or 1, with it as the label."""
    return events.where(F.col("is_suspicious").isin(0, 1)).withColumn(
        "label", F.col("is_suspicious").cast("double"))


def train_suspicion_model(events: DataFrame, split_date: str = DEFAULT_SPLIT_DATE) -> PipelineModel:
    """Fit on labelled events strictly before the split date (UTC)."""
    train = labelled(events).where(F.col("event_ts") < F.to_timestamp(F.lit(split_date)))
    return suspicion_pipeline().fit(suspicion_features(train))


def event_scores(model: PipelineModel, events: DataFrame) -> DataFrame:
    """Per-row probability of the suspicious class, next to the event's columns."""
    scored = model.transform(suspicion_features(events))
    return scored.withColumn("suspicion_score", vector_to_array("probability")[1])


def score_by_event_id(model: PipelineModel, events: DataFrame) -> DataFrame:
    """One score in [0, 1] per non-empty event id (the mean over rows sharing the id)."""
    scored = event_scores(model, events.where(F.col("event_id") != ""))
    return scored.groupBy("event_id").agg(F.avg("suspicion_score").alias("suspicion_score"))


def holdout_auc(model: PipelineModel, events: DataFrame, split_date: str = DEFAULT_SPLIT_DATE) -> float:
    """Area under the ROC curve on labelled events on or after the split date."""
    test = labelled(events).where(F.col("event_ts") >= F.to_timestamp(F.lit(split_date)))
    scored = event_scores(model, test)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="suspicion_score", labelCol="label",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(scored)
