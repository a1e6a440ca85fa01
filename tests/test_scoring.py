"""The suspicion model is trained on earlier events and ranks later ones well."""

from pyspark.sql import functions as F

from strata.operators import scoring
from strata.plans.queries import current_silver, suspicious_event_scoring


def test_holdout_auc_and_score_shape(spark, medium_dir):
    events = current_silver(spark, medium_dir)
    model = scoring.train_suspicion_model(events)
    assert scoring.holdout_auc(model, events) >= 0.75
    scores = suspicious_event_scoring(spark, medium_dir)
    stats = scores.agg(F.count("*").alias("rows"), F.countDistinct("event_id").alias("ids"),
                       F.min("suspicion_score").alias("lo"), F.max("suspicion_score").alias("hi")).first()
    expected_ids = events.where(F.col("event_id") != "").select("event_id").distinct().count()
    assert stats["rows"] == stats["ids"] == expected_ids
    assert 0.0 <= stats["lo"] <= stats["hi"] <= 1.0


def test_flag_is_never_a_feature():
    assert "is_suspicious" not in scoring.CATEGORICAL + scoring.NUMERIC
