"""Listener models on a made-up log of eight weeks."""

from types import SimpleNamespace

from pyspark.sql import Observation
from pyspark.sql import functions as F

from playmart.plans import models
from playmart.specs import EVENT_TARGETS

DAY = 86_400_000
START = 1_609_459_200_000


def events(spark):
    """Listeners who give many thumbs up move to the paid level in the fifth week; number 0 has gone back to free."""
    rows = []
    for user in range(60):
        keen = user % 2 == 0
        for day in range(56):
            level = "paid" if keen and 30 <= day and user % 3 == 0 and not (user == 0 and day > 40) else "free"
            rows.append((user, day, level, "NextSong"))
            if keen and user % 3 == 0:
                rows.append((user, day, level, "Thumbs Up"))
    df = spark.createDataFrame(rows, "userId int, day long, level string, page string")
    # A listener who was last heard long ago, and lines without a listener.
    df = df.union(spark.createDataFrame([(99, 1, "free", "NextSong"), (None, 55, "free", "NextSong")], df.schema))
    return df.select(
        "userId", F.col("day").alias("sessionId"), (F.lit(START) + F.col("day") * DAY).alias("ts"), "level", "page",
        F.lit(200.0).alias("length"), F.lit("log").alias("log_file"), F.monotonically_increasing_id().alias("line_no"),
    )


def test_every_listener_now_on_the_free_level_is_scored(spark, monkeypatch):
    log = events(spark)
    monkeypatch.setattr(models, "Load", lambda *_: type("Log", (), {"admitted": log}))
    found = {r.user_id: r for r in models.upgrade_propensity_model(spark, "").collect()}
    paid = {u for u in range(1, 60) if u % 6 == 0}
    assert set(found) == (set(range(60)) | {99}) - paid
    assert found[0].score > 0.5 > max(r.score for u, r in found.items() if u)
    assert found[0].holdout_auc == 1.0


def test_a_log_without_cancellations_scores_all(spark, monkeypatch):
    log = events(spark)
    monkeypatch.setattr(models, "Load", lambda *_: type("Log", (), {"admitted": log}))
    found = models.churn_risk_model(spark, "").collect()
    assert len(found) == 61 and all(r.score < 0.5 for r in found)


def test_scores_after_the_session_observed_a_table(spark, monkeypatch):
    count = Observation()
    spark.range(3).observe(count, F.count(F.lit(1)).alias("n")).collect()
    assert count.get == {"n": 3}
    log = events(spark)
    monkeypatch.setattr(models, "Load", lambda *_: type("Log", (), {"admitted": log}))
    assert len(models.churn_risk_model(spark, "").collect()) == 61


def test_models_exchange_only_the_columns_they_learn_from(spark):
    line = {c: "1" for c in EVENT_TARGETS} | {"log_file": "f", "line_no": 1}
    load = models.Load(spark, "")
    load.sources = SimpleNamespace(listen_events=spark.createDataFrame([line, line]).withColumn("line_no", F.col("line_no").cast("long")))
    load.__dict__["field_paths"] = [f"$.{c}" for c in EVENT_TARGETS]
    assert load.admitted.columns == ["log_file", "line_no", *models.Load.event_columns]
    assert load.admitted.count() == 1
