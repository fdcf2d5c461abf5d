"""Listener models trained with Spark ML on per-listener activity features.

The log's last four weeks are the outcome to learn: features come from the four
weeks before them, the same span for every listener, and the label says what a
listener did afterwards. The model then scores today's listeners by features of
the last four weeks. Both spans are aggregated in one grouped pass over the
admitted events, so a very active listener is just one more row. A seeded hash
holds out some listeners; the area under the ROC curve on them is reported with
the scores.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.time import epoch_ms_to_date
from playmart.plans import base
from playmart.session import materialize, stored_model

# Pages counted as behaviour features (exact page names of the activity log).
FEATURE_PAGES = [
    "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Roll Advert",
    "Help", "Settings", "Error", "Downgrade", "Upgrade", "Logout", "Home",
]
CHURN_PAGE = "Cancellation Confirmation"
SPAN_MS = 28 * 86_400_000


class Load(base.Load):
    """A load of the log with the columns that features and outcomes are made of."""

    event_columns = ["userId", "sessionId", "ts", "page", "level", "length"]


def _is_play() -> Column:
    return F.col("page") == F.lit("NextSong")


def activity_features(events: DataFrame, period: Column) -> tuple[DataFrame, list[str]]:
    """Per listener and period: volumes, breadth, and per-page rates per play."""
    aggs = [
        F.count(F.lit(1)).cast("double").alias("n_events"),
        F.count_if(_is_play()).cast("double").alias("n_plays"),
        F.countDistinct("sessionId").cast("double").alias("n_sessions"),
        F.countDistinct(epoch_ms_to_date(F.col("ts"))).cast("double").alias("n_days"),
        F.avg(F.when(F.col("level") == "paid", 1.0).otherwise(0.0)).alias("paid_share"),
        F.sum(F.when(_is_play(), F.col("length"))).cast("double").alias("listened_seconds"),
    ]
    names = ["n_events", "n_plays", "n_sessions", "n_days", "paid_share", "listened_seconds"]
    plays = F.greatest(F.count_if(_is_play()), F.lit(1))
    for p in FEATURE_PAGES:
        names.append("page_" + "".join(ch if ch.isalnum() else "_" for ch in p.lower()))
        aggs.append((F.count_if(F.col("page") == F.lit(p)) / plays).alias(names[-1]))
    return events.groupBy(F.col("userId").alias("user_id"), period.alias("period")).agg(*aggs), names


def train_and_score(past: DataFrame, current: DataFrame, features: list[str], seed: int = 7, holdout: float = 0.3) -> DataFrame:
    """Fit on a hashed split of the labelled ``past`` listeners and score the ``current`` ones.

    Scores are NULL where the log is too short to hold any past listener.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("user_id")), F.lit(1000)) / 1000.0
    # One row per listener, written once: the solver's iterations then rescan
    # this small table instead of recomputing features from the log.
    data = materialize(past.withColumn("is_holdout", bucket < F.lit(holdout)), "model-features")
    training = data.where(~F.col("is_holdout"))
    if training.isEmpty():
        return current.select("user_id", F.lit(None).cast("double").alias("score"), F.lit(None).cast("double").alias("holdout_auc"))
    assembler = VectorAssembler(inputCols=features, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="binomial", maxIter=50, regParam=0.01)
    model = stored_model(data.sparkSession, Pipeline(stages=[assembler, scaler, lr]).fit(training), "listener-model")
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    held = model.transform(data.where("is_holdout"))
    auc = evaluator.evaluate(held) if held.select("label").distinct().count() == 2 else None
    score = F.element_at(vector_to_array(F.col("probability")), 2)
    return model.transform(current).select("user_id", score.alias("score"), F.lit(auc).cast("double").alias("holdout_auc"))


def learn_outcome(events: DataFrame, concerned: Callable[[Column], Column], outcome: Column) -> DataFrame:
    """Score listeners by the chance that ``outcome`` is true of one of their events in the next four weeks.

    ``concerned`` tells, from which events are known at a time, whether a listener
    is one to score then. Listeners silent for four weeks are scored too.
    """
    # Stored once, as three aggregations read it.
    known = materialize(events.where(F.col("userId").isNotNull()), "known-events")
    # A single number: the time of the log's last event.
    end = known.agg(F.max("ts")).first()[0] or 0
    cut = end - SPAN_MS
    features, names = activity_features(known.where(F.col("ts") > cut - SPAN_MS), F.when(F.col("ts") > cut, "now").otherwise("then"))
    listeners = known.groupBy(F.col("userId").alias("user_id")).agg(
        concerned(F.col("ts") <= cut).alias("then"),
        concerned(F.lit(True)).alias("now"),
        F.max(F.when((F.col("ts") > cut) & outcome, 1.0).otherwise(0.0)).alias("label"),
    )
    listeners = materialize(listeners, "listeners")
    features = materialize(features, "listener-features")

    def at(period: str) -> DataFrame:
        mine = features.where(F.col("period") == period).drop("period")
        return listeners.where(F.col(period)).select("user_id", "label").join(mine, "user_id", "left").fillna(0.0)

    return train_and_score(at("then"), at("now").drop("label"), names)


def churn_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every listener who has not cancelled by the chance of a cancellation confirmation."""
    cancels = F.coalesce(F.col("page") == F.lit(CHURN_PAGE), F.lit(False))

    def remains(known: Column) -> Column:
        return (F.count_if(known) > 0) & (F.count_if(known & cancels) == 0)

    return learn_outcome(Load(spark, source_dir).admitted, remains, cancels)


def upgrade_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every listener whose latest play was on the free level by the chance of playing on the paid one."""
    levelled = _is_play() & F.col("level").isin("free", "paid")

    def plays_free(known: Column) -> Column:
        latest = F.max_by("level", F.when(known & levelled, F.struct("ts", "log_file", "line_no")))
        return F.coalesce(latest == F.lit("free"), F.lit(False))

    return learn_outcome(Load(spark, source_dir).admitted, plays_free, levelled & (F.col("level") == "paid"))
