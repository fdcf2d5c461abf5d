"""Accounts that play music in several sessions at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.plans.base import Load

# Times are whole hundredths of a millisecond, as exact as a play's length.
UNITS_PER_MS = 100
HOUR = 3_600_000 * UNITS_PER_MS


def running_totals(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Add up ``change`` per key in the order of ``at``: ``before`` and ``running`` at each moment.

    Moments are ordered within each hour. What an hour begins with comes from hourly sums,
    so one key's whole history is never ordered in a task.
    """
    moments = changes.groupBy(*keys, "at").agg(F.sum("change").alias("change")).withColumn("hour", F.floor(F.col("at") / HOUR))
    earlier = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy(*keys, "hour").agg(F.sum("change").alias("total"))
    hours = hours.select(*keys, "hour", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("carried"))
    within = Window.partitionBy(*keys, "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.withColumn("sum", F.sum("change").over(within)).join(hours, [*keys, "hour"])
    running = running.withColumn("running", F.col("sum") + F.col("carried"))
    return running.select(*keys, "at", "running", (F.col("running") - F.col("change")).alias("before"))


def shared_accounts(plays: DataFrame) -> DataFrame:
    """Listeners with two or more sessions playing at some moment, and for how long.

    ``plays`` has userId, sessionId, ts and length (seconds). A session without a number is one
    like any other; plays without a listener, start or positive length don't count.
    """
    session = F.coalesce(F.col("sessionId").cast("string"), F.lit("none")).alias("session")
    start = F.col("ts") * UNITS_PER_MS
    end = start + F.round(F.col("length") * 1000 * UNITS_PER_MS).cast("long")
    edges = plays.where("userId is not null and ts is not null and length > 0").select(
        F.col("userId").alias("user_id"), session, F.inline(F.array(F.struct(start.alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change"))))
    )

    def turns(totals: DataFrame, least: int):
        """1 where the running total reaches ``least``, -1 where it falls below, else 0."""
        return (totals["running"] >= least).cast("int") - (totals["before"] >= least).cast("int")

    by_session = running_totals(edges, ["user_id", "session"])
    playing = by_session.select("user_id", "at", turns(by_session, 1).alias("change")).where("change <> 0")
    sessions = running_totals(playing, ["user_id"])
    sessions = sessions.withColumn("turn", turns(sessions, 2))
    # The ends of shared times less their starts; decimals, as sums of times are large.
    shared = F.sum(-F.col("turn") * F.col("at").cast("decimal(20,0)")).cast("double") / (1000 * UNITS_PER_MS)
    return sessions.groupBy("user_id").agg(
        shared.alias("shared_seconds"),
        F.max("running").alias("max_sessions"),
        F.floor(F.min(F.when(F.col("turn") == 1, F.col("at"))) / UNITS_PER_MS).alias("first_shared_ts"),
    ).where("max_sessions >= 2")


def find_shared_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_accounts(Load(spark, source_dir).plays)
