"""Listening-activity analytics over the admitted activity log.

All groupings use partial (map-side) aggregation; ordered comparisons per
listener go through :mod:`playmart.operators.timelines`, which never puts one
listener's whole history in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.time import epoch_ms_to_date, file_date, week_start
from playmart.operators.timelines import next_value, previous_value
from playmart.plans.base import Load
from playmart.sources.raw import SourceTables

PLAY_ORDER = ["ts", "log_file", "line_no"]


def page_activity_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    ev = Load(spark, source_dir).admitted
    return ev.groupBy(epoch_ms_to_date(F.col("ts")).alias("event_date"), "page", "auth").agg(
        F.count(F.lit(1)).alias("n_events"), F.countDistinct("userId").alias("n_listeners")
    )


def error_events_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    ev = Load(spark, source_dir).admitted.where(F.col("status").isNotNull() & (F.col("status") != 200))
    return ev.groupBy(epoch_ms_to_date(F.col("ts")).alias("event_date"), "status").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("userId").alias("n_listeners"),
        F.array_sort(F.collect_set("page")).alias("pages"),
    )


def _listener_days(load: Load) -> DataFrame:
    plays = load.plays.where(F.col("userId").isNotNull())
    return plays.select("userId", epoch_ms_to_date(F.col("ts")).alias("play_date"))


def daily_active_listeners(spark: SparkSession, source_dir: str, window_days: int = 7) -> DataFrame:
    """Distinct listeners per day and over the trailing ``window_days`` days.

    Each distinct (listener, day) is fanned out to the days whose trailing
    window contains it, then counted per day: exact, with no per-day sets.
    """
    days = _listener_days(Load(spark, source_dir))
    daily = days.groupBy("play_date").agg(
        F.count(F.lit(1)).alias("n_plays"), F.countDistinct("userId").alias("dau")
    )
    ud = days.distinct()
    fan = ud.select("userId", F.explode(F.sequence(F.col("play_date"), F.date_add("play_date", window_days - 1))).alias("play_date"))
    wau = fan.distinct().groupBy("play_date").agg(F.count(F.lit(1)).alias("wau"))
    return daily.join(wau, "play_date").select("play_date", "dau", "wau", "n_plays")


def weekly_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    weeks = _listener_days(Load(spark, source_dir)).select("userId", week_start(F.col("play_date")).alias("wk")).distinct()
    cohort = weeks.groupBy("userId").agg(F.min("wk").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = weeks.join(cohort, "userId").select(
        "cohort_week", (F.datediff("wk", "cohort_week") / 7).cast("int").alias("weeks_after")
    )
    out = active.groupBy("cohort_week", "weeks_after").agg(F.count(F.lit(1)).alias("n_active")).join(sizes, "cohort_week")
    return out.select("cohort_week", "weeks_after", "n_active", "cohort_size")


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    ev = Load(spark, source_dir).admitted
    is_play = F.col("page") == F.lit("NextSong")
    return ev.groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(is_play).alias("n_plays"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        ((F.max("ts") - F.min("ts")) / 1000).cast("double").alias("span_seconds"),
        F.sum(F.when(is_play, F.col("length"))).cast("decimal(38,5)").alias("listened_seconds"),
        F.countDistinct(F.when(is_play, F.col("song"))).alias("distinct_songs"),
    )


def plays_by_session_length(spark: SparkSession, source_dir: str, width_minutes: int = 30) -> DataFrame:
    """Sessions with plays, and their plays, by how long the session lasts."""
    sessions = session_summary(spark, source_dir).where("n_plays >= 1")
    width_ms = width_minutes * 60_000
    bucket = F.floor((F.col("last_ts") - F.col("first_ts")) / width_ms).cast("long") * width_minutes
    return sessions.groupBy(bucket.alias("from_minutes")).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.sum("n_plays").alias("n_plays"),
        (F.sum("n_plays") / F.count(F.lit(1))).cast("double").alias("avg_plays"),
    )


def peak_concurrent_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's largest number of plays running at once, and when it was first reached.

    A play adds one when it starts and takes one away when it ends. The running
    sum is formed within each hour; what ran at the hour's start comes from the
    hourly totals, so no task orders more than one hour's milliseconds.
    """
    plays = Load(spark, source_dir).plays.where("length > 0")
    # Starts are whole milliseconds, so rounding an end up changes no count at a start.
    end = F.col("ts") + F.ceil(F.col("length") * 1000).cast("long")
    edges = plays.select(F.explode(F.create_map(F.col("ts"), F.lit(1), end, F.lit(-1))).alias("at", "step"))
    changes = edges.groupBy("at").agg(F.sum("step").alias("change"), F.max("step").alias("latest"))
    changes = changes.withColumn("hour", F.floor(F.col("at") / 3_600_000))
    # One row per hour of the log.
    hours = changes.groupBy("hour").agg(F.sum("change").alias("total"))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("hour", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("carried"))
    within = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.withColumn("running", F.sum("change").over(within)).join(hours, "hour")
    starts = running.where("latest = 1").select("at", (F.col("running") + F.col("carried")).alias("running"))
    peak = F.max(F.struct("running", (-F.col("at")).alias("earliest")))
    return starts.groupBy(epoch_ms_to_date(F.col("at")).alias("play_date")).agg(peak.alias("peak")).select(
        "play_date", F.col("peak.running").alias("peak_plays"), (-F.col("peak.earliest")).alias("peak_at")
    )


def listener_listening_time(spark: SparkSession, source_dir: str) -> DataFrame:
    plays = Load(spark, source_dir).plays.where(F.col("userId").isNotNull())
    return plays.groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.sum("length").cast("decimal(38,5)").alias("listened_seconds"),
        F.countDistinct(epoch_ms_to_date(F.col("ts"))).alias("n_days"),
        F.countDistinct("sessionId").alias("n_sessions"),
        (F.sum("length").cast("double") / F.count("length")).alias("avg_play_seconds"),
    )


def new_listeners_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    plays = Load(spark, source_dir).plays.where(F.col("userId").isNotNull())
    first = plays.groupBy("userId").agg(F.min("ts").alias("first_ts"))
    per_day = first.groupBy(epoch_ms_to_date(F.col("first_ts")).alias("play_date")).agg(
        F.count(F.lit(1)).alias("new_listeners")
    )
    # One row per day: the running total runs over a table bounded by the log's span.
    w = Window.orderBy("play_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("cumulative_listeners", F.sum("new_listeners").over(w).cast("long"))


def _level_plays(load: Load, levels: list[str] | None = None) -> DataFrame:
    plays = load.plays.where(F.col("userId").isNotNull() & F.col("level").isNotNull())
    if levels:
        plays = plays.where(F.col("level").isin(*levels))
    return plays.select("userId", "ts", "log_file", "line_no", "level")


def paid_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    plays = _level_plays(Load(spark, source_dir), ["free", "paid"])
    chg = previous_value(plays, "userId", PLAY_ORDER, "level").where(
        F.col("prev_level").isNotNull() & (F.col("prev_level") != F.col("level"))
    )
    direction = F.when(F.col("level") == "paid", F.lit("upgrade")).otherwise(F.lit("downgrade"))
    return chg.groupBy(epoch_ms_to_date(F.col("ts")).alias("change_date"), direction.alias("direction")).agg(
        F.count(F.lit(1)).alias("n_changes"), F.countDistinct("userId").alias("n_listeners")
    )


def user_level_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    plays = _level_plays(Load(spark, source_dir))
    okey = F.struct("ts", "log_file", "line_no")
    marked = previous_value(plays, "userId", PLAY_ORDER, "level")
    changed = F.col("prev_level").isNotNull() & (F.col("prev_level") != F.col("level"))
    per = marked.groupBy(F.col("userId").alias("user_id")).agg(
        F.array_sort(F.collect_set("level")).alias("levels"),
        F.count_if(changed).alias("n_changes"),
        F.min_by("level", okey).alias("first_level"),
        F.max_by("level", okey).alias("last_level"),
    )
    return per.where(F.size("levels") >= 2)


def users_level_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of equal level per listener as validity intervals [valid_from, valid_to)."""
    plays = _level_plays(Load(spark, source_dir))
    marked = previous_value(plays, "userId", PLAY_ORDER, "level")
    starts = marked.where(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level")))
    # Run starts are few per listener (one per level change), so a window over them is small.
    w = Window.partitionBy("userId").orderBy(*PLAY_ORDER)
    runs = starts.withColumn("valid_to", F.lead("ts").over(w))
    return runs.select(
        F.col("userId").alias("user_id"),
        "level",
        F.col("ts").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def song_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    plays = Load(spark, source_dir).plays.where(F.col("song").isNotNull())
    rows = plays.select("userId", "sessionId", "ts", "itemInSession", "log_file", "line_no", "song")
    order = ["ts", "itemInSession", "log_file", "line_no"]
    nxt = next_value(rows, ["userId", "sessionId"], order, "song").where(F.col("next_song").isNotNull())
    return nxt.groupBy(F.col("song").alias("from_song"), F.col("next_song").alias("to_song")).agg(
        F.count(F.lit(1)).alias("n_transitions"), F.countDistinct("userId").alias("n_listeners")
    )


def late_events(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = SourceTables(spark, source_dir).listen_events.select("log_file", "line_no", "ts").dropDuplicates(
        ["log_file", "line_no"]
    )
    dated = lines.where(F.col("ts").isNotNull()).select(
        "log_file", "line_no", epoch_ms_to_date(F.col("ts")).alias("event_date"), file_date(F.col("log_file")).alias("file_date")
    )
    late = dated.where(F.col("file_date") > F.col("event_date"))
    return late.withColumn("days_late", F.datediff("file_date", "event_date").cast("int"))


def late_file_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    arr = SourceTables(spark, source_dir).log_arrivals
    per = arr.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("n_arrivals"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    day_end = F.to_timestamp_ntz(F.date_add(file_date(F.col("log_file")), 1).cast("string"))
    # The values have no time zone, so neither has their difference.
    hours = F.floor(F.timestamp_diff("SECOND", day_end, F.col("first_arrival")) / 3600).cast("long")
    out = per.withColumn("hours_late", hours)
    return out.where((F.col("n_arrivals") > 1) | (F.col("hours_late") >= 24))


def duplicate_events(spark: SparkSession, source_dir: str) -> DataFrame:
    ev = SourceTables(spark, source_dir).listen_events.select("log_file", "line_no")
    per_line = ev.groupBy("log_file", "line_no").agg(F.count(F.lit(1)).alias("n_copies"))
    per_file = per_line.groupBy("log_file").agg((F.min("n_copies") >= 2).alias("whole_file"))
    return per_line.where(F.col("n_copies") >= 2).join(per_file, "log_file").select(
        "log_file", "line_no", "n_copies", "whole_file"
    )


def sample_plays(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each distinct play line with probability ``fraction``, decided by a seeded hash.

    The decision depends only on (seed, log_file, line_no), so the sample is the
    same on any partitioning or cluster.
    """
    plays = Load(spark, source_dir).plays
    scale = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("log_file"), F.col("line_no")), F.lit(scale))
    return plays.where(h < F.lit(int(fraction * scale))).select("log_file", "line_no", "ts", "userId", "song")


def approx_daily_listeners(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    days = _listener_days(Load(spark, source_dir))
    return days.groupBy("play_date").agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.approx_count_distinct("userId", rsd).cast("long").alias("est_listeners"),
    )


def approx_play_length_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    plays = Load(spark, source_dir).plays.where(F.col("length").isNotNull())
    q = F.percentile_approx(F.col("length").cast("double"), [0.5, 0.9, 0.99], accuracy)
    per = plays.groupBy("level").agg(F.count(F.lit(1)).alias("n_plays"), q.alias("q"))
    return per.select("level", "n_plays", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_session_size_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    plays = Load(spark, source_dir).plays
    sizes = plays.groupBy("userId", "sessionId").agg(F.count(F.lit(1)).alias("size"))
    q = F.percentile_approx(F.col("size").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = sizes.agg(F.count(F.lit(1)).alias("n_sessions"), q.alias("q"))
    return agg.select("n_sessions", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_top_songs(spark: SparkSession, source_dir: str, support: float = 0.0075, max_items: int = 20_000) -> DataFrame:
    """Frequent titles from one pass of a bounded-size frequent-items sketch.

    ``approx_top_k`` keeps at most ``max_items`` counters per task and merges
    them, so memory does not grow with the number of titles; its count error is
    a small fraction of the play count. Titles whose estimate reaches
    ``support`` of all plays are reported.
    """
    plays = Load(spark, source_dir).plays.where(F.col("song").isNotNull())
    k = int(1 / support) + 1
    top = plays.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(song, {k}, {max_items})").alias("top"),
    )
    items = top.select("n", F.explode("top").alias("t")).select("n", F.col("t.item").alias("song"), F.col("t.count").alias("est_count"))
    return items.where(F.col("est_count") >= F.col("n") * F.lit(support)).select("song", F.col("est_count").cast("long"))
