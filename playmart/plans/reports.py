"""Reports over the star schema: pure functions of the fact and dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.time import calendar_parts, epoch_ms_to_date
from playmart.operators import star
from playmart.operators.similar_text import closest_texts
from playmart.plans.base import Load
from playmart.session import materialize


def with_calendar(songplays: DataFrame) -> DataFrame:
    """Fact rows with the columns of the time table, which follow from the start time alone."""
    return songplays.select("*", *[part.alias(name) for name, part in calendar_parts(F.col("start_time")).items()])


def row_count(fact: DataFrame) -> Column:
    """Number of the fact's rows in a group; rows that stand for several say so in ``n_rows``."""
    return F.sum("n_rows") if "n_rows" in fact.columns else F.count(F.lit(1))


def plays_by_day_report(songplays: DataFrame) -> DataFrame:
    """Fact rows per calendar day (unmatched plays included), busiest first."""
    return (
        with_calendar(songplays)
        .groupBy("day", "month", "year")
        .agg(row_count(songplays).alias("count_song"))
        .orderBy(F.desc("count_song"), "year", "month", "day")
    )


def top_songs_report(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Fact rows per (song_id, title) after an inner join to songs, most played first.

    The fact is pre-aggregated per song_id before the join, so the join moves
    one row per played song instead of one per play; a song_id held by several
    songs rows still counts once per row.
    """
    per_song = songplays.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(row_count(songplays).alias("n"))
    joined = per_song.join(songs.select("song_id", "title"), "song_id")
    return (
        joined.groupBy("song_id", "title")
        .agg(F.sum("n").cast("long").alias("count_song"))
        .orderBy(F.desc("count_song"), "song_id", "title")
    )


def play_details_report(songplays, users, songs, artists, n: int = 200) -> DataFrame:
    """The full star join (repeated dimension keys multiply rows); any ``n`` rows of it.

    Plays without a song or listener match nothing and leave before the joins,
    so they never gather in one task. Every start time has its row in the time
    table, so that join would change nothing.
    """
    keys = ["user_id", "song_id", "artist_id"]
    joined = (
        songplays.select("songplay_id", *keys, "start_time")
        .dropna(subset=keys)
        .join(users.select("user_id", "first_name", "last_name"), "user_id")
        .join(songs.select("song_id", "title"), "song_id")
        .join(artists.select("artist_id", "name"), "artist_id")
    )
    out = joined.select("songplay_id", "user_id", "last_name", "first_name", "start_time", "name", "title")
    return out.limit(n)


def plays_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    load = Load(spark, source_dir)
    return plays_by_day_report(load.fact.counted())


def top_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    load = Load(spark, source_dir)
    return top_songs_report(load.fact.rows_by_song(), load.songs.kept)


def play_details(spark: SparkSession, source_dir: str) -> DataFrame:
    load = Load(spark, source_dir)
    return play_details_report(load.songplays.kept, load.users.kept, load.songs.kept, load.artists.kept)


def _fact_with_time(load: Load) -> DataFrame:
    return with_calendar(load.fact.counted())


def top_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows and listeners per artist id, with the artist's known names."""
    load = Load(spark, source_dir)
    # Listeners travel as one array for each title and artist, not as a row for each song of each play.
    heard = load.fact.plays.groupBy("heard").agg(F.count(F.lit(1)).alias("n_rows"), F.collect_set("user_id").alias("listeners"))
    by_title = heard.join(load.fact.songs, "heard").select("n_rows", "listeners", F.explode("songs.artist_id").alias("artist_id"))
    by_title = by_title.where("artist_id is not null").groupBy("artist_id")
    per_artist = by_title.agg(
        F.sum("n_rows").alias("count_song"),
        F.size(F.array_distinct(F.flatten(F.collect_list("listeners")))).cast("long").alias("n_listeners"),
    )
    names = (
        load.artists.kept.where(F.col("name").isNotNull())
        .groupBy("artist_id")
        .agg(F.array_sort(F.collect_set("name")).alias("names"))
    )
    out = per_artist.join(names, "artist_id", "left")
    return out.select(
        "artist_id",
        F.coalesce(F.col("names"), F.array().cast("array<string>")).alias("names"),
        "count_song",
        "n_listeners",
    ).orderBy(F.desc("count_song"), "artist_id")


def top_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows, sessions, days and matched share per user (NULL user its own group)."""
    fact = Load(spark, source_dir).fact.counted()
    return (
        fact.groupBy("user_id")
        .agg(
            F.sum("n_rows").alias("count_song"),
            F.countDistinct("session_id").alias("n_sessions"),
            F.countDistinct(F.to_date("start_time")).alias("n_days"),
            (F.sum("n_matched") / F.sum("n_rows")).cast("double").alias("matched_share"),
        )
        .orderBy(F.desc("count_song"), F.col("user_id").asc_nulls_first())
    )


def plays_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    joined = _fact_with_time(Load(spark, source_dir))
    per_hour = joined.groupBy("hour").agg(F.sum("n_rows").alias("count_song"))
    total = F.sum("count_song").over(Window.partitionBy())
    return per_hour.select("hour", "count_song", (F.col("count_song") / total).cast("double").alias("share"))


def plays_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    joined = _fact_with_time(Load(spark, source_dir))
    return joined.groupBy("weekday").agg(
        F.sum("n_rows").alias("count_song"),
        F.countDistinct("user_id").alias("n_listeners"),
        F.countDistinct(F.to_date("start_time")).alias("n_days"),
    )


def plays_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = Load(spark, source_dir).fact.counted()
    return fact.groupBy(F.to_date("start_time").alias("play_date"), "level").agg(
        F.sum("n_rows").alias("count_song"),
        F.countDistinct("user_id").alias("n_listeners"),
        F.countDistinct("session_id").alias("n_sessions"),
    )


def plays_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = Load(spark, source_dir).fact.counted()
    return fact.groupBy("location").agg(
        F.sum("n_rows").alias("count_song"), F.countDistinct("user_id").alias("n_listeners")
    )


def plays_by_client(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = Load(spark, source_dir).fact.counted()
    return fact.groupBy("user_agent").agg(
        F.sum("n_rows").alias("count_song"),
        F.countDistinct("user_id").alias("n_listeners"),
        F.countDistinct("session_id").alias("n_sessions"),
    )


def weekly_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    joined = _fact_with_time(Load(spark, source_dir))
    d = F.to_date("start_time")
    return joined.groupBy("year", "week").agg(
        F.sum("n_rows").alias("count_song"),
        F.countDistinct("user_id").alias("n_listeners"),
        F.min(d).alias("first_day"),
        F.max(d).alias("last_day"),
    )


def plays_by_release_year(spark: SparkSession, source_dir: str) -> DataFrame:
    load = Load(spark, source_dir)
    songs = materialize(load.songs.kept.select("song_id", "year"), "song-years")
    per_song = load.fact.rows_by_song().groupBy("song_id").agg(F.sum("n_rows").alias("n_rows"))
    counts = per_song.join(songs, "song_id").groupBy("year").agg(F.sum("n_rows").alias("count_song"), F.countDistinct("song_id").alias("n_songs"))
    # Each listener's years are gathered from those of the titles heard, which are far fewer than the songs.
    titles = load.fact.songs.select("heard", F.explode("songs.song_id").alias("song_id"))
    years = titles.join(songs, "song_id").select("heard", F.struct("year").alias("year")).groupBy("heard").agg(F.collect_set("year").alias("years"))
    heard = load.fact.plays.where("user_id is not null").select("user_id", "heard").distinct().join(years, "heard")
    each = heard.groupBy("user_id").agg(F.array_distinct(F.flatten(F.collect_set("years"))).alias("years")).select(F.inline("years"))
    listeners = each.groupBy(F.col("year").alias("_year")).agg(F.count(F.lit(1)).alias("n"))
    out = counts.join(listeners, F.col("year").eqNullSafe(F.col("_year")), "left")
    return out.select("year", "count_song", "n_songs", F.coalesce("n", F.lit(0).cast("long")).alias("n_listeners"))


def hourly_weekday_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows per (weekday, hour) and the average per calendar day of that weekday."""
    joined = _fact_with_time(Load(spark, source_dir))
    cells = joined.groupBy("weekday", "hour").agg(F.sum("n_rows").alias("count_song"))
    days = joined.groupBy("weekday").agg(F.countDistinct(F.to_date("start_time")).alias("n_days"))
    out = cells.join(days, "weekday")
    return out.select(
        "weekday", "hour", "count_song", "n_days", (F.col("count_song") / F.col("n_days")).cast("double").alias("avg_per_day")
    )


def top_songs_per_day(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Per date, every matched song whose play count ranks in the day's top ``n`` (ties kept)."""
    fact = Load(spark, source_dir).fact
    days = star.MatchedPlays(fact.plays.withColumn("play_date", F.to_date("start_time")), fact.songs)
    per_day = days.rows_by_song("play_date").groupBy("play_date", "song_id").agg(F.sum("n_rows").alias("count_song"))
    w = Window.partitionBy("play_date").orderBy(F.desc("count_song"))
    ranked = per_day.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n)


def plays_by_artist_location(spark: SparkSession, source_dir: str) -> DataFrame:
    load = Load(spark, source_dir)
    per_artist = (
        load.fact.rows_by_song().where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(F.sum("n_rows").alias("n"))
    )
    joined = per_artist.join(load.artists.kept, "artist_id")
    return joined.groupBy("location", "latitude", "longitude").agg(
        F.sum("n").cast("long").alias("count_song"), F.countDistinct("artist_id").alias("n_artists")
    )


def catalog_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    songs = Load(spark, source_dir).songs.kept
    pairs = songs.select("year", "song_id", "duration").distinct()
    avg = pairs.groupBy("year").agg(F.avg(F.col("duration").cast("double")).alias("avg_duration"))
    counts = songs.groupBy("year").agg(
        F.countDistinct("song_id").alias("n_songs"), F.countDistinct("artist_id").alias("n_artists")
    )
    return counts.join(avg, counts["year"].eqNullSafe(avg["year"])).select(
        counts["year"], "n_songs", "n_artists", F.col("avg_duration").cast("double")
    )


def artist_catalog_size(spark: SparkSession, source_dir: str) -> DataFrame:
    songs = Load(spark, source_dir).songs.kept
    pairs = songs.where(F.col("duration").isNotNull()).select("artist_id", "song_id", "duration").distinct()
    total = pairs.groupBy("artist_id").agg(F.sum("duration").cast("decimal(38,5)").alias("total_duration"))
    year = F.when(F.col("year") != 0, F.col("year"))
    per = songs.groupBy("artist_id").agg(
        F.countDistinct("song_id").alias("n_songs"),
        F.countDistinct("title").alias("n_titles"),
        F.min(year).cast("smallint").alias("first_year"),
        F.max(year).cast("smallint").alias("last_year"),
    )
    out = per.join(total, "artist_id", "left")
    return out.select(
        "artist_id",
        "n_songs",
        "n_titles",
        F.coalesce(F.col("total_duration"), F.lit(0).cast("decimal(38,5)")).alias("total_duration"),
        "first_year",
        "last_year",
    )


def repeated_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension keys stored on more than one row (users, songs, artists)."""
    load = Load(spark, source_dir)
    parts = []
    for name, df, key in (
        ("users", load.users.kept, "user_id"),
        ("songs", load.songs.kept, "song_id"),
        ("artists", load.artists.kept, "artist_id"),
    ):
        parts.append(
            df.groupBy(F.col(key).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") >= 2)
            .withColumn("table_name", F.lit(name))
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("table_name", "key_value", "n_rows")


def unmatched_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Played titles matching no song record, and whether a case-insensitive match exists."""
    load = Load(spark, source_dir)
    titles = load.songs_staged.where(F.col("title").isNotNull()).select("title").distinct()
    plays = load.plays.select("song", "userId")
    unmatched = plays.join(titles, plays["song"] == titles["title"], "left_anti")
    per_song = unmatched.groupBy("song").agg(
        F.count(F.lit(1)).alias("n_plays"), F.countDistinct("userId").alias("n_listeners")
    )
    lowered = titles.select(F.lower("title").alias("lt")).distinct()
    out = per_song.join(lowered, F.lower(per_song["song"]) == lowered["lt"], "left")
    return out.select("song", "n_plays", "n_listeners", F.col("lt").isNotNull().alias("case_match"))


def suggest_titles_for_unmatched_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue titles that a played title without a song record was probably meant to be.

    Upper and lower case are equal. Of the titles within reach of a few typing errors, the closest are listed.
    """
    played = materialize(unmatched_plays(spark, source_dir).where("song is not null").select("song", "n_plays", F.lower("song").alias("wanted")), "unmatched-titles")
    titles = Load(spark, source_dir).songs_staged.where("title is not null").select("title", F.lower("title").alias("known")).distinct()
    titles = materialize(titles, "catalogue-titles")
    found = closest_texts(played.select("wanted"), titles.select("known"))
    return played.join(found, "wanted").join(titles, "known").select("song", "title", "distance", "n_plays")


def title_match_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Played titles held by two or more song records."""
    load = Load(spark, source_dir)
    records = load.songs_staged.where(F.col("title").isNotNull()).groupBy("title").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("song_id").alias("n_song_ids"),
        F.countDistinct("artist_id").alias("n_artists"),
    ).where(F.col("n_records") >= 2)
    plays = load.plays.where(F.col("song").isNotNull()).groupBy("song").agg(F.count(F.lit(1)).alias("n_plays"))
    out = records.join(plays, records["title"] == plays["song"])
    return out.select("title", "n_records", "n_song_ids", "n_artists", "n_plays")


def artist_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    songs = Load(spark, source_dir).songs_staged
    per = songs.groupBy("artist_id").agg(
        F.array_sort(F.collect_set("artist_name")).alias("names"),
        F.countDistinct("artist_location").alias("n_locations"),
        F.countDistinct("song_id").alias("n_songs"),
    )
    return per.where((F.size("names") >= 2) | (F.col("n_locations") >= 2)).select(
        "artist_id", "names", "n_locations", "n_songs"
    )


def co_listened_artists(spark: SparkSession, source_dir: str, min_shared: int = 5, blocks: int = 16) -> DataFrame:
    """Artist pairs sharing at least ``min_shared`` listeners, with their Jaccard index.

    Only artists with at least ``min_shared`` listeners can form such a pair, so
    the others are dropped first. Shared listeners are counted by joining
    (listener, artist) rows to themselves; the join key adds the hash blocks of
    both artists, so one listener's pairs are spread over ``blocks``² tasks
    instead of landing in one, and counts are combined map-side per pair.
    """
    fact = Load(spark, source_dir).fact_tuples()
    la = fact.where(F.col("user_id").isNotNull() & F.col("artist_id").isNotNull()).select("user_id", "artist_id").distinct()
    listeners = la.groupBy("artist_id").agg(F.count(F.lit(1)).alias("n"))
    eligible = la.join(listeners.where(F.col("n") >= min_shared).select("artist_id"), "artist_id")
    blk = F.pmod(F.xxhash64("artist_id"), F.lit(blocks))
    fan = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    a = eligible.select(F.col("user_id"), F.col("artist_id").alias("artist_a"), blk.alias("ba"), fan.alias("bb"))
    b = eligible.select(F.col("user_id"), F.col("artist_id").alias("artist_b"), fan.alias("ba"), blk.alias("bb"))
    pairs = a.join(b, ["user_id", "ba", "bb"]).where(F.col("artist_a") < F.col("artist_b"))
    shared = pairs.groupBy("artist_a", "artist_b").agg(F.count(F.lit(1)).alias("shared")).where(
        F.col("shared") >= min_shared
    )
    na = listeners.select(F.col("artist_id").alias("artist_a"), F.col("n").alias("na"))
    nb = listeners.select(F.col("artist_id").alias("artist_b"), F.col("n").alias("nb"))
    out = shared.join(na, "artist_a").join(nb, "artist_b")
    return out.select(
        "artist_a",
        "artist_b",
        "shared",
        (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).cast("double").alias("jaccard"),
    )


def different_plays(load: Load) -> DataFrame:
    """Each play's listener, session, title, artist, length and second, once.

    Hardly any plays are alike, so they are dealt out first: combining them before the exchange would only take memory.
    """
    plays = load.delivered_plays.select("userId", "sessionId", "song", "artist", "length", F.floor(F.col("ts") / 1000).alias("second"))
    return plays.repartition(*plays.columns).distinct()


def artist_payout_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each artist's share of a month's plays, every play credited to one song.

    Of the songs with a play's title, those of its artist come first, then the
    closest duration. Plays are counted by title, artist and length before they
    meet the catalogue, so a popular or missing title is a few rows there.
    """
    load = Load(spark, source_dir)
    plays = different_plays(load)
    played = [F.lower("song").alias("song"), F.lower("artist").alias("artist"), "length"]
    month = F.trunc(epoch_ms_to_date(F.col("second") * 1000), "month").alias("month")
    counted = materialize(plays.groupBy(*played, month).agg(F.count(F.lit(1)).alias("n")), "plays-by-month")

    wanted = counted.where("song is not null").select("song", "artist", "length").distinct()
    songs = load.songs_staged.select(F.lower("title").alias("title"), F.lower("artist_name").alias("by"), "duration", "song_id", "artist_id").distinct()
    gap = F.abs(F.col("length") - F.col("duration"))
    rank = F.struct(
        (~F.coalesce(F.col("by") == F.col("artist"), F.lit(False))).alias("other_artist"),
        gap.isNull().alias("no_gap"), gap.alias("gap"), "song_id", "artist_id",
    )
    credited = wanted.join(songs, F.col("song") == F.col("title")).groupBy("song", "artist", "length").agg(F.min(rank).alias("best"))
    credited = credited.select(
        F.col("song").alias("_song"), F.col("artist").alias("_artist"), F.col("length").alias("_length"), "best.song_id", "best.artist_id"
    )
    same = (F.col("song") == F.col("_song")) & F.col("artist").eqNullSafe(F.col("_artist")) & F.col("length").eqNullSafe(F.col("_length"))
    by_artist = counted.join(credited, same, "left").groupBy("month", "artist_id").agg(
        F.sum("n").alias("n_plays"), F.countDistinct("song_id").alias("n_songs")
    )
    share = F.col("n_plays") / F.sum("n_plays").over(Window.partitionBy("month"))
    return by_artist.select("month", "artist_id", "n_plays", "n_songs", share.cast("double").alias("share"))
