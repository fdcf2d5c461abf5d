"""Builders of the star schema: the songplays fact and four dimensions.

For each table, one function forms its distinct rows from staged ones, and
another splits them into a ``Split``: the rows that satisfy the table's rules, and
the rows set aside, with the columns they broke, so a caller can store them apart.
A caller that stores both stores the distinct rows first, and computes them once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.time import calendar_parts, epoch_ms_to_timestamp
from playmart.operators.identity import assign_identity
from playmart.operators.quality import split_not_null
from playmart.session import materialize
from playmart.specs import ARTISTS, SONGPLAYS, SONGPLAY_ORDER, SONGS, TIME, USERS, TableSpec

# Rows of the fact made by one task, which sorts them in memory when they are stored.
FACT_ROWS_PER_TASK = 1_000_000
# The fact's columns that come from the play; those of its song follow them in the order of ids.
PLAY = [c for c in SONGPLAY_ORDER if c not in ("artist_id", "song_id")]


@dataclass(frozen=True)
class Split:
    """Rows for a table, rows set aside, and all of them as they came, where a caller counts them."""

    kept: DataFrame
    rejected: DataFrame
    given: DataFrame | None = None


def split_rows(rows: DataFrame, spec: TableSpec) -> Split:
    """Rows that satisfy the NOT NULL rules of a table, and the others."""
    kept, rejected = split_not_null(rows, [c for c in spec.required if c in rows.columns])
    return Split(kept, rejected)


def play_columns(plays: DataFrame, extra: list[str] = ()) -> DataFrame:
    """The fact's columns taken from a play, plus the song and artist text used to match."""
    return plays.select(
        epoch_ms_to_timestamp(F.col("ts")).alias("start_time"),
        F.col("level"),
        F.col("sessionId").cast("string").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
        F.col("userId").alias("user_id"),
        F.col("song"),
        F.col("artist"),
        *extra,
    )


def match_songs(plays: DataFrame, songs: DataFrame, match_artist: bool = False) -> DataFrame:
    """Left-join plays to song records on exact title (and artist name when asked).

    ``songs`` needs title, artist_name, artist_id and song_id. A second key is 0
    on both sides for values that can match. Plays without a title have a hash
    there, which spreads them over all tasks of the join.
    """
    keys = ["title", "artist_name"] if match_artist else ["title"]
    matchable = plays["song"].isNotNull()
    if match_artist:
        matchable = matchable & plays["artist"].isNotNull()
    right = songs.select(*keys, "artist_id", "song_id", F.when(F.col("title").isNotNull(), F.lit(0).cast("long")).alias("_at"))
    left = plays.withColumn("_spread", F.when(matchable, F.lit(0).cast("long")).otherwise(F.xxhash64(*plays.columns)))
    cond = (left["song"] == right["title"]) & (left["_spread"] == right["_at"])
    if match_artist:
        cond = cond & (left["artist"] == right["artist_name"])
    return left.join(right, cond, "left").select(*plays.columns, "artist_id", "song_id")


def records_of_plays(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """``plays`` (log_file, line_no, song) with each song record of their title, and how many there are.

    The records of a title travel as one array, so that plays and records are
    exchanged, but never their pairs. Plays without a title are spread by a hash.
    """
    records = songs.where("title is not null").groupBy("title").agg(F.collect_list(F.struct("song_id", "artist_id")).alias("records"))
    right = records.withColumn("_at", F.lit(0).cast("long"))
    left = plays.withColumn("_spread", F.when(F.col("song").isNotNull(), F.lit(0).cast("long")).otherwise(F.xxhash64("log_file", "line_no")))
    matched = left.join(right, (left["song"] == right["title"]) & (left["_spread"] == right["_at"]), "left")
    count = F.coalesce(F.size("records"), F.lit(0)).cast("long").alias("match_count")
    each = matched.select("log_file", "line_no", "song", count, F.inline_outer("records"))
    return each.select("log_file", "line_no", "song", "song_id", "artist_id", "match_count")


def songplay_tuples(plays: DataFrame, songs: DataFrame, match_artist: bool = False, batch_col: str | None = None) -> DataFrame:
    """Distinct fact tuples (eight data columns, NULLs equal), before NOT NULL checks and ids.

    ``batch_col``, when given, is carried along and is part of the distinct key.
    """
    keys = ["title", "artist_name"] if match_artist else ["title"]
    song_side = songs.select(*keys, "artist_id", "song_id").distinct()
    extra = [batch_col] if batch_col else []
    matched = match_songs(play_columns(plays, extra), song_side, match_artist)
    return matched.select(*SONGPLAY_ORDER, *extra).distinct()


def with_songplay_ids(tuples: DataFrame, seed=0) -> DataFrame:
    """songplay_id = seed + rank in (start_time, level, ..., song_id), ascending, NULLs first."""
    return number_in_order(tuples, SONGPLAY_ORDER, seed).select(*SONGPLAYS.names)


def number_in_order(rows: DataFrame, columns: list[str], seed=0, width: str | None = None) -> DataFrame:
    ordered = [F.col(c).asc_nulls_first() for c in columns]
    st = F.unix_seconds(F.to_timestamp(F.col("start_time")))
    return assign_identity(rows, "songplay_id", ordered, bucket=F.col("start_time"), block=F.floor(st / 86400), seed=seed, width=width)


@dataclass(frozen=True)
class MatchedPlays:
    """The fact before its rows are written out: each distinct play once, and the songs of what was heard.

    A title is shared by the more songs the larger the catalogue is, so the fact grows
    faster than the log. Here both parts grow with their sources. ``plays`` has the columns
    ``PLAY`` and ``heard``, an array of the titles played; ``songs`` has for each such array
    its distinct pairs of artist_id and song_id, in the fact's order; they are NULL for a title without a song.
    """

    plays: DataFrame
    songs: DataFrame

    def where(self, condition: Column) -> MatchedPlays:
        return MatchedPlays(self.plays.where(condition), self.songs)

    def join_songs(self, plays: DataFrame, *columns: Column, tasks: int | None = None) -> DataFrame:
        """``plays`` with columns of the songs heard, NULL without a match. Plays without a title are spread by a hash.

        ``tasks`` sets the number of partitions, where the result is much larger than what is joined.
        """
        known = F.size("heard") > 0
        left = plays.withColumn("_spread", F.when(known, F.lit(0).cast("long")).otherwise(F.xxhash64(*plays.columns)))
        right = self.songs.select(F.col("heard").alias("_heard"), F.lit(0).cast("long").alias("_at"), *columns)
        if tasks:
            left, right = left.repartition(tasks, "heard", "_spread"), right.repartition(tasks, "_heard", "_at")
        joined = left.join(right, (left["heard"] == right["_heard"]) & (left["_spread"] == right["_at"]), "left")
        return joined.drop("_spread", "_heard", "_at")

    def counted(self) -> DataFrame:
        """Each play with its number of fact rows, ``n_rows``, and of those with a song, ``n_matched``."""
        n = F.size("songs").cast("long").alias("_n")
        matched = F.size(F.filter("songs", lambda x: x["song_id"].isNotNull())).cast("long").alias("_matched")
        counted = self.join_songs(self.plays, n, matched)
        return counted.select(*PLAY, "heard", F.coalesce("_n", F.lit(1).cast("long")).alias("n_rows"), F.coalesce("_matched", F.lit(0).cast("long")).alias("n_matched"))

    def rows(self) -> DataFrame:
        """The fact's rows without ids."""
        return self.join_songs(self.plays, F.col("songs")).select(*PLAY, F.inline_outer("songs"))

    def rows_by_song(self, *keys: str) -> DataFrame:
        """``n_rows``: the number of the fact's rows for each song and value of the ``keys``, in parts to be summed.

        Plays are counted by what was heard before they meet the songs.
        """
        heard = self.plays.where(F.size("heard") > 0).groupBy(*keys, "heard").agg(F.count(F.lit(1)).alias("n_rows"))
        return heard.join(self.songs, "heard").select(*keys, "n_rows", F.inline("songs")).where("song_id is not null")

    def numbered(self, seed=0) -> DataFrame:
        """The fact's rows, with ids as ``with_songplay_ids`` gives them.

        Plays are numbered before they meet their songs. The rows made then are dealt
        over enough tasks to be stored from there, without another exchange.
        """
        first = materialize(number_in_order(self.counted().drop("n_matched"), PLAY, seed, width="n_rows"), "numbered-plays")
        tasks = (first.agg(F.sum("n_rows")).first()[0] or 0) // FACT_ROWS_PER_TASK + 1
        each = self.join_songs(first.drop("n_rows"), F.col("songs"), tasks=tasks).select("songplay_id", *PLAY, F.posexplode_outer("songs").alias("_place", "_song"))
        numbered = (F.col("songplay_id") + F.coalesce("_place", F.lit(0))).alias("songplay_id")
        return each.select(numbered, *PLAY, "_song.artist_id", "_song.song_id")


def match_plays(plays: DataFrame, songs: DataFrame, match_artist: bool = False) -> MatchedPlays:
    """Distinct plays and the songs of exactly their title (and artist name when asked).

    Both are stored, as several steps read them.
    """
    title, known = F.col("song"), F.col("title")
    if match_artist:
        title = F.when(F.col("song").isNotNull() & F.col("artist").isNotNull(), F.struct("song", "artist"))
        known = F.struct(F.col("title").alias("song"), F.col("artist_name").alias("artist"))
    # Dealt out first: hardly any plays are alike, so combining them before the exchange would save nothing.
    dealt = play_columns(plays).select(*PLAY, F.struct(title.alias("_title")).alias("_heard")).repartition(*PLAY)
    every = dealt.groupBy(*PLAY).agg(F.array_sort(F.collect_set("_heard")).alias("heard"))
    # A missing title counts beside others in the same second; alone it leaves nothing to look up.
    titled = F.exists("heard", lambda x: x["_title"].isNotNull())
    distinct = materialize(every.withColumn("heard", F.when(titled, F.col("heard")).otherwise(F.slice("heard", 1, 0))), "plays")
    titles = distinct.select("heard").distinct().select("heard", F.inline("heard"))
    records = songs.select(known.alias("_title"), F.struct("artist_id", "song_id").alias("_song"))
    # Of several titles in one second, one without a song makes a row too.
    song = F.coalesce("_song", F.struct(F.lit(None).cast("string").alias("artist_id"), F.lit(None).cast("string").alias("song_id")))
    found = titles.join(records, "_title", "left").groupBy("heard").agg(F.array_sort(F.collect_set(song)).alias("songs"))
    return MatchedPlays(distinct, materialize(found, "songs-heard"))


def build_songplays(plays: DataFrame, songs: DataFrame, match_artist: bool = False, seed=0) -> Split:
    """The songplays fact: distinct plays at one-second precision joined to songs by title."""
    return number_songplays(match_plays(plays, songs, match_artist), seed)


def number_songplays(matched: MatchedPlays, seed=0) -> Split:
    """The fact from its plays; ids go to the rows that are kept."""
    required = [c for c in SONGPLAYS.required if c in PLAY]
    kept, _ = split_not_null(matched.plays, required)
    _, rejected = split_not_null(matched.rows(), required)
    return Split(MatchedPlays(kept, matched.songs).numbered(seed), rejected, matched.rows())


def user_rows(plays: DataFrame) -> DataFrame:
    """Distinct (user_id, first_name, last_name, gender, level) over plays."""
    return plays.select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    ).distinct()


def build_users(plays: DataFrame) -> Split:
    return split_rows(user_rows(plays), USERS)


def song_rows(staged_songs: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration); year as staged, 0 kept."""
    return staged_songs.select(*SONGS.names).distinct()


def split_songs(rows: DataFrame) -> Split:
    """Songs with the year as smallint; a year that doesn't fit sets the row aside."""
    fits = F.col("year").isNull() | F.col("year").try_cast("smallint").isNotNull()
    split = split_rows(rows.where(fits).withColumn("year", F.col("year").cast("smallint")), SONGS)
    return Split(split.kept, split.rejected.unionByName(rows.where(~fits).withColumn("null_columns", F.array(F.lit("year")))))


def build_songs(staged_songs: DataFrame) -> Split:
    return split_songs(song_rows(staged_songs))


def artist_rows(staged_songs: DataFrame) -> DataFrame:
    """Distinct (artist_id, name, location, latitude, longitude) over song records."""
    return staged_songs.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def build_artists(staged_songs: DataFrame) -> Split:
    return split_rows(artist_rows(staged_songs), ARTISTS)


def time_rows(start_times: DataFrame) -> DataFrame:
    """Calendar columns for distinct start times."""
    parts = calendar_parts(F.col("start_time"))
    return start_times.select("start_time", *[v.alias(k) for k, v in parts.items()])


def play_seconds(plays: DataFrame) -> DataFrame:
    """The time table's row of each distinct second in which a play began."""
    return time_rows(plays.select(epoch_ms_to_timestamp(F.col("ts")).alias("start_time")).distinct())


def build_time(plays: DataFrame) -> Split:
    return split_rows(play_seconds(plays), TIME)
