"""The fact's rows from distinct plays and the songs of their titles, on made-up plays."""

from pyspark.sql import functions as F

from playmart.operators import star
from playmart.specs import SONGPLAY_ORDER, SONGPLAYS


def plays_and_songs(spark):
    """Plays of several titles in one second, of a shared title, of an unknown one and of none."""
    heard = [(1, "A"), (1, "B"), (1, "lost"), (1, "gone"), (2, "A"), (2, "A"), (2, None), (3, None), (3, "lost"), (4, "B"), (5, None)]
    plays = spark.createDataFrame(heard, "second long, song string").select(
        (F.col("second") * 1000 + F.monotonically_increasing_id() % 7).alias("ts"), F.when(F.col("second") < 5, "free").alias("level"),
        F.lit(9).alias("sessionId"), F.lit("here").alias("location"), F.lit("player").alias("userAgent"), F.lit(1).alias("userId"),
        "song", F.lit("x").alias("artist"),
    )
    # The song s1 is known under both titles.
    records = [("A", "x", "a1", "s1"), ("A", "x", "a1", "s1"), ("A", "y", "a2", "s2"), ("B", "x", "a1", "s1"), ("B", "x", "a0", "s3")]
    return plays, spark.createDataFrame(records, "title string, artist_name string, artist_id string, song_id string")


def test_rows_and_ids_are_those_of_the_plain_join(spark):
    plays, songs = plays_and_songs(spark)
    for match_artist in (False, True):
        tuples = star.songplay_tuples(plays, songs, match_artist)
        want = [tuple(r) for r in star.with_songplay_ids(tuples.where("level is not null"), 5).orderBy("songplay_id").collect()]
        split = star.build_songplays(plays, songs, match_artist, seed=5)
        assert split.kept.columns == SONGPLAYS.names
        assert [tuple(r) for r in split.kept.orderBy("songplay_id").collect()] == want
        assert [r["null_columns"] for r in split.rejected.collect()] == [["level"]]
        assert split.given.select(*SONGPLAY_ORDER).exceptAll(tuples).isEmpty() and split.given.count() == tuples.count()


def test_plays_move_without_a_row_for_each_song(spark):
    """A title shared by many songs makes many rows of the fact, but only after the last exchange."""
    plays, songs = plays_and_songs(spark)
    kept = star.build_songplays(plays, songs).kept
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate posexplode") < plan.index("Exchange")
    assert plan.count("Generate") == 1


def test_counts_match_the_rows(spark):
    plays, songs = plays_and_songs(spark)
    matched = star.match_plays(plays, songs)
    rows = matched.rows()
    assert matched.counted().agg(F.sum("n_rows"), F.sum("n_matched")).first() == rows.agg(F.count("*"), F.count("song_id")).first()
    want = {(r.song_id, r.n) for r in rows.where("song_id is not null").groupBy("song_id").agg(F.count("*").alias("n")).collect()}
    assert {(r.song_id, r.n) for r in matched.rows_by_song().groupBy("song_id").agg(F.sum("n_rows").alias("n")).collect()} == want


def test_records_of_a_title_meet_its_plays_after_the_last_exchange(spark):
    plays = spark.createDataFrame([("f", 1, "A"), ("f", 2, "A"), ("f", 3, "lost"), ("f", 4, None)], "log_file string, line_no long, song string")
    songs = spark.createDataFrame([("A", "s1", "a1"), ("A", "s1", "a1"), ("A", "s2", None), (None, "s3", "a3")], "title string, song_id string, artist_id string")
    found = star.records_of_plays(plays, songs)
    rows = sorted((r.line_no, r.song_id, r.artist_id, r.match_count) for r in found.where("song_id is not null").collect())
    assert rows == [(n, *song, 3) for n in (1, 2) for song in (("s1", "a1"), ("s1", "a1"), ("s2", None))]
    assert {(r.line_no, r.match_count) for r in found.where("song_id is null").collect()} == {(3, 0), (4, 0)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate inline") < plan.index("Exchange")
