"""Streams over tables stored as folders, and the laws of stored layouts."""

from playmart.operators.tables import write_even_files
from playmart.plans import activity, reports, warehouse_jobs
from playmart.session import new_run_dir


def test_files_are_even_from_many_partitions(spark):
    path = new_run_dir(spark, "test-even")
    write_even_files(spark.range(1003).repartition(40), path, 8)
    sizes = [x["count"] for x in spark.read.parquet(path).groupBy("_metadata.file_path").count().collect()]
    assert len(sizes) == 8 and sum(sizes) == 1003 and max(sizes) - min(sizes) <= 1


def test_every_bucket_is_reported(spark, tiny):
    rows = warehouse_jobs.write_songplays_bucketed(spark, tiny).collect()
    assert sorted(x["bucket"] for x in rows) == list(range(16))


def test_lateness_ignores_clock_changes(spark):
    folder = new_run_dir(spark, "test-arrivals")
    rows = spark.sql("select 'log_data/2018/03/2018-03-24-events-0001.json' log_file, timestamp_ntz'2018-03-26 00:30:00' arrived_at")
    rows.write.parquet(f"{folder}/log_arrivals.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert [x["hours_late"] for x in activity.late_file_arrivals(spark, folder).collect()] == [24]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_play_details_match_their_dimensions(spark):
    fact = spark.sql("select * from values (0L, 1, 's', 'a', timestamp_ntz'2019-01-01'), (1L, 1, null, null, timestamp_ntz'2019-01-01') t(songplay_id, user_id, song_id, artist_id, start_time)")
    users = spark.sql("select 1 user_id, 'F' first_name, 'L' last_name")
    songs, artists = spark.sql("select 's' song_id, 'T' title"), spark.sql("select 'a' artist_id, explode(array('N', 'M')) name")
    rows = reports.play_details_report(fact, users, songs, artists).collect()
    assert sorted((x["songplay_id"], x["name"]) for x in rows) == [(0, "M"), (0, "N")]
