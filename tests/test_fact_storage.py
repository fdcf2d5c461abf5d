"""The fact is stored from the tasks that make its rows. All rows are made up."""

import uuid

from pyspark.sql import functions as F

from playmart.operators.tables import Warehouse, write_bucketed
from playmart.specs import SONGPLAYS

SORTED = ["user_id", "start_time", "song_id"]


def fact(spark):
    """Rows of 50 listeners in four partitions, in no order."""
    rows = spark.range(0, 1000, numPartitions=4).select(
        F.col("id").alias("songplay_id"), F.timestamp_seconds(F.xxhash64("id") % 10**6).cast("timestamp_ntz").alias("start_time"),
        F.lit("free").alias("level"), (F.col("id") % 50).cast("int").alias("user_id"), F.col("id").cast("string").alias("song_id"),
    )
    return rows.select(*[F.col(c.name) if c.name in rows.columns else F.lit("x").alias(c.name) for c in SONGPLAYS.columns])


def check_buckets(stored, n):
    """Each task wrote its own files; a listener is in one bucket, and files are sorted."""
    name = F.input_file_name()
    rows = stored.select(name.alias("file"), F.regexp_extract(name, r"_(\d{5})\.c", 1).alias("bucket"), *SORTED).collect()
    assert len(rows) == 1000
    files, homes = {}, {}
    for r in rows:
        files.setdefault(r.file, []).append((r.user_id, r.start_time, r.song_id))
        homes.setdefault(r.user_id, set()).add(r.bucket)
    assert len(files) == 4 * n
    assert all(f == sorted(f) for f in files.values()) and all(len(b) == 1 for b in homes.values())


def test_a_bucketed_table_is_written_where_its_rows_are(spark, tmp_path):
    wh = Warehouse(spark, f"buckets_{uuid.uuid4().hex[:8]}", f"{tmp_path}/warehouse")
    write_bucketed(fact(spark), wh.qualified("songplays"), "user_id", 3, SORTED)
    check_buckets(spark.table(wh.qualified("songplays")), 3)


def test_a_load_stores_the_fact_where_its_rows_are(spark, tmp_path):
    wh = Warehouse(spark, f"buckets_{uuid.uuid4().hex[:8]}", f"{tmp_path}/warehouse", fact_buckets=3)
    wh.create_tables([SONGPLAYS])
    wh.write_run(fact(spark), SONGPLAYS, "run")
    check_buckets(wh.read("songplays"), 3)
