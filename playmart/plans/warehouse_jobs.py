"""Jobs that store the warehouse: loads, layouts, catalog, reruns and restarts.

Each job writes into a fresh database below the cluster's shared folder
(``spark.checkpoint.dir``) and returns what it stored, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators import staging
from playmart.operators.tables import FACT_BUCKETS, Warehouse, write_bucketed, write_even_files, write_sorted
from playmart.plans import etl
from playmart.plans.base import Load
from playmart.plans.staging_jobs import column_statistics_rows
from playmart.session import new_run_dir
from playmart.specs import ALL_TABLES, STAGING_EVENTS, STAGING_SONGS, TableSpec


def new_warehouse(spark: SparkSession, label: str = "warehouse") -> Warehouse:
    location = new_run_dir(spark, label)
    return Warehouse(spark, f"playmart_{uuid.uuid4().hex[:10]}", location)


def _load_staging(spark: SparkSession, load: Load, spec: TableSpec) -> DataFrame:
    """Store one staging table and its quarantine, and refresh its statistics."""
    wh = new_warehouse(spark)
    wh.create_tables([spec])
    rows = etl.step_rows(wh, load, f"load_{spec.name}", "run")
    wh.quarantine(rows.rejected, spec.name, "run")
    wh.write_run(rows.kept, spec, "run")
    wh.analyze(spec.name)
    return wh.read(spec.name)


def load_staging_events(spark: SparkSession, source_dir: str, map_name: str = staging.DEFAULT_MAPPING) -> DataFrame:
    """Map, type and validate the log; store staging_events, its quarantine and statistics."""
    return _load_staging(spark, Load(spark, source_dir, map_name=map_name), STAGING_EVENTS)


def load_staging_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair, parse, type and validate song files; store staging_songs and its quarantine."""
    return _load_staging(spark, Load(spark, source_dir), STAGING_SONGS)


def write_tables_with_rejects(spark: SparkSession, source_dir: str, on_violation: str = "quarantine") -> DataFrame:
    """Fill every table once under its rules; account for each row as stored or set aside, with the columns that broke a rule.

    With ``fail``, the first table with a row that breaks a rule raises and stays as it was.
    """
    written: list[etl.Written] = []
    etl.run_etl(spark, source_dir, new_warehouse(spark), on_violation=on_violation, written=written)
    rows = [(x.table, x.n_input, x.n_stored, x.n_rejected, x.broken_columns) for x in written]
    return spark.createDataFrame(rows, "table_name string, n_input long, n_stored long, n_rejected long, broken_columns array<string>")


def column_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store staging_events with refreshed statistics; report NULLs, min and max of integer columns."""
    stored = load_staging_events(spark, source_dir)
    return column_statistics_rows(stored)


def run_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    """One run with a reset: stored row count per table."""
    return etl.run_etl(spark, source_dir, new_warehouse(spark), reset=True)


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_etl(spark, source_dir)


def fill_star_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the five star tables after one load."""
    counts = run_etl(spark, source_dir)
    return counts.where(~F.col("table_name").startswith("staging_"))


def rerun_etl_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run with a reset, then again without: every table holds two copies."""
    wh = new_warehouse(spark)
    etl.run_etl(spark, source_dir, wh, reset=True, run_id="first")
    return etl.run_etl(spark, source_dir, wh, reset=False, run_id="second")


def resume_etl_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """A run stopped inside the songplays write, then restarted: counts equal one clean run."""
    wh = new_warehouse(spark)
    try:
        etl.run_etl(spark, source_dir, wh, reset=True, run_id="once", stop_during="songplays")
    except etl.StopRequested:
        pass
    return etl.run_etl(spark, source_dir, wh, reset=True, run_id="once")


def describe_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the seven tables with type, NOT NULL flag, distribution key and sort position."""
    wh = new_warehouse(spark)
    wh.create_tables()
    rows = []
    for spec in ALL_TABLES:
        declared = {c.name: c for c in spec.columns}
        for col in spark.catalog.listColumns(spec.name, wh.database):
            if col.isPartition:
                continue
            c = declared[col.name]
            rows.append(
                (
                    spec.name,
                    col.name,
                    col.dataType,
                    c.not_null,
                    spec.dist_key == col.name,
                    spec.sort_keys.index(col.name) + 1 if col.name in spec.sort_keys else None,
                    c.max_bytes,
                    col.isBucket,
                )
            )
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, data_type string, not_null boolean, dist_key boolean, "
        "sort_position int, max_bytes int, is_bucket boolean",
    )


def write_staging_even_files(spark: SparkSession, source_dir: str, n: int = 8) -> DataFrame:
    """Store staging_events as exactly ``n`` evenly sized files; rows per file."""
    path = f"{new_run_dir(spark, 'even')}/staging_events"
    rows = staging.staging_events_rows(Load(spark, source_dir).delivered)
    write_even_files(rows, path, n)
    stored = spark.read.parquet(path)
    return stored.groupBy(F.input_file_name().alias("file")).agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows")


def write_songplays_bucketed(spark: SparkSession, source_dir: str, n: int = FACT_BUCKETS) -> DataFrame:
    """Store the fact in ``n`` user buckets sorted by (user_id, start_time, song_id); rows and users per bucket."""
    wh = new_warehouse(spark)
    fact = Load(spark, source_dir).songplays.kept
    table = wh.qualified("songplays")
    write_bucketed(fact, table, "user_id", n, ["user_id", "start_time", "song_id"])
    stored = spark.table(table)
    bucket = F.regexp_extract(F.input_file_name(), r"_(\d{5})(?:\.c\d+)?\.[^/]*$", 1).cast("int")
    filled = stored.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.countDistinct("user_id") + F.max(F.col("user_id").isNull().cast("int"))).cast("long").alias("n_users"),
    )
    # A bucket without users has no file, but is reported all the same.
    every = spark.range(n).select(F.col("id").cast("int").alias("bucket"))
    return every.join(filled, "bucket", "left").fillna(0, ["n_rows", "n_users"])


def write_sorted_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the four dimensions sorted by key; check every stored file is in key order."""
    load = Load(spark, source_dir)
    root = new_run_dir(spark, "sorted")
    parts = []
    for name, df, key in (
        ("users", load.users.kept, "user_id"),
        ("songs", load.songs.kept, "song_id"),
        ("artists", load.artists.kept, "artist_id"),
        ("time", load.time.kept, "start_time"),
    ):
        path = f"{root}/{name}"
        write_sorted(df, path, [key])
        parts.append(sorted_check(spark.read.parquet(path), key).select(F.lit(name).alias("table_name"), "row_count", "sorted"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sorted_check(stored: DataFrame, key: str) -> DataFrame:
    """Row count, and whether the key never decreases inside any stored file."""
    from pyspark.sql import Window

    rows = stored.select(
        F.input_file_name().alias("_f"), F.monotonically_increasing_id().alias("_pos"), F.col(key).alias("_k")
    )
    w = Window.partitionBy("_f").orderBy("_pos")
    prev = F.lag("_k").over(w)
    dec = rows.withColumn("_dec", (prev.isNotNull() & (F.col("_k") < prev)) | (prev.isNotNull() & F.col("_k").isNull()))
    return dec.agg(F.count(F.lit(1)).alias("row_count"), (~F.max("_dec")).alias("sorted")).select(
        "row_count", F.coalesce("sorted", F.lit(True)).alias("sorted")
    )
