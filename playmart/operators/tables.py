"""Warehouse tables: DDL, appends, physical layout, statistics and catalog.

Tables are Parquet catalog tables in one database whose location the caller
chooses. The fact is bucketed by user and sorted inside each file, so
per-user work and joins to users need no reshuffle; dimensions are stored
sorted by key so Parquet min/max statistics skip row groups on range filters.

Each table is partitioned by the run that wrote the rows. Writing a run's rows
again replaces what it wrote before and leaves other runs alone, so a write
that was interrupted can simply be repeated.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.session import materialize, new_run_dir
from playmart.specs import ALL_TABLES, TableSpec

# Number of buckets for the fact table (hash of the distribution key), unless the warehouse sets another.
FACT_BUCKETS = 16
# The partition column that names the run; readers of a table do not see it.
RUN = "load_run"


def _ddl_type(dt: T.DataType) -> str:
    return dt.simpleString()


def create_table_sql(db: str, spec: TableSpec, buckets: int = FACT_BUCKETS) -> str:
    cols = ", ".join(
        f"`{c.name}` {_ddl_type(c.dtype)}" + (" NOT NULL" if c.not_null else "") for c in spec.columns
    )
    layout = ""
    if spec.distribution == "key" and spec.dist_key:
        sort = ", ".join(f"`{k}`" for k in spec.sort_keys)
        layout = f" CLUSTERED BY (`{spec.dist_key}`) SORTED BY ({sort}) INTO {buckets} BUCKETS"
    return f"CREATE TABLE {db}.`{spec.name}` ({cols}, `{RUN}` string) USING parquet PARTITIONED BY (`{RUN}`){layout}"


@dataclass
class Warehouse:
    """A database of warehouse tables stored under ``location``."""

    spark: SparkSession
    database: str
    location: str
    fact_buckets: int = FACT_BUCKETS

    def __post_init__(self):
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name, self.database)

    def drop_tables(self, specs=ALL_TABLES) -> None:
        """Drop the tables if present."""
        for spec in specs:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(spec.name)}")

    def create_tables(self, specs=ALL_TABLES) -> None:
        """Create empty typed tables; an existing table raises, as there is no if-not-exists guard."""
        for spec in specs:
            self.spark.sql(create_table_sql(f"`{self.database}`", spec, self.fact_buckets))

    def reset(self, specs=ALL_TABLES) -> None:
        self.drop_tables(specs)
        self.create_tables(specs)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name)).drop(RUN)

    def read_with_runs(self, name: str) -> DataFrame:
        """All rows, with the run that wrote each."""
        return self.spark.table(self.qualified(name))

    def read_run(self, name: str, run_id: str) -> DataFrame:
        """The rows that one run wrote."""
        return self.spark.table(self.qualified(name)).where(F.col(RUN) == F.lit(run_id)).drop(RUN)

    def read_other_runs(self, name: str, run_id: str) -> DataFrame:
        return self.spark.table(self.qualified(name)).where(F.col(RUN) != F.lit(run_id)).drop(RUN)

    def write_run(self, df: DataFrame, spec: TableSpec, run_id: str) -> None:
        """Store the rows of a run next to those of other runs, in the table's column order and types.

        Sorting inside each written file follows the table's sort keys, so a
        stored file never needs a re-sort to serve range filters. Rows of a
        bucketed table go to their buckets from the tasks that hold them: each task
        adds a sorted file to a bucket, and no row is exchanged again.
        """
        rows = df.select(*[F.col(c.name).cast(c.dtype) for c in spec.columns])
        if spec.distribution != "key" and spec.sort_keys:
            rows = rows.sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in spec.sort_keys])
        self.spark.sql(
            f"INSERT OVERWRITE {self.qualified(spec.name)} PARTITION (`{RUN}` = '{run_id}') SELECT * FROM {{rows}}", rows=rows
        )

    def quarantine(self, rejected: DataFrame, name: str, run_id: str) -> None:
        """Store the rows that a run kept out of a table, with the reason."""
        rejected.write.mode("overwrite").parquet(f"{self.location}/_quarantine/{name}/{RUN}={run_id}")

    def quarantined(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/_quarantine/{name}")

    def clean_quarantine(self, name: str, listeners: DataFrame, user_id: Column) -> None:
        """Remove the rows of some listeners from what was kept out of a table."""
        rejected = self.quarantined(name)
        named = rejected.withColumn("_user", user_id)
        runs = [x[RUN] for x in named.join(listeners, named["_user"] == listeners["user_id"], "left_semi").select(RUN).distinct().collect()]
        for run in runs:
            left = named.where(F.col(RUN) == run).join(listeners, named["_user"] == listeners["user_id"], "left_anti").drop("_user", RUN)
            self.quarantine(materialize(left, f"rejected-{name}"), name, run)

    def row_count(self, name: str) -> int:
        return self.read(name).count()

    def analyze(self, name: str) -> None:
        """Refresh table and column statistics for the optimizer."""
        self.spark.sql(f"ANALYZE TABLE {self.qualified(name)} COMPUTE STATISTICS FOR ALL COLUMNS")


def write_even_files(df: DataFrame, path: str, n: int, id_col: str = "id") -> None:
    """Write exactly ``n`` Parquet files whose row counts differ by at most one.

    ``id_col`` numbers the rows without gaps, so dealing them out by its
    remainder is even whatever partitions the rows come in. One task writes each
    file. It gets its rows from files that are already encoded and compressed, a
    fraction of what an exchange of the rows would bring it.
    """
    spark, parts = df.sparkSession, new_run_dir(df.sparkSession, "file-parts")
    dealt = df.withColumn("_file", F.pmod(F.col(id_col), F.lit(n)).cast("int"))
    dealt.write.partitionBy("_file").option("compression", "zstd").parquet(parts)
    stored = spark.read.schema(dealt.schema).parquet(parts)
    files = [stored.where(F.col("_file") == k).drop("_file").coalesce(1) for k in range(n)]
    # A union of single partitions would otherwise be put together into one.
    setting = "spark.sql.unionOutputPartitioning"
    given = spark.conf.get(setting, "true")
    spark.conf.set(setting, "false")
    try:
        reduce(DataFrame.unionAll, files).write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(setting, given)


def write_sorted(df: DataFrame, path: str, keys: list[str]) -> None:
    """Write Parquet files each sorted by ``keys`` ascending, NULLs first.

    Rows are range-partitioned on the keys first, so files hold disjoint key
    ranges and min/max statistics prune whole files.
    """
    order = [F.col(k).asc_nulls_first() for k in keys]
    df.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)


def write_bucketed(df: DataFrame, table: str, key: str, n: int, sort_keys: list[str]) -> None:
    """Store a table hash-distributed into ``n`` buckets by ``key``, sorted within the files of a bucket.

    Each task of ``df`` adds a file to a bucket; rows are not exchanged first.
    """
    df.write.mode("overwrite").format("parquet").bucketBy(n, key).sortBy(*sort_keys).saveAsTable(table)
