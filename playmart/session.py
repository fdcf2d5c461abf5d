"""Session helpers: the shared scratch folder and sensible defaults."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class ScratchNotConfigured(RuntimeError):
    """Neither ``spark.checkpoint.dir`` nor a SparkContext checkpoint folder is set."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder);
    it must be on storage every executor can reach.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
    if not conf:
        raise ScratchNotConfigured("set spark.checkpoint.dir to a folder shared by the cluster")
    return conf.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-reused folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or set ``fallback`` only when none is set."""
    try:
        return shared_dir(spark)
    except ScratchNotConfigured:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        return fallback


# SQL settings the jobs rely on. Constraint propagation is switched off
# because the load's typing and validation projections alias many non-trivial
# expressions; inferring constraints across them makes optimization time grow
# combinatorially, while the inferred filters add nothing to these plans.
# Exchanges are cut finely and small parts put together again, and files are read
# in small pieces: a task's memory then follows its share, not the whole input.
TUNING = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def tune_session(spark: SparkSession) -> None:
    """Apply the SQL settings the jobs are planned for (results do not depend on them)."""
    for key, value in TUNING.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def materialize(df, label: str):
    """Write ``df`` as Parquet below the shared folder and return it read back.

    Cuts the lineage (a lost executor recomputes from these files, not from
    the sources) and gives later steps exact sizes to plan with.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stored_model(spark: SparkSession, model, label: str):
    """Store a fitted Spark ML model below the shared folder and return it read back.

    A classifier fresh from training holds a summary that refers to the session. Such a
    model can't be sent to tasks any more once the session has observed a DataFrame's metrics.
    """
    path = new_run_dir(spark, label)
    model.save(path)
    return type(model).load(path)
