"""The four raw source tables of the listening service.

``listen_events`` holds one row per JSON line of the activity log (with the
file it came from and its line number), ``song_files`` one row per song JSON
file (path and raw bytes), ``jsonpath_maps`` the field mappings used to load
the log, and ``log_arrivals`` when each log file landed. All are read as
Parquet from a folder given by the caller.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LISTEN_EVENTS = "listen_events"
SONG_FILES = "song_files"
JSONPATH_MAPS = "jsonpath_maps"
LOG_ARRIVALS = "log_arrivals"


@dataclass(frozen=True)
class SourceTables:
    """Lazy readers for the raw tables stored under ``root`` as ``<name>.parquet``."""

    spark: SparkSession
    root: str

    def __post_init__(self):
        from playmart.session import tune_session

        tune_session(self.spark)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def listen_events(self) -> DataFrame:
        return self.table(LISTEN_EVENTS)

    @property
    def song_files(self) -> DataFrame:
        return self.table(SONG_FILES)

    @property
    def jsonpath_maps(self) -> DataFrame:
        return self.table(JSONPATH_MAPS)

    @property
    def log_arrivals(self) -> DataFrame:
        return self.table(LOG_ARRIVALS)
