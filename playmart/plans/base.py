"""Shared intermediate results of one load, built lazily from a source folder.

Every job reads the raw tables and derives what it needs through the same
chain: distinct log lines -> mapped and typed events -> admitted events ->
plays, and song files -> repaired lines -> song records. Each step is a lazy
DataFrame, so Catalyst prunes every job down to the columns it uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators import staging, star
from playmart.sources.event_log import LINE_KEY, distinct_lines, read_field_mapping
from playmart.sources.raw import SourceTables


class Load:
    """The staged and star-schema rows that one load of ``source_dir`` produces."""

    # The columns of ``admitted`` beside a line's position; None for all.
    event_columns: list[str] | None = None

    def __init__(self, spark: SparkSession, source_dir: str, map_name: str = staging.DEFAULT_MAPPING,
                 song_prefix: str = "song_data/"):
        self.spark = spark
        self.sources = SourceTables(spark, source_dir)
        self.map_name = map_name
        self.song_prefix = song_prefix

    @cached_property
    def field_paths(self) -> list[str]:
        return read_field_mapping(self.sources.jsonpath_maps, self.map_name)

    @cached_property
    def checked_events(self) -> DataFrame:
        return staging.check_events(self.sources.listen_events, self.field_paths)

    @cached_property
    def delivered_checks(self) -> DataFrame:
        """``checked_events`` with lines delivered twice still in them."""
        return staging.check_events(self.sources.listen_events, self.field_paths, repeats=True)

    @cached_property
    def delivered(self) -> DataFrame:
        """``admitted`` with lines delivered twice still in them."""
        return staging.valid_events(self.sources.listen_events, self.field_paths, repeats=True)

    @cached_property
    def admitted(self) -> DataFrame:
        columns = self.delivered.columns if self.event_columns is None else [*LINE_KEY, *self.event_columns]
        return distinct_lines(self.delivered.select(*columns))

    @cached_property
    def plays(self) -> DataFrame:
        """One row per log line of a play."""
        return self._plays(repeats=False)

    @cached_property
    def delivered_plays(self) -> DataFrame:
        """Plays with lines delivered twice still in them, for results that end in a distinct."""
        return self._plays(repeats=True)

    def _plays(self, repeats: bool) -> DataFrame:
        lines = staging.logged_plays(self.sources.listen_events, self.field_paths)
        return staging.valid_events(lines, self.field_paths, repeats)

    @cached_property
    def song_lines(self) -> DataFrame:
        return staging.song_lines(self.sources.song_files, self.song_prefix)

    @cached_property
    def checked_songs(self) -> DataFrame:
        return staging.check_songs(self.song_lines)

    @cached_property
    def songs_staged(self) -> DataFrame:
        return staging.staged_songs(self.checked_songs)

    @cached_property
    def songplays(self) -> star.Split:
        return star.build_songplays(self.delivered_plays, self.songs_staged)

    @cached_property
    def users(self) -> star.Split:
        return star.build_users(self.delivered_plays)

    @cached_property
    def songs(self) -> star.Split:
        return star.build_songs(self.songs_staged)

    @cached_property
    def artists(self) -> star.Split:
        return star.build_artists(self.songs_staged)

    @cached_property
    def time(self) -> star.Split:
        return star.build_time(self.delivered_plays)

    @cached_property
    def fact(self) -> star.MatchedPlays:
        """The fact's plays and their songs apart, for reports that need no row for each pair of them."""
        return star.match_plays(self.delivered_plays, self.songs_staged).where(F.col("level").isNotNull())

    def fact_tuples(self) -> DataFrame:
        """Fact rows without ids (for reports that never read songplay_id)."""
        return self.fact.rows()
