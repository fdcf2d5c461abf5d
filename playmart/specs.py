"""Declarative specs of the seven warehouse tables.

One spec per table drives everything that depends on its shape: the DDL,
type coercion of loaded values, NOT NULL and byte-width checks, and the
physical layout used when the table is written (bucketing and sort keys).
Widths are UTF-8 byte counts, because the loaded text is stored as bytes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    not_null: bool = False
    max_bytes: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = ()
    distribution: str = "even"  # even | key | all
    dist_key: str | None = None
    sort_keys: tuple[str, ...] = ()
    identity: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.not_null and c.name != self.identity]

    @property
    def widths(self) -> dict[str, int]:
        return {c.name: c.max_bytes for c in self.columns if c.max_bytes}


S = T.StringType()
I = T.IntegerType()
L = T.LongType()
SH = T.ShortType()
TS = T.TimestampNTZType()
LENGTH = T.DecimalType(9, 5)
COORD = T.DecimalType(11, 8)


STAGING_EVENTS = TableSpec(
    "staging_events",
    (
        Column("id", L, True),
        Column("artist", S, max_bytes=255),
        Column("auth", S, max_bytes=10),
        Column("firstName", S, max_bytes=255),
        Column("gender", S, max_bytes=10),
        Column("itemInSession", I),
        Column("lastName", S, max_bytes=255),
        Column("length", LENGTH),
        Column("level", S, max_bytes=10),
        Column("location", S, max_bytes=255),
        Column("method", S, max_bytes=10),
        Column("page", S, max_bytes=50),
        Column("registration", S, max_bytes=500),
        Column("sessionId", I, True),
        Column("song", S, max_bytes=500),
        Column("status", I),
        Column("ts", L, True),
        Column("userAgent", S, max_bytes=500),
        Column("userId", I),
    ),
    key=("id",),
    identity="id",
)

# The columns a field mapping feeds, in staging order (all but the identity).
EVENT_TARGETS = [c.name for c in STAGING_EVENTS.columns if c.name != "id"]

STAGING_SONGS = TableSpec(
    "staging_songs",
    (
        Column("num_song", I),
        Column("artist_id", S, True, 100),
        Column("artist_latitude", COORD),
        Column("artist_longitude", COORD),
        Column("artist_location", S, max_bytes=255),
        Column("artist_name", S, max_bytes=255),
        Column("song_id", S, True, 50),
        Column("title", S, max_bytes=500),
        Column("duration", LENGTH),
        Column("year", I),
    ),
    key=("song_id",),
)

SONGPLAYS = TableSpec(
    "songplays",
    (
        Column("songplay_id", L, True),
        Column("start_time", TS, True),
        Column("level", S, True, 10),
        Column("session_id", S, True, 50),
        Column("location", S, max_bytes=255),
        Column("user_agent", S, max_bytes=500),
        Column("user_id", I),
        Column("artist_id", S, max_bytes=100),
        Column("song_id", S, max_bytes=50),
    ),
    key=("songplay_id",),
    distribution="key",
    dist_key="user_id",
    sort_keys=("user_id", "start_time", "song_id"),
    identity="songplay_id",
)

# Order that defines songplay ids: every data column, ascending, NULLs first.
SONGPLAY_ORDER = [c.name for c in SONGPLAYS.columns if c.name != "songplay_id"]

USERS = TableSpec(
    "users",
    (
        Column("user_id", I, True),
        Column("first_name", S, max_bytes=255),
        Column("last_name", S, max_bytes=255),
        Column("gender", S, max_bytes=10),
        Column("level", S, max_bytes=10),
    ),
    key=("user_id",),
    distribution="all",
    sort_keys=("user_id",),
)

SONGS = TableSpec(
    "songs",
    (
        Column("song_id", S, True, 50),
        Column("title", S, True, 500),
        Column("artist_id", S, True, 100),
        Column("year", SH),
        Column("duration", LENGTH),
    ),
    key=("song_id",),
    distribution="all",
    sort_keys=("song_id",),
)

ARTISTS = TableSpec(
    "artists",
    (
        Column("artist_id", S, True, 100),
        Column("name", S, max_bytes=500),
        Column("location", S, max_bytes=500),
        Column("latitude", COORD),
        Column("longitude", COORD),
    ),
    key=("artist_id",),
    distribution="all",
    sort_keys=("artist_id",),
)

TIME = TableSpec(
    "time",
    (
        Column("start_time", TS, True),
        Column("hour", SH),
        Column("day", SH),
        Column("week", SH),
        Column("month", SH),
        Column("year", SH),
        Column("weekday", SH),
    ),
    key=("start_time",),
    distribution="all",
    sort_keys=("start_time",),
)

STAGING = (STAGING_EVENTS, STAGING_SONGS)
STAR = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = STAGING + STAR
BY_NAME = {t.name: t for t in ALL_TABLES}
