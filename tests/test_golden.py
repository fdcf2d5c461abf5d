"""A hand-built listening log and song catalogue, run from raw rows to reports.

All names, ids and times below are made up for the test.
"""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from playmart.operators import staging, star
from playmart.plans import reports
from playmart.plans.base import Load
from tests.conftest import write_tables

SONGS = [
    {"num_songs": 1, "artist_id": "A1", "artist_latitude": 48.85661, "artist_longitude": 2.35222, "artist_location": "Paris", "artist_name": "North Pier", "song_id": "S1", "title": "Harbor", "duration": 201.5, "year": 2001},
    {"num_songs": 1, "artist_id": "A1", "artist_latitude": 48.85661, "artist_longitude": 2.35222, "artist_location": "Paris", "artist_name": "North Pier", "song_id": "S1", "title": "Harbor", "duration": 201.5, "year": 2001},
    {"num_songs": 1, "artist_id": "A2", "artist_latitude": None, "artist_longitude": None, "artist_location": "", "artist_name": "Low Tide", "song_id": "S2", "title": "Harbor", "duration": 99.12345, "year": 0},
    {"num_songs": 1, "artist_id": "A1", "artist_location": "  ", "artist_name": "North Pier Trio", "song_id": "S3", "title": "Lantern", "duration": 180, "year": 1999},
]

EVENT_COLS = (
    "log_file string, line_no bigint, artist string, auth string, firstName string, gender string, "
    "itemInSession bigint, lastName string, length double, level string, location string, method string, "
    "page string, registration double, sessionId bigint, song string, status bigint, ts bigint, "
    "userAgent string, userId string"
)


def ev(line, page, user, first, last, level, session, song, artist, ts, reg=None):
    return ("log_data/2018/11/2018-11-04-events.json", line, artist, "Logged In", first, None, 0, last, None,
            level, None, "PUT", page, reg, session, song, 200, ts, None, user)


EVENTS = [
    ev(1, "NextSong", "7", "Ash", "Vale", "free", 1, "Lantern", "North Pier Trio", 1541289600100, 1540919166796.0),
    ev(2, "NextSong", "7", "Ash", "Vale", "free", 1, "Lantern", "North Pier Trio", 1541289600999),
    ev(3, "NextSong", "7", "Ash", "Vale", "paid", 2, "Harbor", "Low Tide", 1546214400000),
    ev(4, "NextSong", "8", "Kit", "Moor", "free", 3, "harbor", "Low Tide", 1546214401000),
    ev(5, "Home", "", None, None, "free", 4, None, None, 1546214402000),
    ev(6, "NextSong", "8", "Kit", "Moor", "free", 5, "Lantern", "North Pier Trio", 1609459200000),
]

PATHS = ["$['" + k + "']" for k in (
    "artist auth firstName gender itemInSession lastName length level location method page registration "
    "sessionId song status ts userAgent userId").split()]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    files = [(f"song_data/A/B/C/TR{i}.json", json.dumps(s).encode()) for i, s in enumerate(SONGS)]
    maps = [("log_paths", i + 1, p) for i, p in enumerate(PATHS)]
    write_tables(spark, folder, {
        "listen_events": spark.createDataFrame(EVENTS, EVENT_COLS),
        "song_files": spark.createDataFrame(files, "path string, body binary"),
        "jsonpath_maps": spark.createDataFrame(maps, "map_name string, position int, json_path string"),
        "log_arrivals": spark.createDataFrame([("log_data/2018/11/2018-11-04-events.json", datetime(2018, 11, 5, 1))], "log_file string, arrived_at timestamp_ntz"),
    })
    return Load(spark, folder)


def test_row_counts(golden):
    assert golden.admitted.count() == 6
    assert golden.songs_staged.count() == 4
    assert golden.songplays.kept.count() == 5
    assert golden.users.kept.count() == 3
    assert golden.songs.kept.count() == 3
    assert golden.artists.kept.count() == 3
    assert golden.time.kept.count() == 4


def test_fact_rows_and_ids(golden):
    rows = golden.songplays.kept.orderBy("songplay_id").collect()
    got = [(r.songplay_id, r.start_time, r.user_id, r.level, r.artist_id, r.song_id) for r in rows]
    assert got == [
        (0, datetime(2018, 11, 4, 0, 0, 0), 7, "free", "A1", "S3"),
        (1, datetime(2018, 12, 31, 0, 0, 0), 7, "paid", "A1", "S1"),
        (2, datetime(2018, 12, 31, 0, 0, 0), 7, "paid", "A2", "S2"),
        (3, datetime(2018, 12, 31, 0, 0, 1), 8, "free", None, None),
        (4, datetime(2021, 1, 1, 0, 0, 0), 8, "free", "A1", "S3"),
    ]


def test_time_week_and_weekday(golden):
    t = {r.start_time: (r.week, r.weekday, r.year) for r in golden.time.kept.collect()}
    assert t[datetime(2018, 11, 4)] == (44, 0, 2018)
    assert t[datetime(2018, 12, 31)] == (1, 1, 2018)
    assert t[datetime(2021, 1, 1)] == (53, 5, 2021)


def test_artist_match_variant(golden):
    fact = star.build_songplays(golden.plays, golden.songs_staged, match_artist=True).kept
    assert fact.count() == 4


def test_blank_location_and_year_zero(golden):
    songs = {r.song_id: r for r in golden.songs.kept.collect()}
    assert songs["S2"].year == 0
    artists = golden.artists.kept.where(F.col("artist_id") == "A1").collect()
    assert {a.location for a in artists} == {"Paris", None}


def test_reports(golden):
    by_day = {(r.day, r.month, r.year): r.count_song for r in reports.plays_by_day_report(golden.fact_tuples()).collect()}
    assert by_day == {(31, 12, 2018): 3, (4, 11, 2018): 1, (1, 1, 2021): 1}
    top = {r.song_id: r.count_song for r in reports.top_songs_report(golden.fact_tuples(), golden.songs.kept).collect()}
    assert top == {"S3": 2, "S1": 1, "S2": 1}
    details = reports.play_details_report(golden.songplays.kept, golden.users.kept, golden.songs.kept, golden.artists.kept)
    assert details.count() == 12


def test_registration_text(golden):
    reg = golden.admitted.where(F.col("line_no") == 1).select("registration").first()[0]
    assert reg == "1540919166796.0"
