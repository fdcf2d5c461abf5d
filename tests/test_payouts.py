"""Payout shares of a few plays, compared with shares worked out by hand.

The songs and plays are made up for the test.
"""

import json
from datetime import date

from playmart.plans import reports
from tests.conftest import write_tables
from tests.test_golden import EVENT_COLS, PATHS, ev

JAN, FEB = 1609459200000, 1612137600000


def song(song_id, artist_id, title, artist, duration):
    return {"song_id": song_id, "artist_id": artist_id, "title": title, "artist_name": artist, "duration": duration, "year": 2001, "num_songs": 1}


def play(line, title, artist, length, ts):
    row = list(ev(line, "NextSong", "7", "Ash", "Vale", "free", 1, title, artist, ts))
    row[8] = length
    return tuple(row)


SONGS = [
    song("S1", "A1", "Harbor", "Low Tide", 300.0),
    song("S2", "A2", "HARBOR", "North Pier", 100.0),
    song("S3", "A3", "harbor", "Reed", 104.0),
    song("S4", "A1", "Lantern", "Low Tide", None),
]
PLAYS = [
    play(1, "harbor", "LOW TIDE", 100.0, JAN),  # The artist counts before the duration.
    play(2, "harbor", "LOW TIDE", 100.0, JAN + 999),  # The same second: one play.
    play(3, "Harbor", "Nobody", 103.0, JAN + 1000),  # The closest duration.
    play(4, "Harbor", None, 102.0, JAN + 2000),  # A tie goes to the smallest song_id.
    play(5, "Lantern", None, None, JAN + 3000),
    play(6, "Unheard", "Low Tide", 10.0, JAN + 4000),
    play(7, None, None, 10.0, FEB),
]


def test_every_play_is_credited_to_one_artist(spark, tmp_path):
    maps = [("log_paths", i + 1, p) for i, p in enumerate(PATHS)]
    folder = write_tables(spark, str(tmp_path), {
        "listen_events": spark.createDataFrame(PLAYS, EVENT_COLS),
        "song_files": spark.createDataFrame(
            [(f"song_data/{s['song_id']}.json", json.dumps(s).encode()) for s in SONGS], "path string, body binary"
        ),
        "jsonpath_maps": spark.createDataFrame(maps, "map_name string, position int, json_path string"),
    })
    found = {tuple(r) for r in reports.artist_payout_shares(spark, folder).collect()}
    jan, feb = date(2021, 1, 1), date(2021, 2, 1)
    assert found == {
        (jan, "A1", 2, 2, 0.4), (jan, "A2", 1, 1, 0.2), (jan, "A3", 1, 1, 0.2), (jan, None, 1, 0, 0.2), (feb, None, 1, 0, 1.0),
    }
