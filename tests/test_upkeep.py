"""Loads from raw files, rules that fail a load, later songs, erased listeners and growing tables.

The log lines and songs are made up for the test.
"""

import json
import uuid

import pytest

from playmart.operators import star
from playmart.operators.tables import Warehouse
from playmart.plans.base import Load
from tests.conftest import write_tables
from tests.test_golden import EVENT_COLS, EVENTS, PATHS, SONGS, ev

CANCELLED = [
    ev(20, "Cancellation Confirmation", "8", "Kit", "Moor", "free", 5, None, None, 1609459300000),
    # Rejected for its width; it goes with the listener all the same.
    ev(21, "NextSong", "8", "Kit", "Moor", "free", 5, "y" * 3000, "Low Tide", 1609459301000),
]
KEYS = [x.split()[0] for x in EVENT_COLS.split(", ")]


def tables(spark, folder, events):
    files = [(f"song_data/{'1A'[i % 2]}/B/C/TR{i}.json", json.dumps(s).encode()) for i, s in enumerate(SONGS)]
    maps = [("log_paths", i + 1, p) for i, p in enumerate(PATHS)]
    return write_tables(spark, str(folder), {
        "listen_events": spark.createDataFrame(events, EVENT_COLS),
        "song_files": spark.createDataFrame(files, "path string, body binary"),
        "jsonpath_maps": spark.createDataFrame(maps, "map_name string, position int, json_path string"),
    })


def warehouse(spark, folder):
    return Warehouse(spark, f"upkeep_{uuid.uuid4().hex[:8]}", f"{folder}/warehouse", fact_buckets=2)


def test_values_are_computed_once(spark, tmp_path):
    """One JSON parse for each song line, and one scan of the log for the fact."""
    load = Load(spark, tables(spark, tmp_path, EVENTS))
    songs = load.songs.kept._jdf.queryExecution().optimizedPlan().toString()
    assert songs.count("parse_json") + songs.count("parseJson") <= 2  # the call and its result's name
    fact = star.songplay_tuples(load.delivered_plays, load.songs_staged)._jdf.queryExecution().optimizedPlan().toString()
    assert fact.count("userAgent#") and fact.count("Relation [log_file") == 1
