"""Column functions and validation on small made-up values."""

from datetime import datetime

from pyspark.sql import functions as F

from playmart.functions.text import blanks_as_null, count_invalid_utf8_bytes, repair_utf8_bytes
from playmart.functions.time import epoch_ms_to_timestamp
from playmart.operators.quality import coerce_and_check, passed
from playmart.specs import STAGING_SONGS


def test_blank_text(spark):
    df = spark.createDataFrame([("",), ("   ",), ("\t",), (" a ",), (None,)], "s string")
    got = [r[0] for r in df.select(blanks_as_null(F.col("s"))).collect()]
    assert got == [None, None, None, " a ", None]


def test_utf8_repair(spark):
    rows = [(bytes([0x78, 0xFF, 0x79]),), (bytes([0x78, 0xE2, 0x82, 0x79]),), ("x�y".encode(),), (bytes([0xED, 0xA0, 0x80]),)]
    df = spark.createDataFrame(rows, "b binary")
    got = df.select(repair_utf8_bytes(F.col("b")).alias("t"), count_invalid_utf8_bytes(F.col("b")).alias("n")).collect()
    assert [(r.t, r.n) for r in got] == [("x^y", 1), ("x^^y", 2), ("x�y", 0), ("^^^", 3)]


def test_utf8_repair_matches_python(spark):
    import codecs
    import random

    # Brute force: Python's decoder reports each invalid byte range; every byte in it becomes '^'.
    codecs.register_error("caret_per_byte", lambda e: ("^" * (e.end - e.start), e.end))
    rnd = random.Random(3)
    samples = [bytes(rnd.randrange(256) for _ in range(rnd.randrange(1, 12))) for _ in range(300)]
    samples += ["é😀".encode()[:k] + b"z" for k in range(7)]
    df = spark.createDataFrame([(s,) for s in samples], "b binary")
    got = [r[0] for r in df.select(repair_utf8_bytes(F.col("b"))).collect()]
    want = [s.decode("utf-8", errors="caret_per_byte") for s in samples]
    assert got == want


def test_epoch_truncates_to_second(spark):
    df = spark.createDataFrame([(1541289600999,), (1546214400000,)], "ts long")
    got = [r[0] for r in df.select(epoch_ms_to_timestamp(F.col("ts"))).collect()]
    assert got == [datetime(2018, 11, 4, 0, 0, 0), datetime(2018, 12, 31, 0, 0, 0)]


def test_song_type_and_width_rules(spark):
    raw = spark.createDataFrame(
        [
            ("p", 1, "A1", "S1", "39", "1.234565", "x"),
            ("p", 2, "A1", "S1", "abc", "1.0", "x"),
            ("p", 3, "A1", "S1", "1999", "10000", "x"),
            ("p", 4, None, "S1", "1999", "1.0", "é" * 6 * 50),
            ("p", 5, "A1", "S1", "", "", "x"),
        ],
        "path string, line_no int, artist_id string, song_id string, year string, duration string, title string",
    )
    checked = coerce_and_check(raw, STAGING_SONGS, ["path", "line_no"])
    rules = {r.line_no: sorted(v.rule for v in r.violations) for r in checked.collect()}
    assert rules == {1: [], 2: ["type"], 3: ["type"], 4: ["max_bytes", "not_null"], 5: []}
    ok = {r.line_no: (r.year, r.duration) for r in passed(checked).collect()}
    assert str(ok[1][1]) == "1.23457" and ok[1][0] == 39
    assert ok[5] == (None, None)
