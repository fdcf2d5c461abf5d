"""Staging loads: raw log lines and song objects to typed, validated rows.

``stage_events`` and ``stage_songs`` return a ``Checked`` frame: typed rows
with their identifying position and an array of violations. ``staged`` keeps
the clean rows; ``quarantined`` the others with the rules they broke.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.time import epoch_ms_to_timestamp
from playmart.operators.identity import assign_identity
from playmart.operators.quality import coerce_and_check, coerce_valid, failed, passed, rule_names
from playmart.sources.event_log import LINE_KEY, apply_field_mapping, distinct_lines, mapped_value, parse_log_lines
from playmart.sources.song_files import parse_lines, scan_song_files, SONG_KEYS, field_text
from playmart.specs import EVENT_TARGETS, STAGING_EVENTS, STAGING_SONGS

SONG_LINE_KEY = ["path", "line_no"]
DEFAULT_MAPPING = "log_paths"


def valid_events(listen_events: DataFrame, paths: list[str], repeats: bool = False) -> DataFrame:
    """Log lines, mapped and typed, that pass every staging rule, with their position (no id).

    A line delivered twice counts once. ``repeats`` keeps such copies, which saves
    an exchange where the result is made distinct later anyway.
    """
    valid = coerce_valid(apply_field_mapping(listen_events, paths), STAGING_EVENTS, LINE_KEY)
    return valid if repeats else distinct_lines(valid)


def check_events(listen_events: DataFrame, paths: list[str], repeats: bool = False) -> DataFrame:
    """Log lines, mapped and typed, each with its violations; failing ones with their content as JSON.

    A line delivered twice counts once, unless ``repeats`` keeps such copies.
    """
    lines = listen_events if repeats else distinct_lines(listen_events)
    fields = [F.col(f"`{c}`") for c in listen_events.columns if c not in LINE_KEY]
    lines = lines.withColumn("_line", F.struct(*fields))
    return coerce_and_check(apply_field_mapping(lines, paths, [*LINE_KEY, "_line"]), STAGING_EVENTS, LINE_KEY, describe="_line")


def check_log_lines(lines: DataFrame, paths: list[str]) -> DataFrame:
    """``check_events`` for lines of JSON text, with ``log_file`` and ``line_no``; others than objects have a 'parse' violation."""
    parsed = parse_log_lines(lines, paths)
    checked = coerce_and_check(apply_field_mapping(parsed, paths, [*LINE_KEY, "is_object", "_line"]), STAGING_EVENTS, [*LINE_KEY, "is_object", "_line"])
    checked = parse_violations(checked)
    return checked.withColumn("content", F.when(F.size("violations") > 0, F.col("_line"))).drop("is_object", "_line")


def admitted_events(checked_events: DataFrame) -> DataFrame:
    """Log lines that pass every staging rule, with their position (no id)."""
    return passed(checked_events).drop("content")


def with_event_ids(events: DataFrame, seed=0) -> DataFrame:
    """Dense staging ids in (ts, log_file, line_no) order, bucketed by second and day.

    A line delivered twice gets one id. Whole lines are exchanged once: dealt out by
    second, they are both freed of copies and numbered where they lie.
    """
    dealt = events.withColumn("_second", F.floor(F.col("ts") / 1000)).repartition("_second")
    return assign_identity(
        dealt.dropDuplicates(["_second", *LINE_KEY]),
        "id",
        [F.col("ts"), F.col("log_file"), F.col("line_no")],
        bucket=F.col("_second"),
        block=F.floor(F.col("ts") / 86_400_000),
        seed=seed,
    )


def staging_events_rows(admitted: DataFrame, seed=0) -> DataFrame:
    """The staging_events table: id then the 18 mapped columns."""
    return with_event_ids(admitted, seed).select(*STAGING_EVENTS.names)


def plays(admitted: DataFrame) -> DataFrame:
    """Song plays: page exactly 'NextSong' (case and spaces count; NULL is dropped)."""
    return admitted.where(F.col("page") == F.lit("NextSong"))


def logged_plays(listen_events: DataFrame, paths: list[str]) -> DataFrame:
    """The raw log lines of song plays. Cleaning never changes this page name, so the scan can filter by it."""
    page = mapped_value(listen_events, paths[EVENT_TARGETS.index("page")])
    return listen_events.where(page.cast("string") == F.lit("NextSong"))


def with_start_time(df: DataFrame) -> DataFrame:
    return df.withColumn("start_time", epoch_ms_to_timestamp(F.col("ts")))


def song_lines(song_files: DataFrame, prefix: str = "song_data/") -> DataFrame:
    return scan_song_files(song_files, prefix)


def check_songs(lines: DataFrame) -> DataFrame:
    """Every scanned song line: parse flag, typed object fields and violations.

    A line that is not a JSON object carries a single 'parse' violation.
    """
    parsed = parse_lines(lines)
    raw = parsed.select(
        *SONG_LINE_KEY,
        "is_object",
        F.col("line").alias("_line"),
        *[field_text(k).alias(k) for k in SONG_KEYS],
    )
    checked = coerce_and_check(raw, STAGING_SONGS, SONG_LINE_KEY + ["is_object", "_line"])
    return parse_violations(checked)


def parse_violations(checked: DataFrame) -> DataFrame:
    """Lines that are no JSON object (``is_object``) carry a single violation, with the line itself."""
    text, number = F.lit(None).cast("string"), F.lit(None).cast("int")
    names = ("column_name", "rule", "raw_value", "n_bytes", "max_bytes")
    values = (text, F.lit("parse"), F.col("_line"), number, number)
    failure = F.array(F.struct(*[x.alias(name) for name, x in zip(names, values)]))
    kind = checked.schema["violations"].dataType
    return checked.withColumn("violations", F.when(F.col("is_object"), F.col("violations")).otherwise(failure.cast(kind)))


def staged_songs(checked_songs: DataFrame) -> DataFrame:
    """Song records that pass every staging rule (keeps path and line_no)."""
    return passed(checked_songs).drop("is_object", "_line")


def staging_songs_rows(staged: DataFrame) -> DataFrame:
    return staged.select(*STAGING_SONGS.names)


def quarantined_lines(checked: DataFrame, source: str) -> DataFrame:
    """Every line of a source that failed validation, with the rules and columns it broke and its content."""
    file, content = ("log_file", "content") if source == "listen_events" else ("path", "_line")
    return failed(checked).select(
        F.lit(source).alias("source"),
        F.col(file).alias("file"),
        F.col("line_no").cast("long").alias("line_no"),
        rule_names(F.col("violations")).alias("rules"),
        F.array_sort(F.array_distinct(F.array_compact(F.col("violations.column_name")))).alias("broken_columns"),
        F.col(content).alias("content"),
    )


__all__ = [
    "EVENT_TARGETS",
    "check_events",
    "admitted_events",
    "staging_events_rows",
    "plays",
    "logged_plays",
    "with_start_time",
    "song_lines",
    "check_songs",
    "staged_songs",
    "staging_songs_rows",
    "quarantined_lines",
]
