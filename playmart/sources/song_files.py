"""The song catalogue: one JSON file per track, read from raw bytes.

Files are deduplicated by path, their bytes repaired to valid UTF-8 (each
invalid byte becomes '^'), split into lines, and each non-empty line parsed
as one JSON object. Parsing uses Spark's VARIANT type, so every value keeps
its JSON type and its exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import repair_utf8_bytes

SONG_KEYS = [
    "num_song",
    "artist_id",
    "artist_latitude",
    "artist_longitude",
    "artist_location",
    "artist_name",
    "song_id",
    "title",
    "duration",
    "year",
]


def distinct_files(song_files: DataFrame) -> DataFrame:
    """One row per path: a path listed twice holds the same body, so rows are exact copies."""
    return song_files.distinct()


def under_prefix(path: Column, prefix: str) -> Column:
    """Case-sensitive prefix match on the file path (every depth below it)."""
    return F.startswith(path, F.lit(prefix))


def list_source_files(song_files: DataFrame, prefix: str = "") -> DataFrame:
    """Manifest: each distinct path with its size in bytes and folder depth."""
    files = distinct_files(song_files.select("path", "body"))
    if prefix:
        files = files.where(under_prefix(F.col("path"), prefix))
    return files.select(
        "path",
        F.coalesce(F.octet_length("body"), F.lit(0)).cast("long").alias("length"),
        (F.length("path") - F.length(F.regexp_replace("path", "/", ""))).cast("int").alias("depth"),
    )


def scan_song_files(song_files: DataFrame, prefix: str = "song_data/") -> DataFrame:
    """Every non-empty line of every file under ``prefix``, as repaired text.

    Columns: path, line_no (from 1, counting physical lines), line (no line break).
    Lines are not parsed here.
    """
    files = distinct_files(song_files.select("path", "body")).where(under_prefix(F.col("path"), prefix))
    text = files.select("path", repair_utf8_bytes(F.col("body")).alias("text"))
    lines = text.select("path", F.posexplode(F.split(F.col("text"), "\n")).alias("pos", "line"))
    lines = lines.select(
        "path",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("line", "\r$", "").alias("line"),
    )
    return lines.where(F.col("line") != F.lit(""))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Adds ``obj`` (VARIANT, NULL when unparsable) and ``is_object`` to scanned lines."""
    v = F.expr("try_parse_json(line)")
    parsed = lines.withColumn("obj", v)
    return parsed.withColumn(
        "is_object",
        F.coalesce(F.startswith(F.expr("schema_of_variant(obj)"), F.lit("OBJECT")), F.lit(False)),
    )


def field_text(key: str) -> Column:
    """A top-level value of the parsed object as text (JSON null and missing keys give NULL)."""
    return F.expr(f"try_variant_get(obj, '$.{key}', 'string')")


def song_records_raw(lines: DataFrame) -> DataFrame:
    """Parsed object lines projected onto the staging column keys, as untyped text."""
    objs = parse_lines(lines).where(F.col("is_object"))
    return objs.select("path", "line_no", *[field_text(k).alias(k) for k in SONG_KEYS])


def preview_json(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """First ``n`` rows under a total order, with their rank."""
    from pyspark.sql import Window

    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    top = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))
