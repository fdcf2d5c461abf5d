"""The activity log: one JSON object per line, loaded through a field mapping.

A field mapping is a list of JSON paths (``$['key']`` or ``$.key``); the i-th
path feeds the i-th staging column. Each log line is already split into its
top-level keys (one column per key), so a path resolves to the column named by
its key, and a key that does not exist yields NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions.rows import computed_once
from playmart.specs import EVENT_TARGETS

LINE_KEY = ["log_file", "line_no"]

_BRACKET = re.compile(r"""^\$\[\s*(['"])(.*)\1\s*\]$""")
_DOTTED = re.compile(r"^\$\.([^.\[\]]+)$")


class MappingError(ValueError):
    """A field mapping that cannot feed the staging columns."""


def json_path_key(path: str) -> str:
    """The top-level key a JSON path names: ``$['key']`` and ``$.key`` both give ``key``."""
    p = path.strip()
    m = _BRACKET.match(p)
    if m:
        return m.group(2)
    m = _DOTTED.match(p)
    if m:
        return m.group(1)
    raise MappingError(f"unsupported JSON path {path!r}: only top-level keys are mapped")


def read_field_mapping(maps: DataFrame, map_name: str) -> list[str]:
    """The JSON paths of one mapping, in position order.

    A mapping is configuration (a few dozen rows whatever the data size), so it
    is brought to the driver to build the load's projection. A mapping whose
    path count differs from the number of staging columns raises.
    """
    rows = (
        maps.where(F.col("map_name") == F.lit(map_name))
        .select("position", "json_path")
        .distinct()
        .collect()
    )
    rows = sorted(rows, key=lambda r: r["position"])
    positions = [r["position"] for r in rows]
    if len(rows) != len(EVENT_TARGETS) or positions != list(range(1, len(EVENT_TARGETS) + 1)):
        raise MappingError(
            f"mapping {map_name!r} has {len(rows)} paths at positions {positions[:3]}...; "
            f"exactly {len(EVENT_TARGETS)} (positions 1..{len(EVENT_TARGETS)}) are required"
        )
    return [r["json_path"] for r in rows]


def parse_log_lines(lines: DataFrame, paths: list[str]) -> DataFrame:
    """``lines`` (log_file, line_no, line) with a text column for each mapped key, ``is_object``, and the line as ``_line``.

    Numbers become text, large fractions with an exponent, so quoted and plain ones are alike. Other keys are not read.
    """
    keys = dict.fromkeys(json_path_key(x) for x in paths)
    broken = "_broken"
    schema = T.StructType([T.StructField(x, T.StringType()) for x in [*keys, broken]])
    parsed = F.from_json("line", schema, {"columnNameOfCorruptRecord": broken})
    found = computed_once(lines.select(*LINE_KEY, F.col("line").alias("_line"), parsed.alias("_parsed")))
    is_object = F.col("_line").rlike(r"^\s*\{") & F.col(f"_parsed.{broken}").isNull()
    return found.select(*LINE_KEY, "_line", F.coalesce(is_object, F.lit(False)).alias("is_object"), *[F.col("_parsed")[x].alias(x) for x in keys])


def distinct_lines(events: DataFrame) -> DataFrame:
    """One row per (log_file, line_no).

    Repeated deliveries of a line are exact copies, so any of them serves. Hardly
    any line is repeated, so lines are dealt out first: combining them before
    the exchange would hold a whole piece of a file in memory and save nothing.
    Columns that no later step reads are not exchanged.
    """
    return events.repartition(*LINE_KEY).dropDuplicates(LINE_KEY)


def mapped_value(events: DataFrame, path: str) -> Column:
    """The raw value a JSON path reads from a log line, or a typed NULL when the key is missing."""
    key = json_path_key(path)
    if key in events.columns:
        return F.col(f"`{key}`")
    return F.lit(None).cast(T.StringType())


def apply_field_mapping(events: DataFrame, paths: list[str], keep: list[str] = LINE_KEY) -> DataFrame:
    """Project log lines onto the staging columns through a mapping (no typing yet)."""
    if len(paths) != len(EVENT_TARGETS):
        raise MappingError(f"{len(paths)} paths given; {len(EVENT_TARGETS)} are required")
    cols = [F.col(k) for k in keep] + [mapped_value(events, p).alias(t) for p, t in zip(paths, EVENT_TARGETS)]
    return events.select(*cols)
