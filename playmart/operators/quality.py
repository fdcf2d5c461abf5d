"""Typing and validation of loaded values against a table spec.

The raw values of a row are cleaned (empty or white-space-only text becomes
NULL), cast to the declared types with ``try_cast``, and judged against the NOT
NULL rules and the declared UTF-8 byte widths. Each row carries an array of its
violations, so splitting staged rows from quarantined ones is a filter.

Such a filter must not reach the expressions behind the columns: the optimizer
would copy all of them into it and compute every value many times.
``computed_once`` keeps the two apart.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions.rows import computed_once
from playmart.functions.text import blanks_as_null
from playmart.specs import Column as SpecColumn
from playmart.specs import TableSpec

VIOLATION = "struct<column_name:string,rule:string,raw_value:string,n_bytes:int,max_bytes:int>"
RULES = ("max_bytes", "not_null", "parse", "type")


def float_text(c: Column) -> Column:
    """Text of a floating-point value as a JSON writer spells it (``1540919166796.0``)."""
    dec = c.try_cast(T.DecimalType(38, 9)).cast("string")
    trimmed = F.regexp_replace(dec, "0+$", "")
    fixed = F.when(F.endswith(trimmed, F.lit(".")), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    whole = c.try_cast("long")
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when((F.abs(c) < F.lit(1e15)) & (whole == c), F.concat(whole.cast("string"), F.lit(".0")))
        .when(dec.isNull(), c.cast("string"))
        .otherwise(fixed)
    )


def _violation(name: str, rule: str, raw: Column, n_bytes: Column | None = None, max_bytes: int | None = None) -> Column:
    return F.struct(
        F.lit(name).alias("column_name"),
        F.lit(rule).alias("rule"),
        raw.cast("string").alias("raw_value"),
        (n_bytes if n_bytes is not None else F.lit(None)).cast("int").alias("n_bytes"),
        F.lit(max_bytes).cast("int").alias("max_bytes"),
    )


def clean_value(raw: Column, raw_type: T.DataType) -> Column:
    """Empty or white-space-only text becomes NULL; other values pass unchanged."""
    if isinstance(raw_type, T.StringType):
        return blanks_as_null(raw)
    return raw


def typed_value(clean: Column, raw_type: T.DataType, target: T.DataType) -> Column:
    """Cast a cleaned value to its column type; NULL when it does not fit."""
    if isinstance(target, T.StringType):
        if isinstance(raw_type, T.StringType):
            return clean
        if isinstance(raw_type, (T.DoubleType, T.FloatType)):
            return float_text(clean)
        return clean.cast("string")
    if isinstance(raw_type, T.NullType):
        return F.lit(None).cast(target)
    return clean.try_cast(target)


def typed_values(df: DataFrame, spec: TableSpec, keep: list[str]) -> DataFrame:
    """``keep``, and for each column of the spec its cleaned text ``_c_<name>`` and its typed value.

    ``df`` holds ``keep`` columns plus one raw column per spec column (by name);
    a spec column missing from ``df`` is NULL. The identity column is skipped.
    """
    schema = {f.name: f.dataType for f in df.schema.fields}
    cols = _loaded(spec)
    cleaned = df.select(
        *[F.col(k) for k in keep],
        *[
            (clean_value(F.col(f"`{c.name}`"), schema[c.name]) if c.name in schema else F.lit(None)).alias(f"_c_{c.name}")
            for c in cols
        ],
    )
    return cleaned.select(
        *[F.col(k) for k in keep],
        *[F.col(f"_c_{c.name}") for c in cols],
        *[typed_value(F.col(f"_c_{c.name}"), schema.get(c.name, T.NullType()), c.dtype).alias(c.name) for c in cols],
    )


def _loaded(spec: TableSpec) -> list[SpecColumn]:
    return [c for c in spec.columns if c.name != spec.identity]


def rules(spec: TableSpec) -> list[tuple[Column, Column]]:
    """For each rule of a table: when a row of typed values breaks it, and the violation's description."""
    found = []
    for c in _loaded(spec):
        clean, value = F.col(f"_c_{c.name}"), F.col(f"`{c.name}`")
        if c.name in spec.required:
            found.append((clean.isNull(), _violation(c.name, "not_null", clean)))
        if not isinstance(c.dtype, T.StringType):
            found.append((clean.isNotNull() & value.isNull(), _violation(c.name, "type", clean)))
        if c.max_bytes:
            n = F.octet_length(value)
            found.append((F.coalesce(n > F.lit(c.max_bytes), F.lit(False)), _violation(c.name, "max_bytes", value, n, c.max_bytes)))
    return found


def coerce_and_check(df: DataFrame, spec: TableSpec, keep: list[str], describe: str | None = None) -> DataFrame:
    """Type the spec's columns and attach ``violations`` (array of structs, empty when clean).

    Of rows with violations, the column ``describe`` (a struct) is kept as JSON text in ``content``.
    """
    typed, found = typed_values(df, spec, [*keep, *([describe] if describe else [])]), rules(spec)
    broken = reduce(or_, [condition for condition, _ in found])
    # Few rows fail, so only theirs are described.
    kind = f"array<{VIOLATION}>"
    described = F.array_compact(F.array(*[F.when(condition, violation) for condition, violation in found]))
    violations = F.when(broken, described.cast(kind)).otherwise(F.array().cast(kind))
    return computed_once(
        typed.select(
            *keep,
            *[F.col(f"`{c.name}`") for c in _loaded(spec)],
            violations.alias("violations"),
            *([F.when(broken, F.to_json(describe)).alias("content")] if describe else []),
        )
    )


def coerce_valid(df: DataFrame, spec: TableSpec, keep: list[str]) -> DataFrame:
    """The typed rows that break no rule: ``passed`` of ``coerce_and_check``, without describing what others broke."""
    broken = reduce(or_, [condition for condition, _ in rules(spec)])
    typed = typed_values(df, spec, keep).select(*keep, *[F.col(f"`{c.name}`") for c in _loaded(spec)], broken.alias("_broken"))
    return computed_once(typed).where(~F.col("_broken")).drop("_broken")


def passed(checked: DataFrame) -> DataFrame:
    """Rows without violations, without the violations column."""
    return checked.where(F.size("violations") == 0).drop("violations")


def failed(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("violations") > 0)


def violations_long(checked: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (row, broken rule, column)."""
    return failed(checked).select(*keep, F.explode("violations").alias("v")).select(*keep, "v.*")


def rule_names(violations: Column) -> Column:
    """Sorted distinct rule names of a violations array."""
    return F.array_sort(F.array_distinct(F.transform(violations, lambda v: v["rule"])))


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where any of ``columns`` is NULL, with the failed column names."""
    failed_cols = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull()
    )
    return df.withColumn("null_columns", failed_cols).where(F.size("null_columns") > 0)


def split_not_null(df: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows that satisfy every NOT NULL rule, rows set aside with the columns they broke)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond), check_not_null(df, columns)


def equal_to_underscored(columns: list[str]) -> Column:
    """Each column equals the one named ``_<name>``; NULLs are equal."""
    return reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])


def without(rows: DataFrame, others: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` that agree with none of the ``others`` in the columns; NULLs are equal."""
    others = others.select(*[F.col(c).alias(f"_{c}") for c in columns])
    return rows.join(others, equal_to_underscored(columns), "left_anti")
