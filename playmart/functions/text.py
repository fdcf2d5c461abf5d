"""Column functions that clean loaded text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the loader understands it: U+0009 to U+000D and U+0020.
WHITESPACE = "\t\n\x0b\f\r "

# A run of well-formed UTF-8 sequences (no overlongs, no surrogates, nothing
# above U+10FFFF) followed by one byte that cannot start or continue such a
# sequence. Matched over bytes decoded one-to-one as ISO-8859-1 characters.
INVALID_UTF8_BYTE = (
    r"\G((?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]"
    r"|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}"
    r"|\xF4[\x80-\x8F][\x80-\xBF]{2})*+)[\x80-\xFF]"
)


def blanks_as_null(c: Column) -> Column:
    """Empty or white-space-only text becomes NULL; other text is kept untrimmed."""
    return F.when(F.ltrim(c, F.lit(WHITESPACE)) != F.lit(""), c)


def is_empty(c: Column) -> Column:
    return c == F.lit("")


def is_blank(c: Column) -> Column:
    """Non-empty text made only of white space."""
    return (c != F.lit("")) & (F.ltrim(c, F.lit(WHITESPACE)) == F.lit(""))


def repair_utf8_bytes(raw: Column, char: str = "^") -> Column:
    """Decode bytes as UTF-8, replacing every byte outside a well-formed sequence by ``char``.

    Valid text, including a real U+FFFD, is returned unchanged. The regular
    expression only runs on values that are not already valid UTF-8.
    """
    as_text = raw.cast("string")
    latin = F.decode(raw, "ISO-8859-1")
    fixed = F.encode(F.regexp_replace(latin, INVALID_UTF8_BYTE, "$1" + char), "ISO-8859-1").cast("string")
    return F.when(F.is_valid_utf8(as_text), as_text).otherwise(fixed)


def count_invalid_utf8_bytes(raw: Column) -> Column:
    """Number of bytes in ``raw`` that are not part of a well-formed UTF-8 sequence."""
    latin = F.decode(raw, "ISO-8859-1")
    marked = F.regexp_replace(latin, INVALID_UTF8_BYTE, "$1\u0000")

    def nuls(c: Column) -> Column:
        return F.length(F.regexp_replace(c, "[^\u0000]", ""))

    # NUL bytes already in the input are not counted as replacements.
    n = nuls(marked) - nuls(latin)
    return F.when(F.is_valid_utf8(raw.cast("string")), F.lit(0)).otherwise(n).cast("long")
