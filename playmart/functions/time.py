"""Column functions for event times.

Event times are epoch milliseconds. The warehouse keeps them as whole-second
timestamps without a time zone, so no result depends on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_ms_to_timestamp(ts: Column) -> Column:
    """1970-01-01 00:00:00 plus floor(ts / 1000) seconds, as TIMESTAMP_NTZ.

    Integer division drops the milliseconds (floor, also for times before 1970).
    """
    seconds = F.floor(ts / F.lit(1000))
    return F.expr(EPOCH) + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def epoch_ms_to_date(ts: Column) -> Column:
    """UTC calendar date of an epoch-millisecond time."""
    return F.to_date(epoch_ms_to_timestamp(ts))


def ms_dropped(ts: Column) -> Column:
    """Milliseconds lost when the time is cut to the whole second (0 to 999)."""
    return F.pmod(ts, F.lit(1000)).cast("int")


def calendar_parts(start_time: Column) -> dict[str, Column]:
    """hour, day, ISO week, month, calendar year and weekday (Sunday 0), all smallint."""
    return {
        "hour": F.hour(start_time).cast("smallint"),
        "day": F.dayofmonth(start_time).cast("smallint"),
        "week": F.weekofyear(start_time).cast("smallint"),
        "month": F.month(start_time).cast("smallint"),
        "year": F.year(start_time).cast("smallint"),
        "weekday": (F.dayofweek(start_time) - 1).cast("smallint"),
    }


def file_date(log_file: Column) -> Column:
    """The YYYY-MM-DD date written in a log file name."""
    return F.to_date(F.regexp_extract(log_file, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def week_start(d: Column) -> Column:
    """Monday of the week holding date ``d``."""
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)).cast("int"))
