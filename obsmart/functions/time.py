"""Time expressions: UTC wall time, observation dates, windows and calendars.

Every expression here gives the same answer whatever the session time zone,
so a job run from a driver in another zone still rolls readings up by UTC day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def wall_time_literal(value: dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal holding exactly this wall-clock time.

    ``F.lit(datetime)`` makes a zoned literal, whose cast to wall-clock time
    depends on the session zone; parsing the text form does not.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_wall_time(col: Column | str, dtype: T.DataType) -> Column:
    """UTC wall time (``TIMESTAMP_NTZ``) of a timestamp column.

    A zoned instant is converted through its epoch microseconds, which is
    exact and ignores the session zone; a wall-clock timestamp is kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.TimestampNTZType):
        return c
    if isinstance(dtype, T.TimestampType):
        return F.expr(_EPOCH_NTZ) + F.unix_micros(c) * F.expr("INTERVAL '0.000001' SECOND")
    raise TypeError(f"not a timestamp type: {dtype}")


def column_utc_wall_time(df: DataFrame, name: str) -> Column:
    """``utc_wall_time`` of a named column, using the frame's schema for its type."""
    return utc_wall_time(name, df.schema[name].dataType)


def column_utc_date(df: DataFrame, name: str) -> Column:
    """UTC calendar date of a named timestamp column, with no local-time shift."""
    return F.to_date(column_utc_wall_time(df, name))


def floor_hour(col: Column | str) -> Column:
    """A wall-clock timestamp with minutes, seconds and fractions set to zero."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def trailing_window(as_of: Column | str, hours: int = 24) -> tuple[Column, Column]:
    """(start, end) of the fetch window: end is ``as_of`` floored to the hour."""
    end = floor_hour(as_of)
    start = end - F.expr(f"INTERVAL {int(hours)} HOURS")
    return start, end


def hourly_grid(start: Column, end: Column) -> Column:
    """Array of the hourly instants from ``start`` to ``end``, both ends included."""
    return F.sequence(start, end, F.expr("INTERVAL 1 HOUR"))


def day_of_week(d: Column) -> Column:
    """Day of week counted 0 = Sunday .. 6 = Saturday."""
    return (F.dayofweek(d) - 1).cast("int")


def is_weekend(d: Column) -> Column:
    """True on Saturday and Sunday; a NULL date is not a weekend day."""
    return F.when(day_of_week(d).isin(0, 6), F.lit(True)).otherwise(F.lit(False))


def calendar_columns(d: Column) -> dict[str, Column]:
    """Calendar attributes of a date: parts, weekday, ISO week and weekend flag."""
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day_of_month": F.dayofmonth(d).cast("int"),
        "day_of_week": day_of_week(d),
        "week_of_year": F.weekofyear(d).cast("int"),
        "is_weekend": is_weekend(d),
    }


def _ntz_micros(c: Column) -> Column:
    # Built from the wall-clock parts, which never consult the session zone
    # (timestamp_diff on wall-clock values does, and drifts across DST).
    day = F.unix_date(F.to_date(c)).cast("long")
    return (
        day * F.lit(86_400_000_000)
        + F.hour(c).cast("long") * F.lit(3_600_000_000)
        + F.minute(c).cast("long") * F.lit(60_000_000)
        + (F.extract(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long")
    )


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``; both UTC wall times."""
    return (_ntz_micros(later) - _ntz_micros(earlier)) / F.lit(3_600_000_000.0)


def ntz_epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a UTC wall-clock timestamp."""
    col = F.col(c) if isinstance(c, str) else c
    return _ntz_micros(col)


def ntz_epoch_millis(c: Column | str) -> Column:
    """Milliseconds since the epoch of a UTC wall-clock timestamp."""
    return F.floor(ntz_epoch_micros(c) / 1000).cast("long")


def ntz_from_epoch_millis(c: Column | str) -> Column:
    """UTC wall time of an epoch-millisecond count."""
    col = F.col(c) if isinstance(c, str) else c
    return F.expr(_EPOCH_NTZ) + col.cast("long") * F.expr("INTERVAL '0.001' SECOND")
