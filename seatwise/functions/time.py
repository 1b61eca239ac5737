"""Zone-free arithmetic on ``timestamp_ntz`` columns.

The inputs carry wall-clock times without a zone.  Spark's ``date_trunc``,
``date_format``, ``timestamp_diff`` and casts to ``timestamp`` go through the
session time zone, which shifts times inside a daylight-saving gap and makes
differences across a change off by an hour.  These helpers read the
wall-clock text of a time and, where an instant is needed, pin it to UTC
explicitly, so the session zone never matters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatwise.functions.text import col_of


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock time."""
    return F.unix_micros(F.concat(col_of(ts).cast("string"), F.lit("Z")).cast("timestamp"))


def micros_between(start, end) -> Column:
    """``end - start`` in microseconds."""
    return epoch_micros(end) - epoch_micros(start)


def epoch_days(ts) -> Column:
    return epoch_micros(ts) / F.lit(86_400e6)


def to_second(ts) -> Column:
    """Round down to the whole second."""
    return F.substring(col_of(ts).cast("string"), 1, 19).cast("timestamp_ntz")


def to_hour(ts) -> Column:
    """Round down to the whole hour."""
    return F.concat(F.substring(col_of(ts).cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


def format_datetime(ts) -> Column:
    """'yyyy-MM-dd HH:mm:ss'."""
    return F.substring(col_of(ts).cast("string"), 1, 19)


def format_compact(ts) -> Column:
    """'yyyyMMdd_HHmmss'."""
    return F.translate(F.regexp_replace(format_datetime(ts), "[-:]", ""), " ", "_")


def parse_datetime(c) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text to ``timestamp_ntz``; anything else to null."""
    c = col_of(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), c.try_cast("timestamp_ntz"))
