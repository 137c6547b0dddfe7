"""Calendar arithmetic on zone-less timestamps.

All timestamps are ``TIMESTAMP_NTZ``, so converting to a date never depends
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month names, January first, as shown on the trend axis.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole calendar days from ``start``'s date to ``end``'s date.

    Time of day is ignored, so 23:59 to 00:01 the next day counts one day.
    Negative when ``end`` falls earlier; NULL if either side is NULL.
    """
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def parse_time(text: Column | str, to: str = "timestamp_ntz") -> Column:
    """Text to a ``date`` or ``timestamp_ntz``; malformed text fails the job."""
    from marketlens.functions.types import strict_cast
    from pyspark.sql.types import DateType, TimestampNTZType

    dtype = DateType() if to == "date" else TimestampNTZType()
    c = _col(text)
    return strict_cast(c, str(text) if isinstance(text, str) else "value", dtype)


def in_years(ts: Column | str, years) -> Column:
    """``ts`` falls in one of ``years``, as timestamp ranges.

    Equivalent to ``year(ts) IN years`` but stated on the column itself, so
    the scan can push it down and skip row groups (or partitions) by their
    min/max statistics.  Consecutive years merge into one range.
    """
    import datetime as dt
    from functools import reduce

    c = _col(ts)
    ranges = []
    for y in sorted(set(int(y) for y in years)):
        if ranges and ranges[-1][1] == y:
            ranges[-1][1] = y + 1
        else:
            ranges.append([y, y + 1])
    if not ranges:
        return F.lit(False)
    conds = [
        (c >= F.lit(dt.datetime(lo, 1, 1)).cast("timestamp_ntz"))
        & (c < F.lit(dt.datetime(hi, 1, 1)).cast("timestamp_ntz"))
        for lo, hi in ranges
    ]
    return reduce(lambda a, b: a | b, conds)


def calendar_year(ts: Column | str) -> Column:
    return F.year(_col(ts))


def calendar_month(ts: Column | str) -> Column:
    return F.month(_col(ts))


def month_label(ts: Column | str) -> Column:
    """``Jan-2018`` style label of a timestamp's month; ``N/A-`` when NULL.

    Built from the month number and a fixed name table rather than a date
    pattern, so neither the session locale nor the zone can change it.
    """
    ts = _col(ts)
    return month_label_of(F.year(ts), F.month(ts))


def month_label_of(year: Column | str, month: Column | str) -> Column:
    """The :func:`month_label` of a year and month number; ``N/A-`` if either is NULL."""
    year, month = _col(year), _col(month)
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    label = F.concat(
        F.element_at(names, month.cast("int")), F.lit("-"),
        F.lpad(year.cast("string"), 4, "0"),
    )
    return F.coalesce(label, F.lit("N/A-"))
