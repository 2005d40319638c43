"""Portable date and time functions on zone-less timestamps.

Everything is computed from calendar fields (year, month, day, hour...) so
results never depend on the session time zone.  Weeks start on Monday.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}

# Date parts each function accepts.
DATEADD_PARTS = ("year", "quarter", "month", "week", "day", "hour", "minute", "second",
                 "millisecond", "microsecond")
TRUNC_PARTS = ("year", "quarter", "month", "week", "day", "hour", "minute")
LAST_DAY_PARTS = ("month", "quarter", "year")
TIMESTAMP_ADD_PARTS = ("day", "hour", "minute", "second", "millisecond", "microsecond")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal built from its text.

    ``F.lit`` of a Python datetime becomes a zoned timestamp read in the
    Python process's local zone; going through text keeps the wall-clock
    value whatever the process and session zones are.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _part(part: str, allowed: tuple[str, ...], plurals: bool = True) -> str:
    p = part.strip().lower()
    if plurals and p.endswith("s") and p[:-1] in allowed:
        p = p[:-1]
    if p not in allowed:
        raise ValueError(f"unsupported date part {part!r}; use one of {', '.join(allowed)}")
    return p


def as_timestamp(c: Column | str) -> Column:
    """A date or timestamp as a zone-less timestamp (dates at 00:00:00)."""
    return _col(c).cast("timestamp_ntz")


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp, from its fields."""
    t = as_timestamp(c)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), t)  # decimal(8,6), fraction included
    return (days * _MICROS["day"] + F.hour(t).cast("bigint") * _MICROS["hour"]
            + F.minute(t).cast("bigint") * _MICROS["minute"]
            + (seconds * 1_000_000).cast("bigint"))


def add_micros(c: Column | str, micros: Column | int) -> Column:
    """Add an exact number of microseconds (may be negative)."""
    m = micros if isinstance(micros, Column) else F.lit(micros)
    return as_timestamp(c) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), m.cast("decimal(38,6)") / 1_000_000)


def dateadd(part: str, n: Column | int | None, c: Column | str) -> Column:
    """Add ``n`` units of ``part``; a NULL ``n`` counts as 0.

    Year, quarter and month add calendar months, clamp the day to the end of
    the target month and drop any fraction of a second.  Week adds 7 days;
    the other parts add exact durations.
    """
    p = _part(part, DATEADD_PARTS)
    count = F.coalesce((n if isinstance(n, Column) else F.lit(n)).cast("bigint"), F.lit(0))
    t = as_timestamp(c)
    if p in ("year", "quarter", "month"):
        months = count * {"year": 12, "quarter": 3, "month": 1}[p]
        day = F.add_months(F.to_date(t), months.cast("int"))
        return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.hour(t), F.minute(t),
                                    F.second(t).cast("decimal(8,6)"))
    if p == "week":
        return add_micros(t, count * 7 * _MICROS["day"])
    return add_micros(t, count * _MICROS[p])


def timestamp_add(c: Column | str, number: int | Column = 1, interval: str = "hour") -> Column:
    """Add a fixed duration, an hour by default; day down to microsecond."""
    p = _part(interval, TIMESTAMP_ADD_PARTS)
    count = number if isinstance(number, Column) else F.lit(number)
    return add_micros(c, count.cast("bigint") * _MICROS[p])


def date_trunc(part: str, c: Column | str) -> Column:
    """Start of the year, quarter, month, week (Monday), day, hour or minute holding the value."""
    p = _part(part, TRUNC_PARTS, plurals=False)
    t = as_timestamp(c)
    d = F.to_date(t)
    if p in ("year", "quarter", "month", "week"):
        return F.trunc(d, p).cast("timestamp_ntz")
    if p == "day":
        return d.cast("timestamp_ntz")
    zero = F.lit(0).cast("decimal(8,6)")
    if p == "hour":
        return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), zero)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), zero)


# Monday 1970-01-05, the origin for whole-week numbers.
_WEEK_ORIGIN = "1970-01-05"


def _unit_number(part: str, c: Column | str) -> Column:
    t = as_timestamp(c)
    if part == "year":
        return F.year(t).cast("bigint")
    if part == "quarter":
        return F.year(t).cast("bigint") * 4 + F.quarter(t)
    if part == "month":
        return F.year(t).cast("bigint") * 12 + F.month(t)
    if part == "week":
        days = F.datediff(F.to_date(t), F.lit(_WEEK_ORIGIN).cast("date")).cast("bigint")
        return floor_div(days, 7)
    if part == "day":
        return F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    k = _MICROS[part]
    u = epoch_micros(t)
    return floor_div(u, k) if k > 1 else u


def floor_div(n: Column, k: int) -> Column:
    """Exact integer division rounding down (also for negative ``n``).

    A floating-point quotient is within one of the answer for any 64-bit
    ``n``; one exact integer remainder test corrects it.  Everything stays
    in long and double arithmetic inside generated code.
    """
    q0 = F.floor(n / F.lit(k)).cast("bigint")
    r = n - q0 * k
    return F.when(r < 0, q0 - 1).when(r >= k, q0 + 1).otherwise(q0)


def datediff(first: Column | str, second: Column | str, part: str) -> Column:
    """Number of ``part`` boundaries crossed from ``first`` to ``second`` (second minus first).

    Sub-second parts count true boundaries; NULL on either side gives NULL.
    """
    p = _part(part, DATEADD_PARTS)
    return (_unit_number(p, second) - _unit_number(p, first)).cast("bigint")


def last_day(c: Column | str, part: str = "month") -> Column:
    """Last calendar date of the month, quarter or year holding the date."""
    p = _part(part, LAST_DAY_PARTS, plurals=False)
    d = _col(c).cast("date")
    months = {"month": 1, "quarter": 3, "year": 12}[p]
    return F.date_sub(F.add_months(F.trunc(d, p), months), 1)


def current_timestamp_utc() -> Column:
    """The current time in UTC as a zone-less timestamp, whatever the session's zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.localtimestamp())


def current_date_utc() -> Column:
    """The current date in UTC, whatever the session's zone."""
    return current_timestamp_utc().cast("date")
