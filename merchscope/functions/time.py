"""Event-time arithmetic on microsecond instants.

Everything here works on ``unix_micros`` so results never depend on the
session time zone: ticks, days and window ends are UTC by construction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_UNITS = {
    "microsecond": 1e-6, "microseconds": 1e-6,
    "millisecond": 1e-3, "milliseconds": 1e-3,
    "second": 1, "seconds": 1, "sec": 1, "s": 1,
    "minute": 60, "minutes": 60, "min": 60,
    "hour": 3600, "hours": 3600, "h": 3600,
    "day": 86400, "days": 86400, "d": 86400,
}


def interval_micros(interval: str | int) -> int:
    """Length of ``"10 seconds"``, ``"1 hour"``, ``"2 days"`` (or a number of seconds) in microseconds."""
    if isinstance(interval, int):
        return interval * MICROS_PER_SECOND
    parts = interval.strip().split()
    if len(parts) == 1:
        count, unit = 1, parts[0]
    else:
        count, unit = parts
    return int(round(float(count) * _UNITS[unit.lower()] * MICROS_PER_SECOND))


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch (UTC) of a timestamp column."""
    return F.unix_micros(col(ts))


def from_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def floor_div(a: Column, b: int) -> Column:
    """Exact integer division of a bigint column by a positive constant, rounding down."""
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b))


def slice_of(ts: Column | str, width_us: int) -> Column:
    """Index of the ``width_us``-wide slice of the time line that holds ``ts``."""
    return floor_div(micros(ts), width_us)


def closing_tick(ts: Column | str, every_us: int) -> Column:
    """Tick that closes over ``ts``: floor(ts to the interval) + one interval.

    A tick T covers every instant strictly before T, so a row at t belongs
    to the first tick after t.  Returned as microseconds.
    """
    return (slice_of(ts, every_us) + F.lit(1)) * F.lit(every_us)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(slice_of(ts, MICROS_PER_DAY).cast("int"))


def elapsed_millis(later_us: Column, earlier_us: Column) -> Column:
    """Whole milliseconds between two microsecond instants, rounded down (may be negative)."""
    return floor_div(later_us - earlier_us, MICROS_PER_MILLI)


def format_instant(ts: Column | str) -> Column:
    """ISO-8601 UTC instant with ``Z`` and 0, 3 or 6 fraction digits, the fewest that are exact.

    Built from integer arithmetic so it does not depend on the session zone.
    """
    us = micros(ts)
    day = floor_div(us, MICROS_PER_DAY)
    of_day = us - day * F.lit(MICROS_PER_DAY)
    secs = floor_div(of_day, MICROS_PER_SECOND)
    frac = of_day - secs * F.lit(MICROS_PER_SECOND)
    hh = floor_div(secs, 3600)
    mm = floor_div(secs - hh * F.lit(3600), 60)
    ss = secs - hh * F.lit(3600) - mm * F.lit(60)

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    fraction = (
        F.when(frac == 0, F.lit(""))
        .when(F.pmod(frac, F.lit(1000)) == 0,
              F.concat(F.lit("."), F.lpad(floor_div(frac, 1000).cast("string"), 3, "0")))
        .otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
    )
    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"), F.lit("T"),
        two(hh), F.lit(":"), two(mm), F.lit(":"), two(ss), fraction, F.lit("Z"),
    )
