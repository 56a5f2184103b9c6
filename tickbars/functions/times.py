"""Wall-clock and instant arithmetic at a fixed UTC offset.

Ticks carry their event time as a UTC+8 wall clock.  Results must not depend
on the Spark session time zone, so wall clocks are ``TIMESTAMP_NTZ`` values
and all window arithmetic happens on epoch integers:

* ``wall_us``    -- microseconds of the wall clock since 1970-01-01 00:00 (NTZ)
* ``instant_us`` -- epoch microseconds of the instant (``wall_us - offset``)

Windows are epoch aligned on the instant, ``[start, start + L)``, and labelled
by their end shown as a wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickbars import UTC8_OFFSET_MINUTES

US_PER_MS = 1000
US_PER_SECOND = 1_000_000
US_PER_MINUTE = 60 * US_PER_SECOND

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def offset_us(offset_minutes: int = UTC8_OFFSET_MINUTES) -> int:
    return offset_minutes * US_PER_MINUTE


def wall_us(ntz: Column | str) -> Column:
    """Microseconds since the NTZ epoch of a ``TIMESTAMP_NTZ`` wall clock."""
    col = F.col(ntz) if isinstance(ntz, str) else ntz
    return F.timestamp_diff("MICROSECOND", F.expr(_NTZ_EPOCH), col)


def ntz_from_us(us: Column) -> Column:
    """``TIMESTAMP_NTZ`` wall clock from microseconds since the NTZ epoch."""
    return F.timestamp_add("MICROSECOND", us, F.expr(_NTZ_EPOCH))


def instant_us_of_wall(ntz: Column | str, offset_minutes: int = UTC8_OFFSET_MINUTES) -> Column:
    """Epoch microseconds of a wall clock read at a fixed offset."""
    return wall_us(ntz) - F.lit(offset_us(offset_minutes))


def wall_of_instant_us(us: Column, offset_minutes: int = UTC8_OFFSET_MINUTES) -> Column:
    """Wall clock (``TIMESTAMP_NTZ``) of epoch microseconds at a fixed offset."""
    return ntz_from_us(us + F.lit(offset_us(offset_minutes)))


def floor_div(x: Column, d: int) -> Column:
    """Integer division rounding toward negative infinity."""
    return (x - F.pmod(x, F.lit(d))) / F.lit(d)


def epoch_ms_floor(us: Column) -> Column:
    """Epoch milliseconds from epoch microseconds, truncated toward the past."""
    return ((us - F.pmod(us, F.lit(US_PER_MS))) / F.lit(US_PER_MS)).cast("bigint")


def window_end_us(instant_us: Column, minutes: int | Column) -> Column:
    """End of the epoch-aligned ``[start, start + L)`` window holding an instant."""
    length = (F.lit(minutes) if isinstance(minutes, int) else minutes).cast("bigint") * F.lit(US_PER_MINUTE)
    return instant_us - F.pmod(instant_us, length) + length


def label_of_end_us(end_us: Column, offset_minutes: int = UTC8_OFFSET_MINUTES) -> Column:
    """Bar label: the window end shown as a wall clock."""
    return wall_of_instant_us(end_us, offset_minutes)


def emission_ms(clock_ms: int | Column | None = None) -> Column:
    """Emission time of a bar in epoch ms: the job's clock, a fixed value, or one that each bar carries."""
    if clock_ms is None:
        return F.unix_millis(F.current_timestamp())
    if isinstance(clock_ms, Column):
        return clock_ms
    return F.lit(int(clock_ms)).cast("bigint")


def time_of_day_us(ntz: Column | str) -> Column:
    """Microseconds since local midnight of a wall clock."""
    return F.pmod(wall_us(ntz), F.lit(24 * 3600 * US_PER_SECOND))


def floor_wall(ntz: Column | str, unit_us: int) -> Column:
    """A wall clock truncated to a whole unit, still ``TIMESTAMP_NTZ``.

    Integer arithmetic on the wall clock: ``date_trunc`` would pass the value
    through the session time zone and return a zoned timestamp.
    """
    w = wall_us(ntz)
    return ntz_from_us(w - F.pmod(w, F.lit(unit_us)))


def hour_floor(ntz: Column | str) -> Column:
    return floor_wall(ntz, 3600 * US_PER_SECOND)


def minute_floor(ntz: Column | str) -> Column:
    return floor_wall(ntz, US_PER_MINUTE)


def hour_of_day(ntz: Column | str) -> Column:
    """Hour (0-23) of a wall clock, independent of the session time zone."""
    return (time_of_day_us(ntz) / F.lit(3600 * US_PER_SECOND)).cast("int")


def wall_date(ntz: Column | str) -> Column:
    """Calendar date of a wall clock, independent of the session time zone."""
    return F.date_from_unix_date((floor_div(wall_us(ntz), 24 * 3600 * US_PER_SECOND)).cast("int"))
