"""A trading calendar that numbers its windows, so that gaps follow from neighbouring numbers.

Windows of one length whose start lies in a trading session are numbered without
holes from day to day.  Both directions are formulas; no grid is ever built.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickbars.functions.sessions import time_us
from tickbars.functions.times import US_PER_MINUTE, US_PER_SECOND, floor_div, ntz_from_us, wall_us

DAY_US = 24 * 3600 * US_PER_SECOND
#: Sessions in the order of a calendar day; a start at the end of one is outside.
TRADING_SESSIONS = (("00:00", "02:30"), ("09:00", "11:30"), ("13:00", "15:15"), ("21:00", "24:00"))


@dataclass(frozen=True)
class TradingCalendar:
    """Windows of ``minutes`` inside ``sessions``, on every date; sessions hold whole windows."""

    minutes: int
    sessions: tuple[tuple[str, str], ...] = TRADING_SESSIONS

    @property
    def _size(self) -> int:
        return self.minutes * US_PER_MINUTE

    def _bounds(self) -> list[tuple[int, int, int]]:
        """Each session's start and end within a day, and the number of windows before it."""
        out, before = [], 0
        for start, end in self.sessions:
            lo, hi = time_us(start), time_us(end)
            if lo % self._size or hi % self._size:
                raise ValueError(f"session {start}-{end} does not hold whole windows of {self.minutes} minutes")
            out.append((lo, hi, before))
            before += (hi - lo) // self._size
        return out

    def windows_a_day(self) -> int:
        return sum((hi - lo) // self._size for lo, hi, _ in self._bounds())

    def number(self, label: Column | str) -> Column:
        """Number of the trading window that ends at a wall clock; null if none does."""
        start = wall_us(label) - self._size
        at = F.pmod(start, F.lit(DAY_US))
        place = F.lit(None).cast("bigint")
        for lo, hi, before in self._bounds():
            place = F.when((at >= lo) & (at < hi), (before + (at - lo) / self._size).cast("bigint")).otherwise(place)
        whole = F.pmod(start, F.lit(self._size)) == 0
        return F.when(whole, floor_div(start, DAY_US).cast("bigint") * self.windows_a_day() + place)

    def label(self, number: Column) -> Column:
        """Wall clock at which the trading window of this number ends."""
        a_day = self.windows_a_day()
        place = F.pmod(number, F.lit(a_day))
        at = F.lit(None).cast("bigint")
        for lo, _, before in self._bounds():
            at = F.when(place >= before, lo + (place - before) * self._size).otherwise(at) if before else lo + place * self._size
        return ntz_from_us(floor_div(number, a_day).cast("bigint") * DAY_US + at + self._size)
