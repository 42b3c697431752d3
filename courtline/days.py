"""Date ranges used to scope job runs and prune table scans."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit

SEASON_START_MONTH = 10
ONE_DAY = timedelta(days=1)


def season_start(day: date) -> date:
    """Return the start date of the season containing ``day``."""
    year = day.year if day.month >= SEASON_START_MONTH else day.year - 1
    return date(year, SEASON_START_MONTH, 1)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``; ``None`` leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def single(cls, day: date) -> DayRange:
        return cls(day, day)

    @classmethod
    def before(cls, day: date) -> DayRange:
        return cls(last=day - ONE_DAY)

    @classmethod
    def season(cls, start_year: int) -> DayRange:
        first = date(start_year, SEASON_START_MONTH, 1)
        return cls(first, first.replace(year=start_year + 1) - ONE_DAY)

    @classmethod
    def spanning(cls, df: DataFrame, column: str = "game_date") -> DayRange:
        """Return the min-to-max range of a date or timestamp column; empty if it has no values."""
        first, last = df.agg(
            F.min(column).cast("date"), F.max(column).cast("date")
        ).first()
        return cls(first, last) if first else EMPTY_DAY_RANGE

    @property
    def is_empty(self) -> bool:
        return bool(self.first and self.last and self.first > self.last)

    def covers(self, column: str) -> Column:
        """Build a range filter on a date or timestamp column that supports predicate pushdown."""
        predicate = lit(not self.is_empty)
        if self.first:
            predicate &= col(column) >= self.first
        if self.last:
            predicate &= col(column) < date_add(lit(self.last), 1)
        return predicate

    def from_season_start(self) -> DayRange:
        """Return this range extended back to the start of the season containing ``first``."""
        if self.first is None or self.is_empty:
            return self
        return DayRange(season_start(self.first), self.last)


ALL_DAYS = DayRange()
EMPTY_DAY_RANGE = DayRange(date(1970, 1, 2), date(1970, 1, 1))
