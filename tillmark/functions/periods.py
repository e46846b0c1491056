"""Date range and calendar month helpers for Python values and column expressions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default reference time (UTC) for analyses that are not given an ``as_of``.
# No analysis reads the system clock, so results are reproducible.
AS_OF = datetime(2025, 4, 15, 6)

# Default date of the earlier run that is replayed to show the impact of late-arriving receipts.
EARLIER_RUN_DATE = date(2025, 2, 2)

# Length of each of the two consecutive windows compared for retention.
WINDOW_MONTHS = 12


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month ``offset`` months after the month of ``day``."""
    year, month = divmod(_month_number(day) + offset, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar months. Both bounds are truncated to the first day of their month."""

    first: date
    last: date

    def __post_init__(self) -> None:
        object.__setattr__(self, "first", month_start(self.first))
        object.__setattr__(self, "last", month_start(self.last))
        if self.first > self.last:
            raise ValueError(
                f"The period starts in {self.first:%Y-%m}, after its end in {self.last:%Y-%m}"
            )

    @classmethod
    def before(cls, day: date, months: int = WINDOW_MONTHS) -> Period:
        """Return the last ``months`` complete months as of ``day``."""
        return cls(month_start(day, -months), month_start(day, -1))

    def __len__(self) -> int:
        return _month_number(self.last) - _month_number(self.first) + 1

    @property
    def months(self) -> list[date]:
        return [month_start(self.first, offset) for offset in range(len(self))]

    @property
    def end(self) -> date:
        """The exclusive end date: the first day after the period."""
        return month_start(self.last, 1)

    def with_history(self) -> Period:
        """Return this period extended by the lookback months that its retention windows need."""
        return Period(month_start(self.first, 1 - 2 * WINDOW_MONTHS), self.last)

    def onwards(self) -> Period:
        """Return this period extended to the last month for which ``end`` does not overflow ``date.max``."""
        return Period(self.first, month_start(date.max, -1))

    def contains(self, column: str = "date_key") -> Column:
        """Return a range predicate on the untransformed column, so scans can skip files and row groups."""
        return F.expr(
            f"{column} >= {date_literal(self.first)} AND {column} < {date_literal(self.end)}"
        )


@dataclass(frozen=True)
class DatesBefore:
    """A date range with no lower bound and an exclusive upper bound, ``end``."""

    end: date

    def contains(self, column: str = "date_key") -> Column:
        return before(self.end, column)


# Both range types include the first day of every month they overlap, so they also work as partition filters.
DateRange = Period | DatesBefore


def truncate_to_month(column: str = "date_key") -> Column:
    """Truncate a date column to the first day of its month."""
    return F.expr(f"trunc({column}, 'month')")


def month_index(column: str) -> Column:
    """Return the number of months since year 0, for window frames measured in calendar months."""
    return F.expr(f"year({column}) * 12 + month({column}) - 1")


def calendar_months_between(start: str, end: str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return F.expr(f"(year({end}) - year({start})) * 12 + month({end}) - month({start})")


def before(day: date, column: str = "date_key") -> Column:
    return F.expr(f"{column} < {date_literal(day)}")


def hours_since(column: str, as_of: datetime) -> Column:
    """Return the whole hours from a ``TIMESTAMP_NTZ`` column to ``as_of``, truncated toward zero."""
    return F.expr(f"({timestamp_literal(as_of)} - {column}) DIV INTERVAL 1 HOUR")


def date_literal(day: date) -> str:
    return f"DATE '{day.isoformat()[:10]}'"


def timestamp_literal(timestamp: date) -> str:
    """Return a ``TIMESTAMP_NTZ`` literal, which is independent of the session time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"


def _month_number(day: date) -> int:
    return day.year * 12 + day.month - 1
