"""The business window: the range of local dates whose events are processed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from footfall.functions.calendar import BUSINESS_OFFSET_S, DAY_S, day_number

_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class BusinessWindow:
    """An inclusive range of local dates from ``first_date`` through ``last_date``."""

    first_date: date
    last_date: date

    def __post_init__(self) -> None:
        if self.last_date < self.first_date:
            raise ValueError(
                f"the window ends on {self.last_date}, before it starts on {self.first_date}"
            )

    @classmethod
    def between(cls, first_date: str, last_date: str) -> BusinessWindow:
        """Create a window from two yyyy-MM-dd date strings."""
        return cls(date.fromisoformat(first_date), date.fromisoformat(last_date))

    @property
    def first_day(self) -> int:
        """The first date as days since 1970-01-01, comparable with ``day_number``."""
        return (self.first_date - _EPOCH).days

    @property
    def last_day(self) -> int:
        """The last date as days since 1970-01-01, comparable with ``day_number``."""
        return (self.last_date - _EPOCH).days

    @property
    def start_ts(self) -> int:
        """The first epoch second inside the window."""
        return self.first_day * DAY_S - BUSINESS_OFFSET_S

    @property
    def end_ts(self) -> int:
        """The last epoch second inside the window."""
        return (self.last_day + 1) * DAY_S - BUSINESS_OFFSET_S - 1

    @property
    def dates(self) -> list[date]:
        """All dates in the window, in ascending order."""
        return [
            self.first_date + timedelta(days=n)
            for n in range(self.last_day - self.first_day + 1)
        ]

    def holds_ts(self, column: str = "ts") -> Column:
        """Test whether epoch seconds are in the window, using a range predicate that pushes down to the Parquet scan."""
        return F.col(column).between(self.start_ts, self.end_ts)

    def holds_dt(self, column: str = "dt") -> Column:
        """Test whether a yyyy-MM-dd string is in the window; enables partition pruning on date-partitioned tables."""
        return F.col(column).between(
            self.first_date.isoformat(), self.last_date.isoformat()
        )

    def dt_of(self, ts_column: str = "ts") -> Column:
        """Return the business date of a timestamp as yyyy-MM-dd, or null outside the window.

        Indexing into an array of the window's dates is much cheaper per row than formatting the timestamp.
        """
        dates = F.split(F.lit(",".join(map(str, self.dates))), ",")
        return F.get(dates, day_number(ts_column) - self.first_day)

    def without_last(self, days: int) -> BusinessWindow:
        """Return a copy of the window that ends ``days`` days earlier."""
        return BusinessWindow(self.first_date, self.last_date - timedelta(days=days))


# The nine-day window that jobs use by default.
DEFAULT_WINDOW = BusinessWindow.between("2017-11-25", "2017-12-03")

# Session config key that overrides the window for the built-in queries, e.g. 2018-01-01/2018-01-31.
WINDOW_CONFIG_KEY = "spark.footfall.window"


def get_business_window(spark: SparkSession) -> BusinessWindow:
    """Return the window configured under ``WINDOW_CONFIG_KEY``, or the default window if unset."""
    date_range = spark.conf.get(WINDOW_CONFIG_KEY, None)
    return (
        BusinessWindow.between(*date_range.split("/")) if date_range else DEFAULT_WINDOW
    )
