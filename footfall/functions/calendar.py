"""Derive business days and hours from epoch seconds.

All conversions use a fixed UTC offset. A named time zone would apply historical daylight saving rules
to dirty timestamps, and timestamp functions would make results depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_S = 3600
DAY_S = 24 * HOUR_S

# Business days start at midnight UTC+8.
BUSINESS_OFFSET_S = 8 * HOUR_S

# Range of epoch seconds that can be converted to a date in the years 1 to 9999.
EARLIEST_TS = -62_135_596_800
LATEST_TS = 253_402_271_999


def is_in_date_range(ts: str = "ts") -> Column:
    """Check whether the timestamp has a four-digit year; timestamps logged in milliseconds do not."""
    return F.col(ts).between(EARLIEST_TS, LATEST_TS)


def day_number(ts: str = "ts", offset_s: int = BUSINESS_OFFSET_S) -> Column:
    """Return the number of local days since 1970-01-01, or null if the timestamp is out of range.

    Group by this number and apply ``day_label`` afterwards: it is far cheaper than formatting a string for every row.
    """
    return F.when(
        is_in_date_range(ts), F.floor((F.col(ts) + offset_s) / DAY_S).cast("int")
    )


def day_label(day: Column | str = "day") -> Column:
    """Format a day number as yyyy-MM-dd."""
    return F.date_from_unix_date(day).cast("string")


def local_date(ts: str = "ts") -> Column:
    """Return the business date of a timestamp as yyyy-MM-dd."""
    return day_label(day_number(ts))


def local_hour(ts: str = "ts") -> Column:
    """Return the hour of the business day, 0 to 23."""
    return F.floor(F.pmod(F.col(ts) + BUSINESS_OFFSET_S, F.lit(DAY_S)) / HOUR_S).cast(
        "int"
    )


def period_start(ts: Column, length_s: int) -> Column:
    """Round ``ts`` down to a multiple of ``length_s``."""
    return ts - F.pmod(ts, F.lit(length_s))
