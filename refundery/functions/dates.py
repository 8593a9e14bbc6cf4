"""Helpers for filing dates, the batch schedule and timestamps. All are independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Start date for full crawls, and lookback in days for scheduled crawls.
HISTORY_START = date(2010, 1, 1)
WINDOW_DAYS = 2

_YEAR_FIRST_DATE_PATTERN = (
    r"(?s)\A\s*(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?:[T ].*)?)?)?\s*\z"
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def year_first_date(text: Column | str) -> Column:
    """Parse a `yyyy`, `yyyy-m` or `yyyy-m-d` string as a date; return null for invalid dates or other formats.

    Anything following a full date after `T` or a space is ignored, including time zones.
    """
    value = F.col(text) if isinstance(text, str) else text
    return F.when(value.rlike(_YEAR_FIRST_DATE_PATTERN), value.try_cast("date"))


def date_or_latest(day: date | None, df: DataFrame, column: str) -> Column:
    """Return `day` as a column, defaulting to the latest date in `df[column]` rather than the current date."""
    return F.lit(day) if day is not None else df.select(F.max(column)).scalar()


def batch_window(
    batch_date: Column, lookback_days: int = WINDOW_DAYS
) -> tuple[Column, Column]:
    """Return the inclusive start and end filing dates for a scheduled batch."""
    return F.date_sub(batch_date, lookback_days), batch_date


def history_window(batch_date: Column) -> tuple[Column, Column]:
    """Return the inclusive start and end filing dates for a full crawl."""
    return F.lit(HISTORY_START), batch_date


def is_due_day(day: Column) -> Column:
    """Check whether a batch is due on `day`: any odd day of the month, including both the 31st and the next 1st."""
    return F.dayofmonth(day) % 2 == 1


def next_due_day(day: Column) -> Column:
    """Return the first batch due date after `day`."""
    return F.date_add(day, F.when(is_due_day(F.date_add(day, 1)), 1).otherwise(2))


def utc_now() -> Column:
    """Return the current UTC time as a `timestamp_ntz` literal, constant across all jobs that use the column."""
    return F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )


def to_micros(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to microseconds since the Unix epoch."""
    return F.call_function("div", timestamp - F.expr(_EPOCH), F.expr(_MICROSECOND))


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a `timestamp_ntz`. Inverse of `to_micros`."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without the precision loss of a double."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )
