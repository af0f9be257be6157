"""Date helpers for ``yyyyMMdd`` strings, always in UTC regardless of the session time zone."""

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from daymend.errors import InvalidArgument

SECONDS_PER_DAY = 86_400

_EPOCH = dt.date(1970, 1, 1)
_DAY_PATTERN = "(?!0000)[0-9]{8}"


def parse_day(day: str) -> dt.date:
    """Parse a ``yyyyMMdd`` string, raising ``InvalidArgument`` unless it is a valid 8-digit date."""
    if isinstance(day, str) and re.fullmatch(_DAY_PATTERN, day):
        try:
            return dt.date.fromisoformat(day)
        except ValueError:
            pass
    raise InvalidArgument(f"not a yyyyMMdd date: {day!r}")


def validate_days(days: Iterable[str] | str) -> list[str]:
    """Validate, deduplicate and sort days given as an iterable or a whitespace-separated string."""
    day_list = days.split() if isinstance(days, str) else list(days)
    for day in day_list:
        parse_day(day)
    return sorted(set(day_list))


def days_between(start_day: str, end_day: str) -> list[str]:
    """Return every calendar day from ``start_day`` to ``end_day``, inclusive."""
    ordinals = range(
        parse_day(start_day).toordinal(), parse_day(end_day).toordinal() + 1
    )
    return [
        dt.date.fromordinal(ordinal).isoformat().replace("-", "")
        for ordinal in ordinals
    ]


def day_to_epoch_seconds(day: str) -> int:
    """Return the start of the day in epoch seconds."""
    return (parse_day(day) - _EPOCH).days * SECONDS_PER_DAY


def day_to_date(day: Column) -> Column:
    """Convert a ``yyyyMMdd`` column to a date, returning null for invalid dates."""
    return F.concat_ws(
        "-", day.substr(1, 4), day.substr(5, 2), day.substr(7, 2)
    ).try_cast("date")


def date_to_day(date: Column) -> Column:
    """Format a date column as a ``yyyyMMdd`` string."""
    return F.replace(date.cast("string"), F.lit("-"), F.lit(""))


def is_valid_day(text: Column) -> Column:
    """Check whether a string column is a valid day, using the same rules as :func:`parse_day`."""
    return text.rlike(rf"\A{_DAY_PATTERN}\z") & day_to_date(text).isNotNull()


def to_epoch_day(day: Column) -> Column:
    """Convert a ``yyyyMMdd`` column to the number of days since 1970-01-01."""
    return F.unix_date(day_to_date(day)).cast("long")


def from_epoch_day(epoch_day: Column) -> Column:
    """Convert days since 1970-01-01 to a ``yyyyMMdd`` string (the inverse of :func:`to_epoch_day`)."""
    return date_to_day(F.date_from_unix_date(epoch_day.cast("int")))


def to_epoch_period(
    epoch_seconds: Column, period_seconds: int = SECONDS_PER_DAY
) -> Column:
    """Return the index of the epoch-aligned period of ``period_seconds`` that contains a timestamp.

    Uses integer floor division, so the result is correct for any value a faulty clock sends.
    """
    truncated_quotient = F.call_function("div", epoch_seconds, F.lit(period_seconds))
    return truncated_quotient - (epoch_seconds % period_seconds < 0).cast("long")
