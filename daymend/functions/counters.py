"""Expressions for validating counters against a limit and converting them to byte volumes.

A counter records how many times a session's octet count has wrapped at 2^32. Faulty devices send
implausible values, so a reading with any counter at or above the limit is treated as corrupt.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from daymend.errors import InvalidArgument
from daymend.functions.columns import all_of, column
from daymend.schemas import COUNTERS

DEFAULT_LIMIT = 900
OCTETS_PER_WRAP = 2**32

# Up to 18 digits always fit in a 64-bit integer.
_LIMIT_PATTERN = "-?[0-9]{1,18}"


def parse_limit(limit: int | str) -> int:
    """Parse the limit, raising ``InvalidArgument`` unless it is an integer of up to 18 digits."""
    if not re.fullmatch(_LIMIT_PATTERN, str(limit)):
        raise InvalidArgument(
            f"the limit must be a whole number of up to 18 digits: {limit!r}"
        )
    return int(limit)


def try_parse_limit(text: Column) -> Column:
    """Parse a string column like :func:`parse_limit`, returning null for malformed values."""
    return F.when(text.rlike(rf"\A{_LIMIT_PATTERN}\z"), text.try_cast("long"))


def below_limit(counter: str, limit: int | Column = DEFAULT_LIMIT) -> Column:
    """Check whether a counter is strictly below the limit, treating null as 0.

    For a literal limit, the predicate avoids ``coalesce``, which would prevent Parquet
    predicate pushdown.
    """
    value = column(counter)
    if isinstance(limit, Column):
        return F.coalesce(value, F.lit(0)) < limit
    if limit > 0:
        return value.isNull() | (value < limit)
    return value.isNotNull() & (value < limit)


def passes(
    limit: int | Column = DEFAULT_LIMIT, counters: Sequence[str] = COUNTERS
) -> Column:
    """Check whether all counters are below the limit. No lower bound is enforced."""
    return all_of(below_limit(counter, limit) for counter in counters)


def fails_limit(
    limit: int | Column = DEFAULT_LIMIT, counters: Sequence[str] = COUNTERS
) -> Column:
    """Check whether any counter is at or above the limit (the negation of :func:`passes`)."""
    return ~passes(limit, counters)


def max_counter(counters: Sequence[str] = COUNTERS) -> Column:
    """Return a reading's largest counter, treating null as 0. The reading passes any higher limit."""
    values = [F.coalesce(column(counter), F.lit(0)) for counter in counters]
    return F.greatest(*values) if len(values) > 1 else values[0]


def counter_label(counter: str) -> str:
    """Return a counter's short name for reports, e.g. ``input`` for ``input_counter``."""
    return counter.removesuffix("_counter")


def explode_counters(counters: Sequence[str] = COUNTERS) -> Column:
    """Unpivot a reading into one ``(counter_name, counter_value)`` row per counter."""
    return F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(counter_label(counter)).alias("counter_name"),
                    column(counter).alias("counter_value"),
                )
                for counter in counters
            )
        )
    )


def volume_bytes() -> Column:
    """Return a session's cumulative bytes at a reading as an exact decimal, since it may overflow 64 bits."""

    def sum_input_and_output(suffix: str) -> Column:
        input_value, output_value = (
            F.coalesce(F.col(f"{direction}_{suffix}"), F.lit(0)).cast("decimal(19,0)")
            for direction in ("input", "output")
        )
        return input_value + output_value

    return sum_input_and_output("counter") * OCTETS_PER_WRAP + sum_input_and_output(
        "octets"
    )
