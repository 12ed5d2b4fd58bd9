"""Strict date and timestamp parsing, and timestamp arithmetic independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    expr,
    lit,
    pmod,
    substring,
    when,
)

# The formats MM-dd-yyyy and yyyy-MM-ddTHH:mm:ss.ffffff. Year 0000 is rejected as an invalid calendar year.
BOOKING_DATE_PATTERN = r"\A[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}\z"
EVENT_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\z"
)


def parse_booking_date(text: Column) -> Column:
    """Parse an ``MM-dd-yyyy`` date. Returns null for other formats, surrounding whitespace and invalid dates."""
    iso_date = concat_ws("-", substring(text, 7, 4), substring(text, 1, 5))
    return when(text.rlike(BOOKING_DATE_PATTERN), iso_date.try_cast("date"))


def parse_event_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss.ffffff`` as a ``timestamp_ntz``. Returns null for any other input."""
    return when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    since_epoch = timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return call_function("div", since_epoch, expr("INTERVAL '0.000001' SECOND"))


def epoch_hours(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to hours since the Unix epoch, rounding down."""
    return call_function(
        "div", epoch_micros(floor_to_minutes(timestamp, 60)), lit(3_600_000_000)
    )


def floor_to_minutes(timestamp: Column, minutes: int) -> Column:
    """Round a ``timestamp_ntz`` down to a multiple of ``minutes``.

    ``date_trunc`` would convert through the session time zone and shift timestamps in a daylight saving gap.
    """
    remainder_micros = pmod(epoch_micros(timestamp), lit(minutes * 60_000_000))
    return timestamp - remainder_micros * expr("INTERVAL '0.000001' SECOND")
