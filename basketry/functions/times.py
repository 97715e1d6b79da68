"""Date and time helpers: ISO text to UTC timestamps and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def try_iso_utc(col) -> Column:
    """ISO-8601 text with a zone as a UTC timestamp; null where it does not parse."""
    return F.try_to_timestamp(F.col(col) if isinstance(col, str) else col, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))


def parse_iso_utc(col) -> Column:
    """Parse ISO-8601 text ending in ``Z`` or ``+00:00`` as a UTC timestamp.

    Null stays null; text that does not parse fails the job, so no event goes missing unseen.
    """
    c = F.col(col) if isinstance(col, str) else col
    parsed = try_iso_utc(c)
    failure = F.raise_error(F.concat(F.lit("not an ISO-8601 time: "), c)).cast("timestamp")
    return F.when(parsed.isNull() & c.isNotNull(), failure).otherwise(parsed)


def utc_date(col) -> Column:
    """UTC calendar date of a timestamp (the session clock is UTC)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)


def week_start(col) -> Column:
    """The Monday on or before a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("week", c).cast("date")


def iso_weekday(col) -> Column:
    """ISO day of week: 1 Monday .. 7 Sunday."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.weekday(c) + 1).cast("int")
