"""Time helpers that do not depend on the session time zone.

Source times are instants (UTC) or zone-less text read as UTC. Calendar parts are computed
from epoch seconds, so a session set to another zone still groups by UTC hours and days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# dd-MM-yyyy HH:mm with exactly two-digit day, month, hour and minute and a four-digit year.
# The end is \z, as $ would let a final newline pass.
DAY_FIRST_PATTERN = r"^([0-9]{2})-([0-9]{2})-([0-9]{4}) ([0-9]{2}):([0-9]{2})\z"


def parse_day_first(text: Column) -> Column:
    """Strictly parse ``dd-MM-yyyy HH:mm`` text as a UTC instant; anything else gives NULL.

    Never raises: impossible dates (30-02-2024), hours above 23, unpadded parts, seconds,
    ISO order, empty text and NULL all give NULL.
    """
    # Once the pattern matches, every field sits at a fixed position, so the fields are cut
    # out by position: one regular-expression test per row instead of one per field.
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    return F.when(
        text.rlike(DAY_FIRST_PATTERN),
        F.try_make_timestamp(part(7, 4), part(4, 2), part(1, 2), part(12, 2), part(15, 2),
                             F.lit(0), F.lit("UTC")),
    )


def _epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def utc_hour(ts: Column) -> Column:
    """Hour of day 0-23 of an instant, in UTC."""
    return (F.floor(F.pmod(_epoch_seconds(ts), F.lit(86400)) / 3600)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant, in UTC."""
    return F.date_from_unix_date(F.floor(_epoch_seconds(ts) / 86400).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC clock hour that holds an instant."""
    return F.timestamp_seconds(F.floor(_epoch_seconds(ts) / 3600) * 3600)


def utc_month_text(ts: Column) -> Column:
    """``yyyy-MM`` of an instant, in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")
