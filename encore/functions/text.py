"""Column expressions that turn captured text into typed values.

Everything here builds a Spark ``Column`` from built-in functions, so the
work stays inside the JVM (whole-stage codegen where Spark supports it) and
runs wherever the column is evaluated: in a batch scan, a streaming
micro-batch or a staging load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Declared column lengths of the staging and star tables.
ID_LENGTH = 22
TEXT_LENGTH = 100

# Shapes of release dates sent by the playlist API: year, year-month or
# year-month-day precision.
RELEASE_DATE_PATTERN = r"^(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\z"

# An ISO-8601 instant with seconds and a zone designator (Z or a numeric
# offset), as the API writes playlist entry ``added_at`` values.
ISO_INSTANT_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d{1,9})?"
    r"(Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)\z"
)

# A feed timestamp: date, space, time with optional fraction and optional
# numeric offset, as written to the CSV song feed.
FEED_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2})(\.\d{1,9})?([+-]\d{2}:\d{2})?\z"
)

# A whole number as written to a CSV feed: digits, optionally followed by a
# decimal point and zeros only (80 and 80.0 are whole, 80.5 is not).
WHOLE_NUMBER_PATTERN = r"^[+-]?\d+(?:\.0*)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_date_valid(text: str | Column) -> Column:
    """True when the text is a year, year-month or year-month-day date.

    Year 0000 is accepted in any of the three shapes (it stands for an
    unknown date); other years must give a real calendar date. Null text
    gives null.
    """
    t = _col(text)
    shaped = t.rlike(RELEASE_DATE_PATTERN)
    unknown_year = F.substring(t, 1, 4) == "0000"
    return shaped & (unknown_year | _padded_date(t).isNotNull())


def _padded_date(t: Column) -> Column:
    """The text padded to year-month-day and cast to a date, or null."""
    year = F.regexp_extract(t, RELEASE_DATE_PATTERN, 1)
    month = F.regexp_extract(t, RELEASE_DATE_PATTERN, 2)
    day = F.regexp_extract(t, RELEASE_DATE_PATTERN, 3)
    padded = F.concat_ws(
        "-",
        year,
        F.when(month == "", F.lit("01")).otherwise(month),
        F.when(day == "", F.lit("01")).otherwise(day),
    )
    return F.when(t.rlike(RELEASE_DATE_PATTERN), padded.try_cast("date"))


def parse_release_date(text: str | Column) -> Column:
    """Release date text to a DATE: year gives January 1, year-month the
    first of the month, year-month-day that day; year 0000 gives null, as does
    any text of another shape or an impossible date."""
    t = _col(text)
    return F.when(F.substring(t, 1, 4) == "0000", F.lit(None).cast("date")).otherwise(
        _padded_date(t)
    )


def parse_iso_instant(text: str | Column) -> Column:
    """ISO-8601 instant text to a zone-less UTC timestamp (TIMESTAMP_NTZ).

    ``Z`` means UTC; a numeric offset is subtracted, so
    ``2020-03-01T01:00:00+02:00`` becomes ``2020-02-29 23:00:00``. The result
    does not depend on the session time zone. Text of another shape, or an
    impossible calendar time, gives null.
    """
    t = _col(text)
    ok = t.rlike(ISO_INSTANT_PATTERN)
    local = F.concat(
        F.regexp_extract(t, ISO_INSTANT_PATTERN, 1),
        F.lit(" "),
        F.regexp_extract(t, ISO_INSTANT_PATTERN, 2),
        F.substring(F.regexp_extract(t, ISO_INSTANT_PATTERN, 3), 1, 7),
    ).try_cast("timestamp_ntz")
    zone = F.regexp_extract(t, ISO_INSTANT_PATTERN, 4)
    return F.when(ok, local - _offset_interval(zone))


def iso_instant_valid(text: str | Column) -> Column:
    """True when the text is an ISO-8601 instant that parses."""
    return parse_iso_instant(text).isNotNull()


def _offset_interval(zone: Column) -> Column:
    """A zone designator (``Z``, ``+HH``, ``+HHMM`` or ``+HH:MM``) as a
    day-time interval to subtract from local time to get UTC."""
    digits = F.regexp_replace(zone, "[^0-9]", "")
    hours = F.when(F.length(digits) >= 2, F.substring(digits, 1, 2).cast("int")).otherwise(0)
    minutes = F.when(F.length(digits) >= 4, F.substring(digits, 3, 2).cast("int")).otherwise(0)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    return F.make_dt_interval(F.lit(0), sign * hours, sign * minutes, F.lit(0))


def parse_feed_timestamp(text: str | Column) -> Column:
    """Feed ``song_added`` text (``yyyy-MM-dd HH:mm:ss`` with optional fraction
    and optional ``+HH:MM``/``-HH:MM`` offset) to a UTC TIMESTAMP_NTZ."""
    t = _col(text)
    ok = t.rlike(FEED_TIMESTAMP_PATTERN)
    local = F.concat(
        F.regexp_extract(t, FEED_TIMESTAMP_PATTERN, 1),
        F.lit(" "),
        F.regexp_extract(t, FEED_TIMESTAMP_PATTERN, 2),
        F.substring(F.regexp_extract(t, FEED_TIMESTAMP_PATTERN, 3), 1, 7),
    ).try_cast("timestamp_ntz")
    zone = F.regexp_extract(t, FEED_TIMESTAMP_PATTERN, 4)
    return F.when(ok, local - _offset_interval(zone))


def parse_whole_number(text: str | Column) -> Column:
    """Feed number text to BIGINT: ``80`` and ``80.0`` parse, ``80.5`` and
    ``n/a`` give null."""
    t = _col(text)
    return F.when(
        t.rlike(WHOLE_NUMBER_PATTERN),
        F.regexp_replace(t, r"\.0*\z", "").try_cast("bigint"),
    )


def too_long(text: str | Column, limit: int) -> Column:
    """True when the text has more than ``limit`` characters (not bytes)."""
    return F.coalesce(F.char_length(_col(text)) > limit, F.lit(False))
