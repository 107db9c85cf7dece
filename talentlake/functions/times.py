"""Timestamp parsing, encoding and exact elapsed time.

Times are ``TIMESTAMP_NTZ`` (wall-clock, no zone). The arithmetic below never
converts through the session time zone, so results do not depend on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from .cleaning import NULL_TOKENS, null_token_to_null

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_parse_timestamp(c: str | Column) -> Column:
    """Lenient ISO date or date-time parse: malformed text gives NULL."""
    return _col(c).try_cast("timestamp_ntz")


ISO_FORMS = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$"


def parse_timestamp(c: str | Column, name: str,
                    tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Strict ISO parse of date text after removing the null tokens.

    Accepts ``YYYY-MM-DD`` (midnight) and ``YYYY-MM-DD[ T]HH:MM:SS[.ffffff]``.
    A value that is neither NULL, a null token nor parseable fails the job,
    whatever the session's ANSI setting.
    """
    text = null_token_to_null(c, tokens)
    # The cast alone also takes a bare year, and drops a time zone.
    parsed = F.when(text.rlike(ISO_FORMS), try_parse_timestamp(text))
    return (F.when(text.isNotNull() & parsed.isNull(),
                   F.raise_error(F.concat(F.lit(f"unparsable timestamp in {name}: "), text)))
            .otherwise(parsed))


def date_to_timestamp(c: str | Column) -> Column:
    """A date at midnight as ``TIMESTAMP_NTZ``."""
    return _col(c).cast("timestamp_ntz")


def epoch_micros(c: str | Column, data_type=None) -> Column:
    """Microseconds since 1970-01-01 00:00:00, reading a wall-clock time as UTC.

    Built from the value's own fields (epoch day, hour, minute, seconds with
    fraction), which for ``TIMESTAMP_NTZ`` never pass through the session
    time zone: Spark's ``timestamp_diff`` and ``timestamp_add`` do, and a
    daylight-saving gap in that zone would shift the result by an hour. A
    ``TIMESTAMP`` (instant) column uses ``unix_micros``.
    """
    c = _col(c)
    if isinstance(data_type, TimestampType):
        return F.unix_micros(c)
    days = F.unix_date(c.cast("date")).cast("long")
    minutes = (F.hour(c) * 60 + F.minute(c)).cast("long")
    seconds = (F.date_part(F.lit("SECOND"), c) * F.lit(MICROS_PER_SECOND)).cast("long")
    return days * F.lit(MICROS_PER_DAY) + minutes * F.lit(60 * MICROS_PER_SECOND) + seconds


def elapsed_micros(start: str | Column, end: str | Column) -> Column:
    """Exact microseconds from ``start`` to ``end``; NULL if either is NULL."""
    return epoch_micros(end) - epoch_micros(start)


def truncate_to_second(c: str | Column) -> Column:
    """Drop the fraction of a second, keeping ``TIMESTAMP_NTZ`` (field-wise,
    so the session time zone plays no part)."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                                F.second(c))


def truncate_to_hour(c: str | Column) -> Column:
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def format_iso(c: str | Column) -> Column:
    """ISO text with whole seconds and no offset, e.g. ``2024-01-01T01:02:03``."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss")


def whole_units(micros: Column, unit_micros: int) -> Column:
    """Whole units in a microsecond count, truncated toward zero (exact
    integer arithmetic: 1.5 units gives 1 and -1.5 gives -1)."""
    unit = F.lit(unit_micros)
    rest = F.pmod(micros, unit)
    floored = ((micros - rest) / unit).cast("long")
    return F.when((micros < 0) & (rest != 0), floored + 1).otherwise(floored)
