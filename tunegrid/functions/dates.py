"""Date and time helpers that give the same answer in every session.

Spark 4 runs with ANSI mode on by default, where ``to_date('junk')`` raises,
and casts between TIMESTAMP and DATE follow the session time zone. The helpers
here use only ``try_`` casts and epoch arithmetic, so the result depends on
neither setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy, yyyy-MM or yyyy-MM-dd, optionally followed by 'T' or a space and anything.
DATE_TEXT = r"^(\d{4}(?:-\d{2}(?:-\d{2})?)?)(?:[T ](?s:.*))?\z"

# An ISO-8601 instant that carries its offset: 'Z' or +hh:mm / +hhmm.
INSTANT_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}:?\d{2})\z"

_MICROS_PER_DAY = 86_400_000_000
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def parse_date_text(text: Column) -> Column:
    """Calendar date written at the start of ``text``, or NULL.

    ``yyyy`` gives January 1, ``yyyy-MM`` the first of the month and
    ``yyyy-MM-dd`` itself; a time and offset after ``T`` or a space are ignored,
    so the date is never shifted. Year 0000 is valid. Anything else, including
    an impossible day such as 2021-02-30, gives NULL and never an error.
    """
    prefix = F.regexp_extract(text, DATE_TEXT, 1)  # '' when the text does not match
    size = F.length(prefix)
    padded = (F.when(size == 10, prefix)
              .when(size == 7, F.concat(prefix, F.lit("-01")))
              .when(size == 4, F.concat(prefix, F.lit("-01-01"))))
    return padded.try_cast("date")


def is_date_text(text: Column) -> Column:
    """True when ``text`` is a valid date by :func:`parse_date_text` (False for NULL)."""
    return parse_date_text(text).isNotNull()


def parse_instant(text: Column) -> Column:
    """TIMESTAMP of an ISO-8601 instant with ``Z`` or a numeric offset, else NULL."""
    return F.when(text.rlike(INSTANT_TEXT), text.try_cast("timestamp"))


def utc_wall_clock(ts: Column) -> Column:
    """TIMESTAMP_NTZ holding the UTC wall-clock time of the instant ``ts``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of the instant ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_stamp(ts: Column) -> Column:
    """``yyyyMMdd_HHmmss`` text of the instant ``ts`` in UTC."""
    return F.date_format(utc_wall_clock(ts), "yyyyMMdd_HHmmss")


def stamp_to_epoch_ms(stamp: Column) -> Column:
    """Epoch milliseconds (UTC) of ``yyyyMMdd_HHmmss`` text; NULL if it does not parse.

    The text is parsed with an explicit ``+0000`` offset so the session time
    zone cannot shift it.
    """
    parsed = F.try_to_timestamp(F.concat(stamp, F.lit("+0000")), F.lit("yyyyMMdd_HHmmssZ"))
    return F.when(stamp.rlike(r"^\d{8}_\d{6}$"), F.unix_millis(parsed))


def day_start_epoch_ms(day: Column) -> Column:
    """Epoch milliseconds of 00:00 UTC on the DATE ``day``."""
    return F.unix_date(day).cast("bigint") * F.lit(86_400_000)


def week_monday(day: Column) -> Column:
    """Monday of the ISO week containing the DATE ``day`` (pure date arithmetic)."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)
