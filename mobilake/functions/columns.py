"""Column expressions shared by the builds, checks and marts."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from mobilake.session import TRIP_ZONE

HOUR_KEY = "yyyyMMddHH"
NULL_MARKER = "<NULL>"
CENTS = "decimal(20,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, with empty text read as NULL."""
    return F.nullif(F.trim(col(c)), F.lit(""))


def parse_double(c: str | Column) -> Column:
    """Text as a double, surrounding spaces ignored; blank or unparseable text gives NULL."""
    return F.trim(col(c)).try_cast("double")


def code_to_int(c: str | Column) -> Column:
    """A code written as text or double (``3`` or ``3.0``) truncated toward zero to int."""
    return col(c).try_cast("double").try_cast("int")


def null_safe_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    cond = None
    for a, b in zip(left, right):
        term = a.eqNullSafe(b)
        cond = term if cond is None else cond & term
    return cond


def surrogate_key(cols: Sequence[str | Column]) -> Column:
    """32 hex digits identifying a row by its key columns; NULL is spelled ``<NULL>``.

    The marker keeps (NULL, 5) and (5, NULL) apart, which skipping NULLs would not.
    """
    parts = [F.coalesce(col(c).cast("string"), F.lit(NULL_MARKER)) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def row_digest(cols: Sequence[str]) -> Column:
    """Two 64-bit hashes, ``one`` and ``two``, that stand for the values of ``cols`` when rows are compared.

    Hashes skip NULLs, so each column is hashed with whether it is one.
    """
    parts = [x for c in cols for x in (F.col(c).isNull(), F.col(c))]
    return F.struct(F.xxhash64(*parts).alias("one"), F.xxhash64(F.lit("two"), *parts).alias("two"))


def wall_seconds(start: str | Column, end: str | Column) -> Column:
    """Seconds between two wall-clock times, read as written (no time zone)."""
    return F.timestamp_diff("SECOND", col(start), col(end))


def local_to_utc(c: str | Column, zone: str = TRIP_ZONE) -> Column:
    """A wall-clock time read as local time in ``zone``, as a UTC instant.

    The session zone must be UTC, so the cast to TIMESTAMP keeps the written digits.
    """
    return F.to_utc_timestamp(col(c).cast("timestamp"), zone)


def elapsed_seconds(start: str | Column, end: str | Column, zone: str = TRIP_ZONE) -> Column:
    """Real seconds between two wall-clock times read as local time in ``zone``."""
    return F.unix_seconds(local_to_utc(end, zone)) - F.unix_seconds(local_to_utc(start, zone))


def hour_key(instant: str | Column) -> Column:
    """The UTC hour of an instant as ``yyyyMMddHH`` text."""
    return F.date_format(F.date_trunc("hour", col(instant)), HOUR_KEY)


def utc_hour_of_local(c: str | Column, zone: str = TRIP_ZONE) -> Column:
    """The UTC hour a local wall-clock time falls in."""
    return F.date_trunc("hour", local_to_utc(c, zone))


def as_ntz(c: str | Column) -> Column:
    """A UTC-session TIMESTAMP as the same wall-clock digits without a zone."""
    return col(c).cast("timestamp_ntz")


def pct(part: Column, whole: Column, places: int) -> Column:
    """100 * part / whole rounded, NULL when whole is 0."""
    return F.round(F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double")), places)
