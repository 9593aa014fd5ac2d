"""Time expressions that do not depend on the session time zone.

Spark's ``date_trunc``, ``to_date`` and ``date_format`` work in the session
zone. Reports here are defined on UTC, so these helpers use epoch arithmetic
(``unix_micros``), which whole-stage codegen compiles to plain integer math.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def to_utc_datetime(value) -> dt.datetime:
    """Parse an instant: an aware datetime, a naive one read as UTC, or ISO text read as UTC."""
    if isinstance(value, dt.datetime):
        moment = value
    elif isinstance(value, dt.date):
        moment = dt.datetime(value.year, value.month, value.day)
    elif isinstance(value, str):
        text = value.strip().replace("T", " ")
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        moment = dt.datetime.fromisoformat(text)
    elif hasattr(value, "to_pydatetime"):
        moment = value.to_pydatetime()
    else:
        raise TypeError(f"cannot read an instant from {value!r}")
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc)


def to_micros(value) -> int:
    """Microseconds since the epoch; an int is taken as microseconds already."""
    if isinstance(value, int) and not isinstance(value, bool):
        return value
    delta = to_utc_datetime(value) - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def instant(micros: int) -> Column:
    """A timestamp literal; Catalyst folds it, so filters on it push down."""
    return F.timestamp_micros(F.lit(int(micros)))


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the UTC-aligned interval of ``seconds`` holding ``ts``."""
    micros = F.unix_micros(ts)
    step = F.lit(int(seconds) * MICROS_PER_SECOND)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def ceil_time(ts: Column, seconds: int) -> Column:
    """End of the UTC-aligned interval holding ``ts``; a boundary maps to itself."""
    micros = F.unix_micros(ts)
    step = F.lit(int(seconds) * MICROS_PER_SECOND)
    rest = F.pmod(micros, step)
    return F.timestamp_micros(F.when(rest == 0, micros).otherwise(micros - rest + step))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def utc_text(ts: Column) -> Column:
    """``ts`` written as 'yyyy-MM-dd HH:mm:ss' in UTC."""
    wall = F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")))
    return F.date_format(wall, "yyyy-MM-dd HH:mm:ss")


def date_of_micros(micros: int) -> dt.date:
    """UTC date of an instant given in microseconds."""
    return (_EPOCH + dt.timedelta(microseconds=micros)).date()
