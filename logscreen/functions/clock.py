"""Time arithmetic on UTC epoch microseconds.

These helpers do not depend on the session time zone: windows, hours,
minutes, dates and the dashboard's time of day are all computed from
``unix_micros``, which is absolute.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000,
           "day": 86_400_000_000}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_micros(ts: Column, step: int) -> Column:
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def window_start(ts: Column | str, seconds: int = 20) -> Column:
    """Start of the epoch-aligned tumbling window ``[start, start + seconds)``."""
    return _floor_micros(_col(ts), seconds * _MICROS["second"])


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    return _floor_micros(_col(ts), _MICROS["hour"])


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS["day"])).cast("int")
    return F.date_from_unix_date(days)


def time_of_day(ts: Column | str) -> Column:
    """UTC wall-clock time as ``HH:mm:ss.SSS`` (milliseconds truncated)."""
    millis = F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(1000)), F.lit(86_400_000))
    return F.format_string(
        "%02d:%02d:%02d.%03d",
        (millis / 3_600_000).cast("int"),
        ((millis / 60_000) % 60).cast("int"),
        ((millis / 1000) % 60).cast("int"),
        (millis % 1000).cast("int"),
    )


_MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"
_LOG_TIME = (r"\A[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}"
             r":([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-]((0[0-9]|1[0-7])[0-5][0-9]|1800)\z")


def log_time(text: Column | str) -> Column:
    """An access log's ``dd/MMM/yyyy:HH:mm:ss +hhmm`` as an instant.

    Null unless the text is exactly that, with an English month, a date that
    exists and an offset of at most 18 hours.
    """
    text = _col(text)

    def number(start: int, length: int = 2) -> Column:
        return F.substring(text, start, length).try_cast("int")

    month = ((F.instr(F.lit(_MONTHS), F.substring(text, 4, 3)) + 2) / 3).cast("int")
    local = F.try_make_timestamp(number(8, 4), month, number(1), number(13), number(16), number(19),
                                 F.lit("UTC"))
    offset = (number(23) * 60 + number(25)) * F.when(F.substring(text, 22, 1) == "-", -1).otherwise(1)
    # The layout is checked once around the whole, not again for each number.
    return F.when(text.rlike(_LOG_TIME), F.timestamp_micros(
        F.unix_micros(local) - offset.cast("bigint") * _MICROS["minute"]))
