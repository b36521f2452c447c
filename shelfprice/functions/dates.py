"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfprice.functions.text import col_of

# The stores' clocks run three hours behind UTC.
LOCAL_UTC_OFFSET_HOURS = -3


def utc_wallclock(c: str | Column) -> Column:
    """UTC wall-clock time, without zone, of an instant (``timestamp`` column)."""
    micros = F.unix_micros(col_of(c)).cast("decimal(20,0)")
    seconds = (micros / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def as_instant(c: str | Column) -> Column:
    """The instant of a UTC wall-clock ``timestamp_ntz`` value, as a ``timestamp``."""
    ntz = col_of(c)
    seconds_of_day = (
        F.hour(ntz).cast("decimal(20,6)") * F.lit(3600)
        + F.minute(ntz).cast("decimal(20,6)") * F.lit(60)
        + F.date_part(F.lit("SECOND"), ntz).cast("decimal(20,6)")
    )
    micros = F.unix_date(F.to_date(ntz)).cast("decimal(20,6)") * F.lit(86_400_000_000) + seconds_of_day * F.lit(1_000_000)
    return F.timestamp_micros(micros.cast("long"))


def local_wallclock(c: str | Column, utc_offset_hours: int) -> Column:
    """Wall-clock time at a fixed UTC offset (stores run UTC-3) of an instant."""
    return utc_wallclock(c) + F.make_dt_interval(F.lit(0), F.lit(utc_offset_hours), F.lit(0), F.lit(0))


def local_date(c: str | Column, utc_offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Calendar date in the stores' time zone of a UTC wall-clock ``timestamp_ntz``; null stays null."""
    return F.to_date(col_of(c) + F.make_dt_interval(F.lit(0), F.lit(utc_offset_hours), F.lit(0), F.lit(0)))


def utc_date(c: str | Column) -> Column:
    """Calendar date of a UTC wall-clock ``timestamp_ntz``; null stays null."""
    return F.to_date(col_of(c))
