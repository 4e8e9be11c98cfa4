"""Column expressions for timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 86_400_000_000  # microseconds


def utc_day(timestamp: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    micros = F.unix_micros(timestamp)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(DAY))) / DAY).cast("int"))
