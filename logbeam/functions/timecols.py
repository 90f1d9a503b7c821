"""Calendar columns from instants, computed from epoch arithmetic.

The result does not depend on the session time zone: an instant is shifted to
the wall clock of `tz` and then split into day, hour and minute with integer
arithmetic, which also keeps the expressions inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def local_millis(ts: Column | str, tz: str = "UTC") -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    if tz != "UTC":
        ts = F.from_utc_timestamp(ts, tz)
    return F.unix_millis(ts)


def date_of(ts: Column | str, tz: str = "UTC") -> Column:
    return F.date_from_unix_date(F.floor(local_millis(ts, tz) / MS_PER_DAY).cast("int"))


def hour_of(ts: Column | str, tz: str = "UTC") -> Column:
    """Two-digit hour of day, '00' to '23'."""
    ms = F.pmod(local_millis(ts, tz), F.lit(MS_PER_DAY))
    return F.lpad(F.floor(ms / MS_PER_HOUR).cast("string"), 2, "0")


def hour_minute_of(ts: Column | str, tz: str = "UTC") -> Column:
    """'HH:mm' of the wall clock."""
    ms = F.pmod(local_millis(ts, tz), F.lit(MS_PER_DAY))
    minute = F.floor(F.pmod(ms, F.lit(MS_PER_HOUR)) / 60_000)
    return F.concat(hour_of(ts, tz), F.lit(":"), F.lpad(minute.cast("string"), 2, "0"))


def truncate_hour(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour."""
    ms = F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(MS_PER_HOUR)))


def day_start(date: Column | str) -> Column:
    """Midnight UTC of a date, as an instant."""
    d = F.col(date) if isinstance(date, str) else date
    return F.timestamp_millis(F.unix_date(d).cast("long") * MS_PER_DAY)


def derive_time_columns(df, ts: str = "ts", tz: str = "UTC"):
    """Add log_date, log_hour ('HH') and log_hour_minute ('HH:mm') from `ts`."""
    return df.withColumns({
        "log_date": date_of(ts, tz),
        "log_hour": hour_of(ts, tz),
        "log_hour_minute": hour_minute_of(ts, tz),
    })
