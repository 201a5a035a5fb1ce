"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone of the wall-clock time stamped on published snapshots.
SNAPSHOT_ZONE = "Europe/London"



def wall_clock(instant: Column | str, zone: str = SNAPSHOT_ZONE) -> Column:
    """Wall-clock time in ``zone`` of a UTC instant, whole seconds, as TIMESTAMP_NTZ.

    Works on the instant's epoch value, so the session time zone plays no part.
    When clocks go back the same wall time is produced twice; order snapshots by
    version, never by this value.
    """
    ts = F.col(instant) if isinstance(instant, str) else instant
    local_secs = F.floor(F.unix_micros(F.from_utc_timestamp(ts, zone)) / 1_000_000)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(ts.isNotNull(), epoch + F.make_dt_interval(secs=local_secs))


def partition_values(at_utc) -> dict[str, str]:
    """Zero-padded UTC year/month/day/hour/minute folder values for a run time."""
    return {
        "year": f"{at_utc.year:04d}",
        "month": f"{at_utc.month:02d}",
        "day": f"{at_utc.day:02d}",
        "hour": f"{at_utc.hour:02d}",
        "minute": f"{at_utc.minute:02d}",
    }


def instant_from_parts(year: Column | str, month: Column | str, day: Column | str,
                       hour: Column | str, minute: Column | str) -> Column:
    """UTC instant from partition strings, seconds 0.

    Null when a part is missing or the parts do not form a valid date-time.
    Padded and unpadded numbers read alike ("09" and "9").
    """
    parts = [(F.col(p) if isinstance(p, str) else p).try_cast("int")
             for p in (year, month, day, hour, minute)]
    y, mo, d, h, mi = parts
    return F.try_make_timestamp(y, mo, d, h, mi, F.lit(0), F.lit("UTC"))
