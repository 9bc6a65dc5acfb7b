"""Instants, zones and dates.

Bars arrive as instants (``timestamp``, stored in UTC).  Local times and dates
are computed from the instant's epoch value shifted by the zone's offset at
that instant.  The arithmetic never goes through the session time zone, so the
results are the same on any cluster, and daylight-saving history follows the
zone name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SAO_PAULO = "America/Sao_Paulo"
_MICROS_PER_DAY = 86_400_000_000


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_utc_instant(c: Column | str) -> Column:
    """Zoneless values (dates, ``timestamp_ntz`` or their text) as instants,
    reading the wall-clock time as UTC."""
    ntz = _col(c).try_cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", _epoch_ntz(), ntz)
    return F.timestamp_micros(micros)


def local_time(c: Column | str, zone: str = SAO_PAULO) -> Column:
    """Wall-clock time of an instant in ``zone``, as a ``timestamp_ntz``."""
    shifted_micros = F.unix_micros(F.from_utc_timestamp(_col(c), zone))
    return F.timestamp_add("MICROSECOND", shifted_micros, _epoch_ntz())


def local_date(c: Column | str, zone: str | None = SAO_PAULO) -> Column:
    """Calendar date of an instant in ``zone`` (UTC when ``zone`` is None).

    Midnight UTC falls on the previous day in São Paulo.
    """
    ts = _col(c)
    shifted = F.from_utc_timestamp(ts, zone) if zone else ts
    micros = F.unix_micros(shifted)
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def parse_day_month_year(c: Column | str) -> Column:
    """Dates written dd/mm/yyyy, yyyy-mm-dd or dd/mm/yy (year 20yy); else NULL."""
    t = F.trim(_col(c))
    return (
        F.when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(t, "dd/MM/yyyy"))
        .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
        .when(
            t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{2}$"),
            F.try_to_date(F.concat(F.substring(t, 1, 6), F.lit("20"), F.substring(t, 7, 2)), "dd/MM/yyyy"),
        )
    )
