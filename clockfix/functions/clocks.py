"""Clock and instant expressions.

A *clock* is a zone-less wall time (``timestamp_ntz``). An *instant* is a point in time
(``timestamp``). ``NY(c)`` is the instant New York clocks showed ``c``; ``UTC(c)`` reads ``c``
as UTC. Every expression here is independent of the session time zone: conversions go through
``make_timestamp`` with an explicit zone, never through casts between the two timestamp types.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"

# ISO date, 'T' or a blank, hours and minutes, optional seconds and fraction, optional 'Z'.
CLOCK_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?Z?$"



def _one_hour() -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(1))


def _ntz_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _wall_sql(c: str, zone: str) -> str:
    return (f"make_timestamp(year({c}), month({c}), day({c}), hour({c}), minute({c}), "
            f"extract(SECOND FROM {c}), '{zone}')")


def _local_sql(c: str, zone: str) -> str:
    shifted = f"({c} + INTERVAL 1 HOUR)"
    return f"greatest({_wall_sql(c, zone)}, {_wall_sql(shifted, zone)} - INTERVAL 1 HOUR)"


def parse_clock(text: Column | str) -> Column:
    """Zone-less clock spelled by ISO text; blanks around it are ignored, 'Z' never shifts it.

    Empty, NULL, partial ('2025', '2025-07') and impossible ('2019-02-30 ...') text gives NULL.
    """
    if isinstance(text, str):
        t = f"trim({_quoted(text)})"
        pattern = CLOCK_TEXT_PATTERN.replace("\\", "\\\\")
        return F.expr(f"CASE WHEN {t} RLIKE '{pattern}' THEN try_cast({t} AS TIMESTAMP_NTZ) END")
    t = F.trim(_col(text))
    return F.when(t.rlike(CLOCK_TEXT_PATTERN), t.try_cast("timestamp_ntz"))


def wall_to_instant(clock: Column | str, zone: str) -> Column:
    """The instant a clock in ``zone`` shows; repeated hours take the earlier reading."""
    c = _col(clock)
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                            F.extract(F.lit("SECOND"), c), F.lit(zone))


def utc_instant(clock: Column | str) -> Column:
    """UTC(c): the clock read as UTC."""
    if isinstance(clock, str):
        return F.expr(_wall_sql(_quoted(clock), "UTC"))
    return wall_to_instant(clock, "UTC")


def local_instant(clock: Column | str, zone: str = NEW_YORK) -> Column:
    """The clock read in ``zone``, taking the standard-time offset in the repeated autumn hour
    and in the skipped spring hour (so New York 01:30 on 2025-11-02 is 06:30Z and 02:30 on
    2025-03-09 is 07:30Z). Assumes daylight saving shifts of one hour."""
    if isinstance(clock, str):
        return F.expr(_local_sql(_quoted(clock), zone))
    c = _col(clock)
    return F.greatest(wall_to_instant(c, zone), wall_to_instant(c + _one_hour(), zone) - _one_hour())


def ny_instant(clock: Column | str) -> Column:
    """NY(c): the instant New York clocks showed c."""
    return local_instant(clock, NEW_YORK)


def instant_to_clock(instant: Column | str, zone: str) -> Column:
    """The wall clock an instant shows in ``zone`` (NULL for a NULL instant)."""
    if isinstance(instant, str):
        utc_sql = f"timestampadd(MICROSECOND, unix_micros({_quoted(instant)}), TIMESTAMP_NTZ'1970-01-01 00:00:00')"
        return F.expr(utc_sql if zone == "UTC" else f"convert_timezone('UTC', '{zone}', {utc_sql})")
    seconds = (F.unix_micros(_col(instant)).cast("decimal(20,0)") / 1000000).cast("decimal(18,6)")
    utc_wall = _ntz_epoch() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    if zone == "UTC":
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def utc_clock(instant: Column | str) -> Column:
    return instant_to_clock(instant, "UTC")


def ny_clock(instant: Column | str) -> Column:
    return instant_to_clock(instant, NEW_YORK)


def zone_label(clock: Column | str, instant: Column | str, miss: str) -> Column:
    """'utc' when UTC(clock) equals the instant, else 'eastern' when NY(clock) does, else ``miss``."""
    if isinstance(clock, str) and isinstance(instant, str):
        c, i = _quoted(clock), _quoted(instant)
        return F.expr(f"CASE WHEN {_wall_sql(c, 'UTC')} = {i} THEN 'utc' "
                      f"WHEN {_local_sql(c, NEW_YORK)} = {i} THEN 'eastern' ELSE '{miss}' END")
    c, i = _col(clock), _col(instant)
    return (F.when(utc_instant(c) == i, F.lit("utc"))
            .when(ny_instant(c) == i, F.lit("eastern"))
            .otherwise(F.lit(miss)))


def is_midnight(clock: Column | str) -> Column:
    """True when the clock's time of day is exactly 00:00:00."""
    c = _col(clock)
    return c == F.to_date(c).cast("timestamp_ntz")
