"""Scalar column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True when the value is NULL, empty or only white space."""
    c = _c(c)
    return c.isNull() | ~c.rlike(r"\S")


def trim_ws(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line ends)."""
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


def clock_hour24(clock) -> Column:
    """Hour on the 24-hour clock of a 12-hour clock text 'h:mm AM|PM'.

    12:xx AM is hour 0 and 12:xx PM is hour 12. NULL when unparsable.
    """
    clock = F.upper(trim_ws(clock))
    hour12 = F.regexp_extract(clock, r"^(\d{1,2}):", 1)
    h = F.when(hour12 != "", hour12.cast("int") % 12)
    return F.when(clock.endswith("PM"), h + 12).when(clock.endswith("AM"), h)


def clock_minute(clock) -> Column:
    m = F.regexp_extract(_c(clock), r":(\d{2})", 1)
    return F.when(m != "", m.cast("int"))


def wallclock_ts(year, month, day, clock) -> Column:
    """Wall-clock TIMESTAMP_NTZ from date parts and a 12-hour clock; no time zone."""
    return F.try_make_timestamp_ntz(
        _c(year), _c(month), _c(day), clock_hour24(clock), clock_minute(clock), F.lit(0)
    )


def safe_date(year, month, day) -> Column:
    """DATE from parts; NULL (instead of an error) for impossible dates."""
    return F.try_make_timestamp_ntz(_c(year), _c(month), _c(day), F.lit(0), F.lit(0), F.lit(0)).cast("date")


def ntz_seconds(ts) -> Column:
    """Seconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ, with no time zone involved."""
    return F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {_sql(ts)})")


def _sql(c) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("pass a column name")


def season(month) -> Column:
    """Meteorological season of a month number; 'Err' for anything else."""
    m = _c(month)
    return (
        F.when(m.isin(12, 1, 2), "Winter")
        .when(m.isin(3, 4, 5), "Spring")
        .when(m.isin(6, 7, 8), "Summer")
        .when(m.isin(9, 10, 11), "Fall")
        .otherwise("Err")
    )


def day_status(high, low, hot: float = 95, cold: float = -10) -> Column:
    """'Hot' if high >= hot, else 'Cold' if low <= cold, else 'Neutral'."""
    return F.when(_c(high) >= hot, "Hot").when(_c(low) <= cold, "Cold").otherwise("Neutral")


def is_calm(raw) -> Column:
    return F.lower(trim_ws(raw)) == "calm"


def wind_number(raw) -> Column:
    """Wind text as a number: 'Calm' (any case) is 0; NULL when not a number or negative."""
    num = F.when(is_calm(raw), F.lit(0.0)).otherwise(trim_ws(raw).try_cast("double"))
    return F.when(num >= 0, num)


def hour_of_hhmm(time) -> Column:
    """Hour of an integer HHMM time (``time div 100``)."""
    return F.floor(_c(time) / 100).cast("int")


def hour_text_of_hhmm(time) -> Column:
    """First two characters of an HHMM time written as four digits ('0930' -> '09')."""
    return F.substring(F.lpad(_c(time).cast("string"), 4, "0"), 1, 2)


def month_of_mdy(text) -> Column:
    """Month number of a month-first 'M/D/YYYY ...' date text."""
    return F.split_part(_c(text), F.lit("/"), F.lit(1)).try_cast("int")
