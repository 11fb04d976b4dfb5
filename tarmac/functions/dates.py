"""Date and time parsing that does not depend on the session time zone.

Event times arrive as ``yyyy-MM-dd HH:mm:ss`` text in UTC.  They are turned
into instants with integer arithmetic on the date and clock fields, so the
result is the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the very end; $ would also match before a final line break.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
UTC_SECOND_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# ISO weekday names, Monday = 1 ... Sunday = 7.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def iso_date(c: Column) -> Column:
    """``yyyy-MM-dd`` text naming a real calendar day -> date; anything else -> null."""
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def utc_timestamp(c: Column) -> Column:
    """Exact ``yyyy-MM-dd HH:mm:ss`` UTC text -> timestamp; 'T', fractions or junk -> null."""
    day = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    hh = F.substring(c, 12, 2).cast("int")
    mi = F.substring(c, 15, 2).cast("int")
    ss = F.substring(c, 18, 2).cast("int")
    ok = c.rlike(UTC_SECOND_TEXT) & day.isNotNull() & (hh < 24) & (mi < 60) & (ss < 60)
    seconds = F.unix_date(day).cast("long") * 86400 + hh * 3600 + mi * 60 + ss
    return F.when(ok, F.timestamp_seconds(seconds))


def iso_weekday(d: Column) -> Column:
    """ISO day of week of a date: Monday = 1 ... Sunday = 7."""
    return F.weekday(d) + 1


def weekday_name(dow: Column) -> Column:
    """1..7 -> 'Monday'..'Sunday'; other values -> null."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.when(dow.between(1, 7), F.element_at(names, dow.cast("int")))


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long bucket holding ``ts``, aligned to the Unix epoch."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def utc_text(ts: Column) -> Column:
    """Timestamp -> ``yyyy-MM-dd HH:mm:ss`` text of its UTC wall clock."""
    secs = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    rest = (secs - F.floor(secs / 86400) * 86400).cast("int")
    clock = F.format_string("%02d:%02d:%02d", (rest / 3600).cast("int"), ((rest % 3600) / 60).cast("int"), rest % 60)
    return F.concat_ws(" ", F.date_format(day, "yyyy-MM-dd"), clock)
