"""Time parsing and labelling on zone-less wall-clock timestamps (``timestamp_ntz``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from petaspark.functions.coords import strip_ws

# Offset of the wall clock that insert times are shown in (UTC+7).
LOCAL_OFFSET_SECONDS = 7 * 3600

# Accepted sheet date formats, tried in order: (name, full-match pattern, field order).
# Fields are y, M, d, H, m, s by group number; missing time fields are 00.
SHEET_DATE_FORMATS = [
    ("yyyy-MM-dd HH:mm:ss", r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$", (1, 2, 3, 4, 5, 6)),
    ("yyyy-MM-dd", r"^(\d{4})-(\d{2})-(\d{2})$", (1, 2, 3, None, None, None)),
    ("dd/MM/yyyy", r"^(\d{2})/(\d{2})/(\d{4})$", (3, 2, 1, None, None, None)),
    ("dd-MM-yyyy HH:mm", r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}):(\d{2})$", (3, 2, 1, 4, 5, None)),
]


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_ms_to_local_ts(ms: Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Epoch milliseconds (UTC) to local wall-clock ``timestamp_ntz``, floored to the second.

    Integer arithmetic only, so the session time zone plays no part.
    """
    seconds = (ms - F.pmod(ms, F.lit(1000))) / 1000
    return F.timestamp_add("SECOND", seconds.cast("bigint") + F.lit(offset_seconds), _epoch())


def epoch_ms_to_local_text(ms: Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """As :func:`epoch_ms_to_local_ts`, written ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(epoch_ms_to_local_ts(ms, offset_seconds), "yyyy-MM-dd HH:mm:ss")


def _parse_one(t: Column, pattern: str, fields: tuple) -> Column:
    def part(i):
        return F.lit(0) if i is None else F.regexp_extract(t, pattern, i).cast("int")
    y, mo, d, h, mi, s = (part(i) for i in fields)
    return F.when(t.rlike(pattern), F.try_make_timestamp_ntz(y, mo, d, h, mi, s.cast("decimal(16,6)")))


def parse_wall_clock(text: Column, formats=SHEET_DATE_FORMATS) -> Column:
    """Parse trimmed text with the first format that matches in full; impossible dates give null."""
    t = strip_ws(text)
    return F.coalesce(*[_parse_one(t, pattern, fields) for _, pattern, fields in formats])


def parse_activity_ts(text: Column) -> Column:
    """The sheet's activity dates, in any of :data:`SHEET_DATE_FORMATS`."""
    return parse_wall_clock(text)


def parse_fixed_ts(text: Column) -> Column:
    """Text in the fixed ``yyyy-MM-dd HH:mm:ss`` layout, as the API sends it."""
    return parse_wall_clock(text, SHEET_DATE_FORMATS[:1])


def truncate_to_second(ts: Column) -> Column:
    """Drop the sub-second part of a ``timestamp_ntz`` without a time-zone round trip."""
    frac = F.extract(F.lit("SECOND"), ts)
    micros = ((frac - F.floor(frac)) * 1000000).cast("bigint")
    return F.timestamp_add("MICROSECOND", -micros, ts)


def month_label(ts: Column) -> Column:
    return F.date_format(ts, "MM")


def week_of_month_label(ts: Column) -> Column:
    """Days 1-7 are '01', 8-14 '02', ..., 29-31 '05'."""
    return F.lpad((F.floor((F.dayofmonth(ts) - 1) / 7) + 1).cast("string"), 2, "0")
