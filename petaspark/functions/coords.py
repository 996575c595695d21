"""Coordinate text ("lat,lon", latitude first) to typed doubles, with a reason for every reject."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = r"[\s\x1c-\x1f]"
# The characters of _WS: Java's \s (blank, tab, line feed, vertical tab, form feed, carriage
# return) and the four separator controls 0x1c to 0x1f.
_WS_CHARS = " \t\n\x0b\f\r\x1c\x1d\x1e\x1f"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (a plain ``trim`` only removes blanks)."""
    return F.trim(col, F.lit(_WS_CHARS))


def _let(value: Column, body) -> Column:
    """``body(v)`` with ``value`` evaluated once and bound to ``v``.

    Catalyst copies a struct's field expressions into every place that reads a field, so a
    shared sub-result would run once per reader; a one-element ``transform`` binds it instead.
    """
    return F.get(F.transform(F.array(value), body), 0)


def parse_coordinates(text: Column) -> Column:
    """Parse ``text`` into ``struct(lat double, lon double, ok boolean, reason string)``.

    Two comma-separated parts are ``lat,lon``; four parts are a pair written with decimal commas
    (``-6,2,106,8``).  Anything else is rejected with reason ``empty``, ``parts``, ``number`` or
    ``range``; rejected rows carry null coordinates.  White space around each part is ignored.

    The four-part form is first rewritten to the two-part one, so a single anchored pattern
    then yields both numbers; parts are counted by commas without a regular expression.  Each
    step is evaluated once per row.
    """
    # Optional sign, ASCII digits, optional fraction; a bare cast would also accept 'nan'.
    number = r"([+-]?[0-9]+(?:\.[0-9]+)?)"
    sep = rf"{_WS}*,{_WS}*"
    decimal_commas = rf"^([+-]?[0-9]+){sep}([0-9]+){sep}([+-]?[0-9]+){sep}([0-9]+)$"
    pair = rf"^{number}{sep}{number}$"

    def numbers(t: Column) -> Column:
        two_parts = F.regexp_replace(t, decimal_commas, "$1.$2,$3.$4")
        return _let(two_parts, lambda s: F.struct(
            F.regexp_extract(s, pair, 1).alias("lat"), F.regexp_extract(s, pair, 2).alias("lon")))

    def values(t: Column, m: Column) -> Column:
        commas = F.length(t) - F.length(F.replace(t, F.lit(","), F.lit("")))
        return F.struct(
            F.when(m["lat"] != "", m["lat"]).try_cast("double").alias("lat"),
            F.when(m["lon"] != "", m["lon"]).try_cast("double").alias("lon"),
            commas.alias("commas"))

    def result(t: Column, v: Column) -> Column:
        lat, lon = v["lat"], v["lon"]
        in_range = lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
        reason = (F.when(t.isNull() | (t == ""), F.lit("empty"))
                  .when(~v["commas"].isin(1, 3), F.lit("parts"))
                  .when(lat.isNull() | lon.isNull(), F.lit("number"))
                  .when(~in_range, F.lit("range")))
        return _let(reason, lambda r: F.struct(
            F.when(r.isNull(), lat).alias("lat"),
            F.when(r.isNull(), lon).alias("lon"),
            r.isNull().alias("ok"),
            r.alias("reason"),
        ))

    return _let(strip_ws(text), lambda t: _let(
        numbers(t), lambda m: _let(values(t, m), lambda v: result(t, v))))
