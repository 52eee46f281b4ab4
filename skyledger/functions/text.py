"""Scalar column functions over state fields: cleaning, coercion, formatting.

All are built-in expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions import json as J
from skyledger.schemas import NUMERIC_TEXT_PATTERN, STRIP_PATTERN


def strip_white(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, STRIP_PATTERN, "")


def clean_callsign(raw: Column) -> Column:
    """Null for missing, null or empty text; otherwise stripped.

    Emptiness is tested before stripping, so a blank callsign becomes ``''``.
    Cleaning an already clean value returns it unchanged.
    """
    return F.when(raw != "", strip_white(raw))


def is_numeric_text(text: Column) -> Column:
    """True when text holds a decimal number, surrounding white space allowed."""
    return text.rlike(NUMERIC_TEXT_PATTERN)


def display_label(callsign: Column, icao24: Column) -> Column:
    """Console label ``'callsign (icao24)'``.

    The callsign is padded on the right to at least 8 characters and never
    cut; a null or empty callsign shows as ``N/A`` and a missing address as
    ``unknown``.
    """
    shown = F.coalesce(F.nullif(callsign, F.lit("")), F.lit("N/A"))
    padded = F.when(F.char_length(shown) < 8, F.rpad(shown, 8, " ")).otherwise(shown)
    return F.concat(padded, F.lit(" ("), F.coalesce(icao24, F.lit("unknown")), F.lit(")"))


def speed_band(speed: Column) -> Column:
    """Marker colour: red above 250 m/s, orange above 150 m/s, else blue.

    Missing and NaN speeds count as 0.
    """
    s = F.coalesce(F.nanvl(speed, F.lit(0.0)), F.lit(0.0))
    return F.when(s > 250, F.lit("red")).when(s > 150, F.lit("orange")).otherwise(F.lit("blue"))


def whole_number_text(x: Column) -> Column:
    """A number rounded half to even and printed without decimals; null gives 0."""
    return F.when(x.isNull(), F.lit("0")).otherwise(F.format_string("%.0f", F.bround(x, 0)))


def marker_popup(callsign: Column, speed: Column, altitude: Column) -> Column:
    """Popup HTML of a map marker: bold callsign, speed and altitude."""
    return F.concat(
        F.lit("<b>"),
        F.coalesce(callsign, F.lit("N/A")),
        F.lit("</b><br>Speed: "),
        whole_number_text(speed),
        F.lit(" m/s<br>Altitude: "),
        whole_number_text(altitude),
        F.lit(" m"),
    )


def coerce_member(members: J.Members, name: str) -> tuple[Column, Column]:
    """A measure as (double, bad) from a staged member (see ``functions.json.with_members``).

    JSON numbers and numeric text convert; missing or null gives null and is
    fine; anything else gives null and is bad.
    """
    found = members.json_type(name)
    text = members.string(name)
    numeric_text = F.coalesce(is_numeric_text(text), F.lit(False))
    number = F.coalesce(members.typed(name, T.DoubleType()), F.when(numeric_text, strip_white(text).try_cast("double")))
    bad = F.coalesce((found != "VOID") & ~J.is_number(found) & ~numeric_text, F.lit(False))
    return number, bad
