"""Parse the feed's text fields into typed values without ever failing the job.

Every parser returns NULL for text it cannot read, in either ANSI mode, so one bad record never
stops a batch. All parsing stays inside built-in expressions and whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of numeric text: digits, point, exponent marks, signs and ASCII white space.
NUMBER_CHARACTERS = "0123456789.eE+- \t\n\x0b\f\r"

# Transaction-time text shapes. Day-first with two-digit fields, and ISO with seconds.
DAY_FIRST_PATTERN = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}\z"
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# Day-first without zero padding: one- or two-digit day, month and hour.
UNPADDED_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"

# How the feed writes times. A format holds yyyy, MM, dd, HH, mm and ss; M, d and H read one or two digits.
TIME_FORMATS = ("dd/MM/yyyy HH:mm", "yyyy-MM-dd HH:mm:ss")
_TIME_FIELD = re.compile(r"yyyy|MM?|dd?|HH?|mm|ss|[A-Za-z]+")
_TIME_PARTS = "yMdHms"

_INFINITY = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(text: Column | str) -> Column:
    """Finite double read from numeric text; NULL for NULL, junk, NaN, infinities or overflow.

    Accepts a sign, a fraction, an exponent (``1.2e3``) and outer white space (`` 45.10 ``);
    rejects thousands separators (``12,480.00``), ``N/A``, ``NaN``, ``Infinity``, hexadecimal
    and the ``d``/``f`` type suffixes a plain cast would accept. Restricted to these
    characters, the cast's decimal grammar is exactly that of a decimal number with optional
    sign, fraction and exponent, so no regular expression is needed.
    """
    t = _col(text)
    value = F.when(F.translate(t, NUMBER_CHARACTERS, "") == "", t.try_cast("double"))
    return F.when(F.abs(value) < F.lit(_INFINITY), value)


def parse_label(text: Column | str) -> Column:
    """Integer label from numeric text such as ``0``, ``1``, ``0.0`` or ``1.0``; NULL otherwise."""
    return parse_number(text).try_cast("int")


def _field(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def _make_time(year: Column, month: Column, day: Column, hour: Column, minute: Column,
               second: Column) -> Column:
    """Wall-clock TIMESTAMP_NTZ when the fields name a real time, else NULL.

    Range checks on the clock fields keep ``24:00`` or second 60 from rolling over.
    """
    in_range = (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(in_range, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def _time_of_format(text: Column, format: str) -> Column:
    """Wall-clock time of text in exactly this format, else NULL."""
    pattern, parts, last = "", {}, 0
    for field in _TIME_FIELD.finditer(format):
        letter = field[0][0]
        if field[0] not in ("yyyy", "MM", "M", "dd", "d", "HH", "H", "mm", "ss") or letter in parts:
            raise ValueError(f"{format!r} isn't a time format that can be read")
        parts[letter] = len(parts) + 1
        digits = len(field[0]) if len(field[0]) > 1 else "1,2"
        pattern += re.escape(format[last:field.start()]) + f"([0-9]{{{digits}}})"
        last = field.end()
    pattern = f"^{pattern}{re.escape(format[last:])}\\z"
    if not {"y", "M", "d", "H"} <= parts.keys():
        raise ValueError(f"{format!r} needs a year, a month, a day and an hour")
    fields = [F.regexp_extract(text, pattern, parts[letter]).try_cast("int") if letter in parts else F.lit(0) for letter in _TIME_PARTS]
    return F.when(text.rlike(pattern), _make_time(*fields))


def wall_clock_time(text: Column | str, formats: Sequence[str] = TIME_FORMATS) -> Column:
    """Parse text in one of the ``formats`` as a zone-free wall-clock time; the first that fits counts.

    Only the exact shapes count, and the fields must name a real time (no 30 February, no hour
    24). The result is a TIMESTAMP_NTZ, so the hour never shifts with the session time zone.
    """
    t = _col(text)
    if tuple(formats) != TIME_FORMATS:
        return F.coalesce(*[_time_of_format(t, format) for format in formats])
    # The feed's own formats have fixed places, which are faster to read than groups of a pattern.
    day_first = t.rlike(DAY_FIRST_PATTERN)
    iso = t.rlike(ISO_PATTERN)
    from_day_first = _make_time(_field(t, 7, 4), _field(t, 4, 2), _field(t, 1, 2),
                                _field(t, 12, 2), _field(t, 15, 2), F.lit(0))
    from_iso = _make_time(_field(t, 1, 4), _field(t, 6, 2), _field(t, 9, 2),
                          _field(t, 12, 2), _field(t, 15, 2), _field(t, 18, 2))
    return F.when(day_first, from_day_first).when(iso, from_iso)


def hour_of_day(text: Column | str, formats: Sequence[str] = TIME_FORMATS) -> Column:
    """Hour 0-23 of the feed's wall-clock transaction time; NULL when the text has no hour."""
    return F.hour(wall_clock_time(text, formats))


def unpadded_time(text: Column | str) -> Column:
    """Wall-clock time of day-first text without zero padding (``3/1/2025 7:05``), else NULL."""
    t = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, UNPADDED_PATTERN, i).try_cast("int")

    return F.when(t.rlike(UNPADDED_PATTERN),
                  _make_time(part(3), part(2), part(1), part(4), part(5), F.lit(0)))


def time_format_class(text: Column | str) -> Column:
    """Shape of transaction-time text: ``null``, ``day_first``, ``iso``, ``unpadded`` or ``invalid``."""
    t = _col(text)
    return (F.when(t.isNull(), "null")
            .when(t.rlike(DAY_FIRST_PATTERN) & wall_clock_time(t).isNotNull(), "day_first")
            .when(t.rlike(ISO_PATTERN) & wall_clock_time(t).isNotNull(), "iso")
            .when(unpadded_time(t).isNotNull(), "unpadded")
            .otherwise("invalid"))


def parse_iso_date(text: Column | str) -> Column:
    """DATE from ``yyyy-MM-dd`` text naming a real day; NULL otherwise."""
    t = _col(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Adds ``columns`` so that each expression is evaluated exactly once per row.

    Catalyst substitutes a projected expression into every filter and expression that uses
    it, so a parsed value tested three times would be parsed three times. A one-row
    generator binds the values instead: later filters read plain columns. Filters on the
    input's own columns still reach the scan.
    """
    bound = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(bound)))


def normalize_text(text: Column | str) -> Column:
    """Text with outer white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(_col(text), r"^\s+|\s+\z", ""))
