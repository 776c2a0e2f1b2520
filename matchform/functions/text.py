"""Parsing of the text fields found in box scores, exports and routing responses.

Every function maps Columns to a Column and stays inside Spark's generated code: bad text
becomes null through ``try_`` casts instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
BLANK_TEXT = r"^\s*$"


def to_int(c: Column) -> Column:
    """Integer text (optionally signed) to int; empty, ``n/a`` or other bad text to null."""
    return c.try_cast("int")


def to_double(c: Column) -> Column:
    """Number text to double; empty, ``PK`` or other bad text to null."""
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))


def parse_mdy(c: Column) -> Column:
    """``M/D/YYYY`` text to a date; impossible dates such as 2/30 give null."""
    return F.try_to_date(c, "M/d/yyyy")


def season_of(d: Column) -> Column:
    """Season label of a date: its year from August on, else the year before."""
    return F.when(F.month(d) >= 8, F.year(d)).otherwise(F.year(d) - 1)


def format_mdy(d: Column) -> Column:
    """A date as unpadded ``M/D/YYYY`` text."""
    return F.date_format(d, "M/d/yyyy")


def build_game_id(d: Column, home: Column, away: Column) -> Column:
    """``M/D/YYYY_home_away``; null when any part is missing."""
    return F.concat(format_mdy(d), F.lit("_"), home, F.lit("_"), away)


def game_id_part(game_id: Column, n: int) -> Column:
    """Part ``n`` (1 date, 2 home club, 3 away club) of a game id; null when absent."""
    return F.nullif(F.split_part(game_id, F.lit("_"), F.lit(n)), F.lit(""))


def seconds_played(minutes: Column) -> Column:
    """``M:SS`` to seconds (minutes may exceed 59); ``DNP`` or empty text is 0, bad text null."""
    m = F.trim(minutes)
    parts = F.split(m, ":")
    clock = F.when(
        m.rlike(r"^[0-9]+:[0-9]{1,2}$"),
        parts.getItem(0).try_cast("int") * 60 + parts.getItem(1).try_cast("int"),
    )
    return F.when(m.isNull() | (m == "") | (m == "DNP"), F.lit(0)).otherwise(clock)


def name_key(name: Column) -> Column:
    """A player name compared without edge spaces or case."""
    return F.lower(F.trim(name))


def parse_distance_km(text: Column) -> Column:
    """Routing distance text such as ``2,780 km`` or ``850 m`` to kilometres."""
    clean = F.regexp_replace(F.trim(text), ",", "")
    number = F.regexp_extract(clean, r"^([0-9]+(?:\.[0-9]+)?)\s*([a-zA-Z]*)$", 1).try_cast("double")
    unit = F.lower(F.regexp_extract(clean, r"^([0-9]+(?:\.[0-9]+)?)\s*([a-zA-Z]*)$", 2))
    return F.when(unit == "m", number / 1000.0).when(unit.isin("km", ""), number)


def strict_int_reject(value: Column) -> Column:
    """True when text is neither blank nor an optionally signed decimal integer."""
    return value.isNotNull() & ~value.rlike(BLANK_TEXT) & ~value.rlike(INT_TEXT)
