"""Parsing of raw cells: headquarters places, quarter labels, prices, volumes, revenue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(11,6)"

# Headquarters states that mark a company as foreign; matched exactly.
FOREIGN_STATES = [
    "Ireland",
    "United Kingdom",
    "Surrey, United Kingdom",
    "Kent, United Kingdom",
    "Netherlands",
    "Kingdom of the Netherlands",
    "UK",
    "Bermuda",
    "Switzerland",
]

# A cleaned quarter label: Q1..Q4 then a two- or four-digit year.
QUARTER_LABEL = r"^Q([1-4])([0-9]{2}|[0-9]{4})$"
# Characters a quarter label keeps: letters, digits and '/'.
LABEL_DELETE = r"[^\p{L}\p{N}/]"


def split_city(hq: Column) -> Column:
    """Text before the first ``", "``, or the whole value when there is none."""
    return F.coalesce(F.get(F.split(hq, ", ", 2), 0), F.lit(""))


def split_state(hq: Column) -> Column:
    """Text after the first ``", "`` (later commas stay), or ``''`` when there is none."""
    return F.coalesce(F.get(F.split(hq, ", ", 2), 1), F.lit(""))


def clean_label(label: Column) -> Column:
    """Keep only letters, digits and '/' of a revenue sheet label."""
    return F.regexp_replace(label, LABEL_DELETE, "")


def label_quarter(cleaned: Column) -> Column:
    """Quarter number 1-4 of a cleaned label, or null when it is not a quarter."""
    return F.when(cleaned.rlike(QUARTER_LABEL),
                  F.regexp_extract(cleaned, QUARTER_LABEL, 1).cast("tinyint"))


def label_year(cleaned: Column) -> Column:
    """Year of a cleaned quarter label: 2000 + two digits, or the four digits; else null."""
    digits = F.regexp_extract(cleaned, QUARTER_LABEL, 2)
    year = F.when(F.length(digits) == 2, F.lit(2000) + digits.cast("int")).otherwise(digits.cast("int"))
    return F.when(cleaned.rlike(QUARTER_LABEL), year.cast("smallint"))


def scale_revenue(value: Column, in_millions: Column) -> Column:
    """Revenue in billions, rounded to 2 places with ties to even, as decimal(6,2).

    The value is taken as its decimal text (e.g. 1125 -> 1.125), divided exactly and
    rounded half-even, so 1125 million becomes 1.12 billion.
    """
    exact = value.cast("decimal(30,10)")
    billions = F.when(in_millions, exact / F.lit(1000)).otherwise(exact)
    return F.bround(billions, 2).try_cast("decimal(6,2)")


def parse_price(text: Column) -> Column:
    """A price as decimal(11,6); unparseable or overflowing text gives null."""
    return text.try_cast(PRICE_TYPE)


def parse_volume(text: Column) -> Column:
    """A volume as bigint; scientific notation allowed; must be whole and fit 64 bits."""
    number = text.try_cast("decimal(38,10)")
    return F.when(number == F.floor(number), number.try_cast("bigint"))


def quarter_number(label: Column) -> Column:
    """Quarter number of a ``Q3``-style label (its second character); null if not 1-4."""
    q = F.substring(label, 2, 1).try_cast("tinyint")
    return F.when(q.between(1, 4), q)
