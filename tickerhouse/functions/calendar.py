"""Calendar functions: lenient date parsing, Sunday-based weeks, date parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_day(c: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` date from the first 10 characters; invalid text gives null.

    Timestamps such as ``2021-04-04T23:49:40Z`` give their calendar day.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd")


def sunday_week(d: Column | str) -> Column:
    """Week of the year with weeks starting on Sunday; days before the first Sunday are week 0.

    Values run 0..53 (2017-01-01 is week 1, 2017-12-31 week 53, 2021-01-01 week 0).
    ``dayofweek`` is 1 for Sunday, so the Sunday on or before the day falls in week
    ``(dayofyear + 7 - dayofweek) div 7``.
    """
    col = F.col(d) if isinstance(d, str) else d
    return ((F.dayofyear(col) + 7 - F.dayofweek(col)) / 7).cast("int")


def date_parts(d: Column | str) -> list[Column]:
    """day, week, month, quarter and year of a date, typed as the date dimension stores them."""
    col = F.col(d) if isinstance(d, str) else d
    return [
        F.dayofmonth(col).cast("tinyint").alias("day"),
        sunday_week(col).cast("tinyint").alias("week"),
        F.month(col).cast("tinyint").alias("month"),
        F.quarter(col).cast("tinyint").alias("quarter"),
        F.year(col).cast("smallint").alias("year"),
    ]


def date_text_key(d: Column | str) -> Column:
    """Unpadded ``yyyy-M-d`` text of a date (``2017-1-3``)."""
    col = F.col(d) if isinstance(d, str) else d
    return F.date_format(col, "yyyy-M-d")
