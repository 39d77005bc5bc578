"""Inspection helpers: column profiles and ordered previews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: row count, non-null and exact distinct non-null counts, min and max as text.

    Each column is read by itself and grouped by value first, so only its distinct values
    and their counts are shuffled, without the other columns.
    """
    def profile(name: str) -> DataFrame:
        values = df.select(F.col(f"`{name}`").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
        return values.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))), F.lit(0)).alias("non_null"),
            F.count("value").alias("distinct_values"), F.min("value").cast("string").alias("min_value"),
            F.max("value").cast("string").alias("max_value")).select(F.lit(name).alias("column_name"), "*")

    return reduce(DataFrame.unionAll, map(profile, df.columns))


def preview_rows(df: DataFrame, order: list[str], n: int = 6, end: str = "head") -> DataFrame:
    """The first ('head') or last ('tail') n rows in the given order, via a distributed top-n."""
    if end not in ("head", "tail"):
        raise ValueError("end must be 'head' or 'tail'")
    keys = [F.col(c).asc_nulls_first() for c in order] if end == "head" else \
        [F.col(c).desc_nulls_last() for c in order]
    top = df.orderBy(*keys).limit(n)
    return top.orderBy(*[F.col(c).asc_nulls_first() for c in order])
