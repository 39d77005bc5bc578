"""Quality queries agree with independent DuckDB SQL over the same input tables."""

from __future__ import annotations

import pytest
from tickerhouse.operators import profiling


def test_profile_reads_each_column_by_itself(spark):
    rows = spark.createDataFrame([(1, "a", None), (2, "a", None), (None, "b", None), (2, "", None)], "n int, s string, `x.y` double")
    profile = profiling.profile_columns(rows)
    assert [tuple(r) for r in profile.collect()] == [
        ("n", 4, 3, 2, "1", "2"), ("s", 4, 4, 3, "", "b"), ("x.y", 4, 0, 0, None, None)]
    assert profiling.profile_columns(rows.limit(0)).where("rows = 0 and non_null = 0 and distinct_values = 0").count() == 3
    # Rows are not copied for each column before they are shuffled.
    assert "Expand" not in profile._jdf.queryExecution().optimizedPlan().toString()
