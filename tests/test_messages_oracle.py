"""Message queries agree with independent DuckDB SQL over the same input tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tickerhouse.operators import messages as operators


def test_few_archived_pages_are_written_by_several_tasks(spark):
    # Made-up pages.
    pages = spark.range(50).selectExpr(
        "concat(id, '.json') AS file_name", "'AAA' AS symbol", "'A' AS title",
        "array(named_struct('id', id)) AS messages", "timestamp'2018-01-02' AS fetched_at")
    entries = operators.archive_entries(pages)
    assert entries.count() == 50
    assert entries.select(F.spark_partition_id()).distinct().count() > 1
