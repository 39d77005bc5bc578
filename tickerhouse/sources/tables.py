"""Read the raw input tables of the workload from a folder of Parquet files.

Each input ``name`` lives at ``<root>/<name>.parquet`` and is read with its declared
schema, so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerhouse import schemas


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw input table with its declared schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Inputs:
    """Lazy accessors for the raw inputs under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.INPUTS:
            return read_input(self.spark, self.root, name)
        raise AttributeError(name)


def scan_table(spark: SparkSession, source: str, columns: list[str] | None = None,
               jdbc: dict[str, str] | None = None, partition_column: str | None = None,
               bounds: tuple[int, int] | None = None, num_partitions: int = 64) -> DataFrame:
    """Read selected columns of a table: a catalog table, a Parquet path, or a JDBC table.

    A JDBC read is split into ``num_partitions`` parallel range queries over a
    numeric ``partition_column`` between ``bounds``, so no single connection pulls
    the whole table.
    """
    if jdbc is not None:
        reader = spark.read.format("jdbc").options(**jdbc).option("dbtable", source)
        if partition_column is not None and bounds is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", str(bounds[0])).option("upperBound", str(bounds[1]))
                      .option("numPartitions", str(num_partitions)))
        df = reader.load()
    elif "/" in source or source.endswith(".parquet"):
        df = spark.read.parquet(source)
    else:
        df = spark.table(source)
    return df.select(*columns) if columns else df
