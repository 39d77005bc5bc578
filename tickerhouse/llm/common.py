"""What the corpus operators share: the text table, Arrow steps and written intermediates."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from tickerhouse.session import new_run_dir

# Rows per Arrow batch: texts can be very long, so a batch holds few of them.
BATCH_ROWS = "400"

# One word, for every operator that counts or hashes words: a run of anything but
# the ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A corpus table of the input folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared folder, read back.

    Cuts the lineage: later steps read the table, whichever executors have been lost.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, columns: list[str], schema: T.StructType,
                start: Callable[[], Callable[..., dict]]) -> DataFrame:
    """Run a Python function over Arrow batches of some columns.

    ``start`` is called once per task and returns the function that turns the
    columns' Python lists into a dict of output columns.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = None
        for batch in batches:
            step = step or start()
            made = step(*(column.to_pylist() for column in batch.columns))
            yield pa.RecordBatch.from_arrays([pa.array(made[f.name], f.type) for f in arrow], schema=arrow)

    return df.select(*columns).mapInArrow(run, schema)


def fold(key: str = "doc_id", folds: int = 5):
    """The evaluation fold of a row: crc32 of its key as text, modulo ``folds``; a null key is fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def with_columns(df: DataFrame, columns: list[str], made: str, start: Callable[[], Callable[..., dict]]) -> DataFrame:
    """``df`` and the new columns ``made`` (a DDL string), computed from some of its columns as in ``map_batches``.

    Columns of ``df`` that have the name of a new one are replaced.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    new = T.StructType.fromDDL(made)
    df = df.drop(*(name for name in new.names if name not in columns))
    schema = T.StructType([*df.schema, *new])
    arrow, places = to_arrow_schema(new), [df.columns.index(c) for c in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = None
        for batch in batches:
            step = step or start()
            found = step(*(batch.column(i).to_pylist() for i in places))
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(found[f.name], f.type) for f in arrow)],
                                             names=schema.names)

    return df.mapInArrow(run, schema)


def column_function(spark: SparkSession, kind: str, step: Callable[..., list]) -> Callable[..., Column]:
    """A function of columns, computed by ``step`` from lists of their values in Python.

    Only these columns go to Python, and one worker computes all such functions that do not
    need each other's results. So a task has fewer workers, and less memory, than with a ``with_columns`` for each.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    arrow = to_arrow_type(T.DataType.fromDDL(kind))

    def run(*columns: pa.Array) -> pa.Array:
        return pa.array(step(*(column.to_pylist() for column in columns)), arrow)

    return F.arrow_udf(run, kind)
