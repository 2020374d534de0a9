"""Writing job outputs.

Tables are written as Parquet.  A partitioned write first clusters rows by
the partition columns with a ``rebalance`` hint: each task then writes few
partition folders, and adaptive execution splits a skewed partition (one
facility holding a third of the rows) over several tasks and files instead of
one.  Tables are read back with their own schema, so partition columns keep
their string type (``finess`` stays ``'010000017'``, not a number).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` to ``path`` and return the written table, columns in ``df``'s order."""
    parts = list(partition_by)
    writer = (df.hint("rebalance", *parts) if parts else df).write.mode(mode)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
    return read_written(df.sparkSession, path, df)


def read_written(spark, path: str, like: DataFrame) -> DataFrame:
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)
