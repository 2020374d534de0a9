"""Reading a folder's tables and staging intermediate ones on shared storage."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ..session import work_dir


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``, by any path Spark can read."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str, schema: str | None = None) -> DataFrame:
    """``df`` written as Parquet under the session's shared work folder and read back.

    ``schema`` reads it with other types that are stored alike, such as a vector as its parts.

    This cuts the lineage: a lost executor costs only its own running tasks, and
    values that are not stable when recomputed (row numbers, samples) are fixed.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema or df.schema).parquet(path)


def free_names(columns: Iterable[str], *wanted: str) -> list[str]:
    """``wanted`` column names, changed where they would clash with ``columns`` (case ignored)."""
    taken = {c.lower() for c in columns}
    out = []
    for name in wanted:
        while name.lower() in taken:
            name = f"{name}_"
        taken.add(name.lower())
        out.append(name)
    return out
