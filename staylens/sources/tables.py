"""Table scans with declared schemas.

A store is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a single file or a partitioned directory).  Reading with
the declared schema keeps types stable across facilities and years; column
pruning and predicate pushdown reach the Parquet scan because every operator
downstream is a DataFrame expression.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .schemas import TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the store at ``root`` with its declared schema."""
    if name not in TABLES:
        raise KeyError(f"unknown table {name!r}; known: {sorted(TABLES)}")
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Store:
    """Lazy accessor for the tables of one store: ``Store(spark, root).rsa``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
