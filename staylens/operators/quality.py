"""Delivery-defect counts per facility and table: copies, orphans, conflicts, missing keys.

Per table, rows are clustered by stay key once; whole rows are then counted
by multiplicity, distinct rows are left-joined to the stay keys to find
orphans (rsa: counted per key to find conflicts), and the counts are summed
per facility.  Grouping by all columns or by the stay key and joining on it
all accept a partitioning on the stay key, so each table is shuffled once.
No key is hot: a stay has a bounded number of rows, whatever the facility's
size.
The per-table results are stacked into one report.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import STAY_KEY
from .stays import by_stay, stay_keys

CHILD_TABLES = ("rsa_um", "actes", "das", "med", "ano")


def _table_quality(name: str, df: DataFrame, keys: DataFrame | None, largest: int) -> DataFrame:
    counted = (by_stay(df, largest).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))
               .select(*STAY_KEY, "_rows", F.lit(1).alias("_distinct")))
    null_key = F.col("finess").isNull() | F.col("cle_rsa").isNull()
    if keys is None:
        counted = counted.groupBy(*STAY_KEY).agg(F.sum("_rows").alias("_rows"), F.sum("_distinct").alias("_distinct"))
        orphan = F.lit(False)
        conflict = ~null_key & (F.col("_distinct") >= 2)
    else:
        counted = counted.join(keys.withColumn("_known", F.lit(True)), STAY_KEY, "left")
        orphan = F.col("_known").isNull()
        conflict = F.lit(False)
    rows = F.col("_rows")
    return counted.groupBy("finess").agg(
        F.lit(name).alias("table_name"),
        F.sum(rows).cast("long").alias("n_rows"),
        F.sum(rows - F.col("_distinct")).cast("long").alias("n_copies"),
        F.coalesce(F.sum(F.when(orphan, rows)), F.lit(0)).cast("long").alias("n_orphans"),
        F.coalesce(F.sum(F.when(conflict, rows)), F.lit(0)).cast("long").alias("n_conflicts"),
        F.coalesce(F.sum(F.when(null_key, rows)), F.lit(0)).cast("long").alias("n_null_key"))


def extract_quality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (facility, table) present: rows, copies, orphans, conflicts, NULL keys.

    ``tables`` maps names to DataFrames and must hold ``rsa``; the others
    are checked against its stay keys.
    """
    rsa = tables["rsa"]
    largest = max(df.count() for df in tables.values())
    keys = stay_keys(by_stay(rsa, largest))
    parts = [_table_quality("rsa", rsa, None, largest)]
    parts += [_table_quality(n, df, keys, largest) for n, df in tables.items() if n != "rsa"]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("finess", "table_name", "n_rows", "n_copies", "n_orphans", "n_conflicts",
                      "n_null_key")
