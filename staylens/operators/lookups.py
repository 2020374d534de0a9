"""Lookup tables (tariffs, supplements, procedure labels, case-group groupings)
and the size-checked broadcast used to join them to fact tables.

Lookups are nomenclatures whose size does not grow with activity, but the
library cannot assume what a user loads.  ``checked_broadcast`` counts the
rows first and hints a broadcast only below a bound; above it the join stays
a regular shuffle join that Spark (and AQE at run time) plans by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

# A broadcast lookup is copied to every executor: keep it well under the
# executor memory.  A nomenclature row is about 100-700 bytes.
BROADCAST_MAX_ROWS = 500_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      source: DataFrame | None = None, fanout: int = 1) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged.

    When ``df`` is derived from a raw lookup ``source`` with at most
    ``fanout`` output rows per input row, the bound ``count(source) * fanout``
    is checked instead: a Parquet count is answered from file footers, while
    counting ``df`` would run its whole plan.
    """
    n = (source.count() * fanout) if source is not None else df.count()
    return F.broadcast(df) if n <= max_rows else df


# Names under which the lookups are known, their table and their unique key.
LOOKUPS = {
    "tarifs_ghs": ("tarifs_ghs", ["ghs", "anseqta", "seq"]),
    "tarifs_supp": ("tarifs_supp", ["anseqta"]),
    "ccam_labels": ("ccam_labels", ["code"]),
    "ghm_groups": ("ghm_groups", ["ghm", "anseqta"]),
}


def lookup_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load the named lookup with its declared schema, one row per key.

    Repeated rows of a key are copies in these tables, so keeping one per key
    removes the fan-out they would cause in a join.
    """
    if name not in LOOKUPS:
        raise KeyError(f"unknown lookup {name!r}; known: {sorted(LOOKUPS)}")
    table, key = LOOKUPS[name]
    return read_table(spark, root, table).dropDuplicates(key)
