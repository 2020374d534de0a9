"""One row per stay.

Extracts re-deliver stays, so the raw stay table holds exact copies.  A stay
is named by ``(finess, cle_rsa)``: ``cle_rsa`` restarts in every facility.
In a delivered table, rows sharing that key are copies of each other (the
ingest job quarantines keys whose rows disagree), so the distinct rows of the
key plus the columns a report reads are exactly one row per stay.

``distinct`` over those columns plans as a hash aggregate with a map-side
partial step: copies collapse before the shuffle, and only the columns the
report reads are shuffled.  (A key-only ``dropDuplicates`` would keep the
other columns with ``first``, whose string buffers force a sort-based
aggregate on both sides of the shuffle.)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import STAY_KEY

# Rows of one table that a task sorts or groups at once; a wide one takes up to 4 KB over all steps.
ROWS_PER_TASK = 250_000


def unique_stays(rsa: DataFrame, columns: Sequence[str] | None = None,
                 where: Column | None = None) -> DataFrame:
    """Stays of ``rsa`` with copies counted once.

    ``where`` filters rows before the shuffle (copies agree on every column,
    so filtering first is equivalent and cheaper) and ``columns`` limits the
    carried columns.  The deduplication is a hash aggregate with a map-side
    partial step, so a stay copied many times collapses before the shuffle.
    """
    df = rsa if where is None else rsa.where(where)
    keep = list(STAY_KEY) + [c for c in (columns if columns is not None else rsa.columns)
                             if c not in STAY_KEY]
    return df.select(*keep).distinct()


def by_stay(df: DataFrame, rows: int) -> DataFrame:
    """``df`` partitioned by stay key, where the largest of the tables to be joined has ``rows`` rows.

    Adaptive execution merges partitions by their compressed size, a small part of what their rows take in memory.
    Large tables therefore get a fixed number of partitions, so that a task's memory stays the same as they grow.
    """
    spark = df.sparkSession
    parts = -(-rows // ROWS_PER_TASK)
    if parts <= spark.sparkContext.defaultParallelism:
        return df.repartition(*STAY_KEY)
    return df.repartition(max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))), *STAY_KEY)


def stay_keys(rsa: DataFrame) -> DataFrame:
    """Distinct stay keys of ``rsa``."""
    return rsa.select(*STAY_KEY).distinct()


def row_hash(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """A 64-bit fingerprint of the whole row, NULLs told apart from values.

    Used to detect stays whose rows disagree without a second shuffle: rows
    of one key are copies exactly when the minimum and maximum fingerprints
    agree.
    """
    cols = list(columns or df.columns)
    return F.xxhash64(*[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols])
