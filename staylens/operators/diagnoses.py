"""Positioned diagnoses of stays: principal (1), related (2) and associated (5).

The principal and related diagnoses live on the stay row, the associated
ones in the ``das`` table.  A NULL or empty code gives no row; codes are kept
exactly as delivered; a diagnosis repeated at one position counts once;
associated diagnoses of stays absent from the stay table are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import STAY_KEY

PRINCIPAL, RELATED, ASSOCIATED = 1, 2, 5


def _present(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def positioned_diagnoses(stays: DataFrame, das: DataFrame) -> DataFrame:
    """``(finess, cle_rsa, position, diag)`` for ``stays`` (which carry ``dp`` and ``dr``).

    ``stays`` must hold one row per stay.  The associated diagnoses are
    semi-joined to those stays on the key, so only their rows are kept.
    """
    def on_stay(col_name: str, pos: int) -> DataFrame:
        return stays.where(_present(col_name)).select(
            *STAY_KEY, F.lit(pos).cast("int").alias("position"), F.col(col_name).alias("diag"))

    associated = (das.where(_present("diag"))
                  .join(stays.select(*STAY_KEY), STAY_KEY, "left_semi")
                  .select(*STAY_KEY, F.lit(ASSOCIATED).cast("int").alias("position"), "diag"))
    return (on_stay("dp", PRINCIPAL).unionByName(on_stay("dr", RELATED))
            .unionByName(associated).distinct())
