"""Billing and linkage records (the ``ano`` file): latest record per stay.

Records are re-sent when a facility corrects them, and copies occur.  The
latest record of a stay is the one received last (``recu_le``); records
received at the same instant are ordered by ``factam``, ``code_retour`` and
``cle_chainage`` in binary order, the greatest winning.  ``n_envois`` counts
the distinct records of the stay.

Plan: whole records are first made distinct, a hash aggregate whose
map-side partial step collapses copies before the shuffle; then one grouped
aggregate on the stay key takes the winner, the ``max`` of a struct whose
fields are the ordering columns followed by the rest of the record, and
counts the distinct records.  Raw rows therefore pass through a hash
aggregate rather than a sort; only distinct records are sorted for the
struct ``max``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import STAY_KEY

ORDER_FIELDS = ["recu_le", "factam", "code_retour", "cle_chainage"]
OTHER_FIELDS = ["dt_entree", "dt_sortie"]
OUTPUT = ["finess", "cle_rsa", "cle_chainage", "factam", "code_retour", "dt_entree",
          "dt_sortie", "recu_le", "n_envois"]


def winner_struct() -> Column:
    """The record as a struct that orders records by recency, then tie-breakers."""
    return F.struct(*[F.col(c) for c in ORDER_FIELDS + OTHER_FIELDS])



def latest_billing(ano: DataFrame) -> DataFrame:
    """One row per stay present in ``ano``: its latest record and ``n_envois``."""
    agg = ano.distinct().groupBy(*STAY_KEY).agg(
        F.max(winner_struct()).alias("w"),
        F.count(F.lit(1)).alias("n_envois"))
    return agg.select(*STAY_KEY, *[F.col(f"w.{c}").alias(c) for c in
                                   ["cle_chainage", "factam", "code_retour", "dt_entree",
                                    "dt_sortie", "recu_le"]], "n_envois").select(*OUTPUT)
