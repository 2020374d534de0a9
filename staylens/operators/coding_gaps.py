"""Chronic conditions recorded in a patient's earlier stays but missing in a later one.

A chronic condition does not go away, so a later stay without it was probably coded incompletely.
Earlier diagnoses are reduced to one row per patient, condition and day of discharge, and a window
over those days answers for each day of entry: stays of one patient are never paired.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import STAY_KEY
from .components import written
from .diagnoses import positioned_diagnoses

# Type 1 and 2 diabetes, obesity, hypertension, chronic obstructive lung disease, chronic kidney disease.
CHRONIC = ("E10", "E11", "E66", "I10", "J44", "N18")


def coding_gaps(stays: DataFrame, das: DataFrame, prefixes: Sequence[str] = CHRONIC, days: int = 365) -> DataFrame:
    """One row per stay and code prefix that only the patient's earlier stays have.

    ``stays`` are those of ``patients.followed_stays`` with ``dp`` and ``dr``.  An earlier stay, in any facility,
    ended 1 to ``days`` days before the entry.  ``n_sejours`` counts the earlier stays with such a diagnosis,
    ``derniere_sortie`` is the latest end among them and ``diags`` their distinct codes.
    """
    stays = written(stays)
    wanted = F.array(*map(F.lit, dict.fromkeys(prefixes)))
    coded = positioned_diagnoses(stays.select(*STAY_KEY, "dp", "dr"), das).select(
        *STAY_KEY, "diag", F.explode(F.filter(wanted, lambda p: F.col("diag").startswith(p))).alias("prefixe"))
    coded = coded.groupBy(*STAY_KEY, "prefixe").agg(F.collect_set("diag").alias("diags"))
    own = coded.groupBy(*STAY_KEY).agg(F.map_from_entries(F.collect_list(F.struct("prefixe", "diags"))).alias("own"))
    known = written(stays.select(*STAY_KEY, "cle_chainage", "dt_entree", "dt_sortie").join(own, STAY_KEY, "left"))

    ended = known.select("cle_chainage", F.unix_date("dt_sortie").alias("day"), F.explode("own").alias("prefixe", "diags"))
    ended = ended.groupBy("cle_chainage", "prefixe", "day").agg(
        F.count("*").alias("n"), F.array_distinct(F.flatten(F.collect_list("diags"))).alias("diags"))
    conditions = ended.groupBy("cle_chainage").agg(F.collect_set("prefixe").alias("conditions"))
    missing = F.array_except("conditions", F.coalesce(F.map_keys("own"), F.array().cast("array<string>")))
    asked = known.join(conditions, "cle_chainage").select(
        *STAY_KEY, "cle_chainage", F.unix_date("dt_entree").alias("day"), F.explode(missing).alias("prefixe"))

    timeline = ended.withColumn("ended", F.col("day")).unionByName(
        asked.select("cle_chainage", "prefixe", "day").distinct(), allowMissingColumns=True)
    before = (f"over (partition by cle_chainage, prefixe order by day "
              f"range between {int(days)} preceding and 1 preceding)")
    earlier = timeline.select(
        "cle_chainage", "prefixe", "day", F.col("ended").isNull().alias("question"),
        F.expr(f"sum(n) {before}").alias("n_sejours"), F.expr(f"max(ended) {before}").alias("last"),
        F.expr(f"collect_list(diags) {before}").alias("diags")).where("question and n_sejours > 0")
    return asked.join(earlier, ["cle_chainage", "prefixe", "day"]).select(
        *STAY_KEY, "prefixe", "n_sejours", F.date_from_unix_date("last").alias("derniere_sortie"),
        F.array_sort(F.array_distinct(F.flatten("diags"))).alias("diags"))
