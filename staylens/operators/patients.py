"""Patients followed across facilities by their linkage key: readmissions and care episodes.

Counting pairs of stays of one patient would grow with the square of a patient's stays.  Instead
the stays of each patient and day are reduced to one row, and windows run over those days.  A
patient has at most one row per day in a window, whatever the number of stays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.schemas import STAY_KEY
from .billing import latest_billing
from .stays import unique_stays
from .valuation import TOTAL


def followed_stays(rsa: DataFrame, ano: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Stays that can be followed: ``(finess, cle_rsa, *columns, cle_chainage, dt_entree, dt_sortie)``.

    These are neither sessions nor errors and have a valid return code, a linkage key and a
    discharge date in their latest billing record.
    """
    stays = unique_stays(rsa, columns, where=~F.col("rsacmd").isin("28", "90"))
    linked = latest_billing(ano).where(
        (F.col("code_retour") == "0") & F.col("cle_chainage").rlike(r"\S") & F.col("dt_sortie").isNotNull())
    return stays.join(linked.select(*STAY_KEY, "cle_chainage", "dt_entree", "dt_sortie"), STAY_KEY)


def readmissions(stays: DataFrame, days: int = 30) -> DataFrame:
    """``(finess, cle_rsa, readmitted, elsewhere)`` for each of ``stays``, as ``followed_stays`` gives them.

    A readmission is another of these stays of the same patient, in any facility, admitted 1 to
    ``days`` days after the discharge; ``elsewhere`` tells whether one was in another facility.
    ``stays`` has one row per stay, so that admissions can be counted instead of compared.
    """
    counted = stays.select(*STAY_KEY, F.col("cle_chainage").alias("patient"),
                           F.unix_date("dt_entree").alias("entered"), F.unix_date("dt_sortie").alias("left"))

    # Each stay gives the days of its admission and of its discharge; only the first has an admission to count.
    admission = F.struct(F.col("entered").alias("day"), F.lit(1).alias("admitted"), F.col("finess").alias("facility"))
    discharge = F.struct(F.col("left").alias("day"), F.lit(0).alias("admitted"), F.lit(None).cast("string").alias("facility"))
    by_day = (counted.select("patient", F.inline(F.array(admission, discharge))).where("day IS NOT NULL")
              .groupBy("patient", "day").agg(F.sum("admitted").alias("admitted"), F.min("facility").alias("first"),
                                             F.max("facility").alias("last")))
    soon = f"over (partition by patient order by day range between 1 following and {int(days)} following)"
    back = by_day.select("patient", F.col("day").alias("left"), F.expr(f"sum(admitted) {soon}").alias("admitted"),
                         F.expr(f"min(first) {soon}").alias("first"), F.expr(f"max(last) {soon}").alias("last"))

    # Most discharges have no admission soon after, so only the others are looked up.
    found = counted.join(back.where("admitted > 0"), ["patient", "left"], "left")
    itself = F.coalesce((F.col("entered") - F.col("left")).between(1, int(days)), F.lit(False)).cast("int")
    elsewhere = (F.col("first") != F.col("finess")) | (F.col("last") != F.col("finess"))
    return found.select(*STAY_KEY, F.coalesce(F.col("admitted") > itself, F.lit(False)).alias("readmitted"),
                        F.coalesce(elsewhere, F.lit(False)).alias("elsewhere"))


def patient_readmissions(rsa: DataFrame, ano: DataFrame, days: int = 30) -> DataFrame:
    """Per facility, followed stays and those with a readmission within ``days`` days."""
    return readmissions(followed_stays(rsa, ano), days).groupBy("finess").agg(
        F.count("*").alias("n"), F.count_if("readmitted").alias("n_readmis"), F.count_if("elsewhere").alias("n_ailleurs"),
    ).withColumn("taux", F.col("n_readmis") / F.col("n"))


def care_episodes(stays: DataFrame, revenue: DataFrame, days: int = 1) -> DataFrame:
    """Each patient's adjoining stays joined into episodes, transfers between facilities included.

    ``stays`` are those of ``followed_stays``; stays that end before they begin are left out.  Two stays adjoin
    if neither begins more than ``days`` days after the other's end, and an episode holds all that adjoin
    directly or through others.  ``total`` adds up the stays' ``total`` in ``revenue``.

    Stays that begin on one day always adjoin, so the window runs over a patient's days of entry.
    """
    dated = stays.where("dt_entree <= dt_sortie").join(revenue.select(*STAY_KEY, "total"), STAY_KEY, "left")
    entries = dated.groupBy("cle_chainage", "dt_entree").agg(
        F.max("dt_sortie").alias("fin"), F.count("*").alias("n"), F.collect_set("finess").alias("finess"),
        F.sum("total").alias("total"))
    by_entry = Window.partitionBy("cle_chainage").orderBy("dt_entree")
    left = F.max("fin").over(by_entry.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.date_diff("dt_entree", left) <= int(days), 0).otherwise(1)
    numbered = entries.withColumn("apart", apart).withColumn("episode", F.sum("apart").over(by_entry))
    return numbered.groupBy("cle_chainage", "episode").agg(
        F.min("dt_entree").alias("debut"), F.max("fin").alias("fin"), F.sum("n").alias("n_sejours"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("finess")))).alias("etablissements"),
        F.coalesce(F.sum("total"), F.lit(0)).cast(TOTAL).alias("total")).drop("episode")
