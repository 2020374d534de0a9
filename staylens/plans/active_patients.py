"""Distinct patients by month, year to date and twelve months, from stored months.

Distinct counts of single months can't be added up, since a patient may come back.  So each month is stored as
its distinct patients per facility.  Longer periods are counted from these rows, and adding a month reads the
stays of that month alone.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.billing import latest_billing
from ..operators.stays import unique_stays
from ..session import work_dir
from ..sources.schemas import STAY_KEY
from ..sources.tables import read_table
from .merge import read_or_none

MONTH = ["ansor", "moissor"]
STORE_SCHEMA = "finess string, cle_chainage string, ansor string, moissor string"
EVERYWHERE = "TOUS"  # the scope of all facilities together


def add_months(rsa: DataFrame, ano: DataFrame, store: str, again: Iterable[tuple[str, str]] = ()) -> None:
    """Store the patients of each discharge month of ``rsa`` that ``store`` lacks.

    ``again`` lists months ``(ansor, moissor)`` to replace, such as those with late or corrected billing records.
    Errors, stays without a valid return code or linkage key, and stays without a proper month don't count.
    """
    stored = read_or_none(rsa.sparkSession, store, STORE_SCHEMA)
    known = [] if stored is None else [tuple(r) for r in stored.select(*MONTH).distinct().collect()]
    skip = reduce(lambda a, b: a | b, [(F.col("ansor") == y) & (F.col("moissor") == m)
                                       for y, m in sorted(set(known) - set(again))], F.lit(False))
    dated = F.col("ansor").rlike(r"\A[0-9]{4}\z") & F.col("moissor").isin([f"{m:02}" for m in range(1, 13)])
    stays = unique_stays(rsa, MONTH, where=(F.col("rsacmd") != "90") & dated & ~skip)
    records = ano.join(stays.select(*STAY_KEY), STAY_KEY, "left_semi") if known else ano
    linked = latest_billing(records).where((F.col("code_retour") == "0") & F.col("cle_chainage").rlike(r"\S"))
    patients = stays.join(linked, STAY_KEY).select("finess", "cle_chainage", *MONTH).distinct()
    (patients.hint("rebalance", *MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*MONTH).parquet(store))


def count_patients(months: DataFrame) -> DataFrame:
    """Distinct patients per scope and month, from stored months ``(finess, cle_chainage, ansor, moissor)``.

    A patient's month adds one to the twelve months from then on, until the patient comes back or a year has
    passed.  These steps are summed per scope and month, and running sums over the months give the counts.
    """
    month = F.col("ansor").cast("int") * 12 + F.col("moissor").cast("int") - 1
    seen = months.select(F.explode(F.array("finess", F.lit(EVERYWHERE))).alias("scope"), "cle_chainage",
                         month.alias("month")).distinct()
    by_month = Window.partitionBy("scope", "cle_chainage").orderBy("month")
    seen = seen.withColumns({"last": F.lag("month").over(by_month), "next": F.lead("month").over(by_month)})
    year = lambda m: F.floor(F.col(m) / 12)
    first = F.col("last").isNull()
    step = lambda at, here, in_12, in_year, new: F.struct(
        at.alias("month"), F.lit(here).alias("here"), F.lit(in_12).alias("in_12"),
        in_year.cast("int").alias("in_year"), new.cast("int").alias("new"))
    steps = seen.select("scope", F.inline(F.array(
        step(F.col("month"), 1, 1, first | (year("last") < year("month")), first),
        step(F.least(F.col("month") + 12, "next"), 0, -1, F.lit(0), F.lit(0)))))
    sums = steps.groupBy("scope", "month").agg(*[F.sum(c).alias(c) for c in ("here", "in_12", "in_year", "new")])
    so_far = Window.partitionBy("scope").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    this_year = Window.partitionBy("scope", year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return sums.select(
        F.col("scope").alias("finess"), F.lpad(year("month").cast("string"), 4, "0").alias("ansor"),
        F.lpad((F.col("month") % 12 + 1).cast("string"), 2, "0").alias("moissor"), F.col("here").alias("n_mois"),
        F.sum("in_year").over(this_year).alias("n_annee"), F.sum("in_12").over(so_far).alias("n_12mois"),
        F.col("new").alias("n_nouveaux")).where("n_mois > 0")


def active_patients(spark: SparkSession, root: str) -> DataFrame:
    """Store the patients of every month, then count them by month, year to date and twelve months."""
    store = work_dir(spark, "patient_months")
    add_months(read_table(spark, root, "rsa"), read_table(spark, root, "ano"), store)
    return count_patients(spark.read.schema(STORE_SCHEMA).parquet(store))
