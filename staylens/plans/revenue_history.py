"""Each facility's revenue month by month, kept up to date while billing records arrive.

The state of a month values every stay by the records received until its end.  A store keeps

* ``stays/version=<v>/`` for the stays that update ``v`` concerned: their latest record of each month, and what
  that month changed;
* ``months/version=<v>/`` what update ``v`` changed in each facility's months.

An update reads the earlier rows of its own stays, prices these stays alone, and writes the difference to
what they had contributed.  Records may therefore come in any order and more than once.  The history adds up
``months``, a few rows per facility and update.  An update counts once its ``months`` are written: one that was
stopped before leaves the history as it was, and is run again.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.stays import by_stay
from ..operators.valuation import TOTAL, revenue_once_billed
from ..session import work_dir
from ..sources.schemas import STAY_KEY
from ..sources.tables import read_table
from .merge import read_or_none

CHANGES = ["n_sejours", "n_gagnes", "n_perdus", "ecart"]
CHANGES_SCHEMA = "n_sejours long, n_gagnes long, n_perdus long, ecart decimal(24,2), version int"
STAYS_SCHEMA = f"finess string, cle_rsa string, mois string, last struct<recu_le: timestamp_ntz, factam: string>, {CHANGES_SCHEMA}"
MONTHS_SCHEMA = f"finess string, mois string, {CHANGES_SCHEMA}"


def _versions(log: DataFrame | None) -> list[int]:
    """The updates in ``log``: one number each."""
    return [] if log is None else [r.version for r in log.select("version").distinct().collect()]


def _changes(months: DataFrame, prices: DataFrame) -> DataFrame:
    """What each month with records changed for its stay; nothing for stays without a price row."""
    by_month = Window.partitionBy(*STAY_KEY).orderBy("mois")
    billable = F.max("last").over(by_month.rowsBetween(Window.unboundedPreceding, 0))["factam"] == "1"
    rows = (months.join(prices.select(*STAY_KEY, "status", "total"), STAY_KEY, "left")
            .withColumn("valued", F.coalesce(billable & (F.col("status") == "valued"), F.lit(False)))
            .withColumn("was", F.lag("valued", 1, False).over(by_month)))
    gained, lost = (F.col("valued") & ~F.col("was")).cast("long"), (F.col("was") & ~F.col("valued")).cast("long")
    return rows.select(
        *STAY_KEY, "mois", "last", F.col("status").isNotNull().cast("long").alias("n_sejours"),
        gained.alias("n_gagnes"), lost.alias("n_perdus"),
        F.coalesce((gained - lost) * F.col("total"), F.lit(0)).cast(TOTAL).alias("ecart"))


def update_revenue_history(records: DataFrame, rsa: DataFrame, tariffs: Sequence[DataFrame], store: str) -> None:
    """Add newly received billing ``records`` to ``store``, pricing only the stays that they concern.

    ``tariffs`` are the three tables ``tarifs_ghs``, ``tarifs_supp`` and ``tarifs_exb``.  Records of stays that
    are not in ``rsa`` count from the next update that concerns them after their delivery.
    """
    spark = records.sparkSession
    stays_path, months_path = os.path.join(store, "stays"), os.path.join(store, "months")
    log, done = read_or_none(spark, stays_path, STAYS_SCHEMA), _versions(read_or_none(spark, months_path, MONTHS_SCHEMA))
    version = max([*_versions(log), *done], default=-1) + 1
    log = spark.createDataFrame([], STAYS_SCHEMA) if log is None else log

    received = records.where("recu_le IS NOT NULL").select(
        *STAY_KEY, F.date_format("recu_le", "yyyy-MM").alias("mois"), F.struct("recu_le", "factam").alias("last"))
    largest = max(received.count(), rsa.count())
    concerned = by_stay(received.select(*STAY_KEY), largest).distinct()
    newest = F.max("version").over(Window.partitionBy(*STAY_KEY))
    stored = (log.where(F.col("version").isin(done)).join(concerned, STAY_KEY, "left_semi")
              .withColumn("newest", newest).where("version = newest"))
    months = by_stay(received.unionByName(stored.select(*received.columns)), largest).groupBy(*STAY_KEY, "mois").agg(
        F.max("last").alias("last"))
    prices = revenue_once_billed(by_stay(rsa, largest).join(concerned, STAY_KEY, "left_semi"), *tariffs)
    written = os.path.join(stays_path, f"version={version}")
    _changes(months, prices).write.parquet(written)

    taken_back = stored.select("finess", "mois", *[(-F.col(c)).alias(c) for c in CHANGES])
    now = spark.read.schema(STAYS_SCHEMA).parquet(written).select(*taken_back.columns)
    (now.unionByName(taken_back).groupBy("finess", "mois").agg(*[F.sum(c).alias(c) for c in CHANGES])
     .withColumn("ecart", F.col("ecart").cast(TOTAL)).write.parquet(os.path.join(months_path, f"version={version}")))


def read_revenue_history(spark: SparkSession, store: str) -> DataFrame:
    """Per facility and month with records: valued stays, their total, and what changed since the row before."""
    changes = spark.read.schema(MONTHS_SCHEMA).parquet(os.path.join(store, "months"))
    months = changes.groupBy("finess", "mois").agg(*[F.sum(c).alias(c) for c in CHANGES]).where("n_sejours > 0")
    so_far = Window.partitionBy("finess").orderBy("mois").rowsBetween(Window.unboundedPreceding, 0)
    return months.select(
        "finess", "mois", F.sum(F.col("n_gagnes") - F.col("n_perdus")).over(so_far).alias("n"),
        F.sum("ecart").over(so_far).cast(TOTAL).alias("total"), "n_gagnes", "n_perdus", F.col("ecart").cast(TOTAL).alias("ecart"))


def revenue_history(spark: SparkSession, root: str) -> DataFrame:
    """The history of all records: those before the newest month, then an update with that month's."""
    store = work_dir(spark, "revenue_history")
    ano, rsa = read_table(spark, root, "ano"), read_table(spark, root, "rsa")
    tariffs = [read_table(spark, root, t) for t in ("tarifs_ghs", "tarifs_supp", "tarifs_exb")]
    newest = ano.agg(F.date_trunc("month", F.max("recu_le")).cast("timestamp_ntz")).first()[0]
    for records in (ano.where(F.col("recu_le") < F.lit(newest)), ano.where(F.col("recu_le") >= F.lit(newest))):
        update_revenue_history(records, rsa, tariffs, store)
    return read_revenue_history(spark, store)
