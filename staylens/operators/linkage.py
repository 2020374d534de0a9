"""Linkage of stays to the original unit records they were built from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import trimmed
from .components import linked_groups, written


def unit_records(tra: DataFrame) -> DataFrame:
    """One row per stay and unit record: ``(finess, cle_rsa, nas, rang, rum, n_stays)``.

    ``rang`` is the record's place in the stay, from 1.  ``n_stays`` counts the facility's stays that claim
    the record: more than one is a fault of the delivery.  Copies count once; NULL and blank numbers are none.
    """
    rows = tra.distinct().select("finess", "cle_rsa", "nas", F.posexplode("rum").alias("at", "rum")).where(
        trimmed("rum") != "")
    claims = rows.groupBy("finess", "rum").agg(F.count_distinct("cle_rsa").alias("n_stays"))
    return rows.join(claims, ["finess", "rum"]).select(
        "finess", "cle_rsa", "nas", (F.col("at") + 1).alias("rang"), "rum", "n_stays")


def _stays(tra: DataFrame, delivery: str) -> DataFrame:
    """The stays of a delivery that have unit records, each row with its own."""
    return tra.select(F.lit(delivery).alias("livraison"), "finess", "cle_rsa",
                      F.filter("rum", lambda r: trimmed(r) != "").alias("records")).where(F.size("records") > 0)


def compare_deliveries(before: DataFrame, after: DataFrame) -> DataFrame:
    """What became of each stay from one delivery of linkage records to the next.

    Stay numbers may change between deliveries, so stays are followed by their unit records: those of a facility that
    share records, directly or through others, form a group, named by its smallest record.  One row per delivery
    (``avant`` or ``apres``) and stay with records: its group, the group's stays in each delivery, what happened
    (``supprime``, ``nouveau``, ``inchange``, ``modifie``, ``fusion``, ``scission`` or ``mixte``) and in ``partages``
    the records that other stays of the same delivery and facility list too.

    A stay belongs to its smallest record.  Only records whose stays belong to different ones link groups, so
    stays that stay as they are take no part in the search for linked groups.
    """
    stay = ["livraison", "finess", "cle_rsa"]
    stays = written(_stays(before, "avant").unionByName(_stays(after, "apres")).groupBy(*stay).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("records")))).alias("records")))

    same_record = Window.partitionBy("finess", "rum")
    claims = lambda delivery: F.count_if(F.col("livraison") == delivery).over(same_record)
    listed = stays.select(*stay, F.col("records")[0].alias("first"), F.explode("records").alias("rum")).select(
        "*", F.min("first").over(same_record).alias("smallest"), claims("avant").alias("avant"), claims("apres").alias("apres"))
    claimed = F.when(F.col("livraison") == "avant", F.col("avant")).otherwise(F.col("apres")) > 1
    shared = written(listed.select(*stay, "first", "smallest", "rum", claimed.alias("claimed")).where("claimed OR first <> smallest"))

    record = lambda c: F.struct("finess", F.col(c).alias("rum"))
    groups = linked_groups(shared.where("first <> smallest").select(record("first").alias("a"), record("smallest").alias("b")))
    partages = shared.where("claimed").groupBy(*stay).agg(F.array_sort(F.collect_set("rum")).alias("partages"))
    stays = (stays.withColumn("first", F.struct("finess", F.col("records")[0].alias("rum")))
             .join(groups, F.col("first") == F.col("node"), "left").withColumn("group", F.coalesce("smallest", "first")))

    counts = stays.groupBy("group").agg(
        F.count_if(F.col("livraison") == "avant").alias("n_avant"), F.count_if(F.col("livraison") == "apres").alias("n_apres"),
        (F.min("records") == F.max("records")).alias("same"))
    was, now = F.col("n_avant"), F.col("n_apres")
    kind = (F.when(now == 0, "supprime").when(was == 0, "nouveau")
            .when((was == 1) & (now == 1), F.when(F.col("same"), "inchange").otherwise("modifie"))
            .when(now == 1, "fusion").when(was == 1, "scission").otherwise("mixte"))
    return stays.join(counts, "group").join(partages, stay, "left").select(
        *stay, F.col("group.rum").alias("groupe"), "n_avant", "n_apres", kind.alias("nature"),
        F.coalesce("partages", F.array().cast("array<string>")).alias("partages"))
