"""Stay-level and child-level frequency reports (e-PMSI tables 1.D.2.ME/S,
1.D.2.CMGS, 1.D.2.SUM, 1.Q.1.EG, 1.V.2.VMED and the label lookups).

All of them deduplicate stays once on the key, then aggregate with a
map-side partial step, so the shuffle after the first one carries only one
row per group and per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import SUPPLEMENT_UNIT_TYPES
from ..functions.exprs import count_true, in_set, paste_na
from ..sources.error_files import parse_error_lines
from .lookups import checked_broadcast
from .stays import unique_stays


def out_of_period(rsa: DataFrame, year: int = 2023) -> DataFrame:
    """Stays discharged outside the twelve months ``<year>01``..``<year>12``.

    The discharge period is ``ansor`` followed by ``moissor`` compared as
    exact strings; a missing part counts as outside.
    """
    periods = [f"{year}{m:02d}" for m in range(1, 13)]
    period = F.concat(F.col("ansor"), F.col("moissor"))
    return (unique_stays(rsa, ["ansor", "moissor", "annee", "mois"],
                         where=~in_set(period, periods))
            .select("finess", "cle_rsa", "ansor", "moissor", "annee", "mois"))


def _mode_counts(rsa: DataFrame, name: str, first: str, second: str, by: Sequence[str]) -> DataFrame:
    stays = unique_stays(rsa, [*by, first, second], where=F.col("rsacmd") != "90")
    return (stays.groupBy(*by, paste_na(first, second).alias(name))
            .agg(F.count(F.lit(1)).alias("n")))


def entry_modes(rsa: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Stays outside major category 90 by entry mode and origin (``mep``), and ``by`` columns."""
    return _mode_counts(rsa, "mep", "echpmsi", "prov", by)


def exit_modes(rsa: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Stays outside major category 90 by exit mode and destination (``msd``), and ``by`` columns."""
    return _mode_counts(rsa, "msd", "schpmsi", "dest", by)


def entry_mode_shares(rsa: DataFrame) -> DataFrame:
    """Entry mode crossed with ``cdpu``: stays ``n`` and share ``p`` of the grand total.

    The share's denominator is a window over the whole aggregated table,
    which is one row per observed (mode, code) pair: its size is bounded by
    the code lists, not by the number of stays.
    """
    stays = unique_stays(rsa, ["echpmsi", "prov", "cdpu"], where=F.col("rsacmd") != "90")
    counts = (stays.groupBy(paste_na("echpmsi", "prov").alias("mep"), "cdpu")
              .agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy())
    return counts.withColumn("p", (F.col("n") / total).cast("double"))


def _case_mix_aggs():
    duree = F.col("duree")
    return [F.count(F.lit(1)).alias("n"),
            F.avg(F.when(duree > 0, duree)).cast("double").alias("dms"),
            count_true(duree == 0).alias("n0")]


def case_mix(rsa: DataFrame) -> DataFrame:
    """Table 1.D.2.CMGS: per (tariff year, case group) stays, mean positive stay, zero-night stays.

    ``dms`` is NULL (never NaN) for a group without a positive duration;
    stays with a NULL duration count in ``n`` only.  Major category 90 is kept.
    """
    stays = unique_stays(rsa, ["anseqta", "ghm", "duree"])
    return (stays.groupBy("anseqta", "ghm").agg(*_case_mix_aggs())
            .orderBy(F.desc("n"), "anseqta", "ghm"))


def case_mix_by_facility(rsa: DataFrame) -> DataFrame:
    """The case-mix table per facility."""
    stays = unique_stays(rsa, ["anseqta", "ghm", "duree"])
    return (stays.groupBy("finess", "anseqta", "ghm").agg(*_case_mix_aggs())
            .orderBy("finess", F.desc("n"), "anseqta", "ghm"))


def unit_supplements(rsa_um: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Table 1.D.2.SUM: supplement days by authorisation type and supplement kind, and ``by`` columns.

    Unit passages are taken as delivered.  Only the listed authorisation
    families count; a NULL ``nbsupp1`` counts as 0.
    """
    typaut = F.substring("typaut1", 1, 2)
    return (rsa_um.where(in_set(typaut, SUPPLEMENT_UNIT_TYPES))
            .groupBy(*by, typaut.alias("typaut"), "natsupp1")
            .agg(F.coalesce(F.sum("nbsupp1"), F.lit(0)).cast("long").alias("n")))


def grouping_errors(leg_text: DataFrame) -> DataFrame:
    """Table 1.Q.1.EG: per error code, occurrences and distinct stays.

    Invalid lines are ignored; a line repeated with the same text in one file
    counts once; a code twice in one line counts twice.
    """
    lines = leg_text.dropDuplicates(["fichier", "ligne"])
    errors, _ = parse_error_lines(lines)
    return (errors.groupBy("eg")
            .agg(F.count(F.lit(1)).alias("nb_erreurs"),
                 F.count_distinct(F.struct("finess", "cle_rsa")).alias("nb_sejours")))


def drugs_by_indication(med: DataFrame, indication: str = "I000001") -> DataFrame:
    """Table 1.V.2.VMED: the drug lines recorded for one indication code, exact match."""
    return med.where(F.col("indication") == F.lit(indication))


def procedure_frequency(actes: DataFrame, ccam_labels: DataFrame) -> DataFrame:
    """Procedure codes by number of rows, most frequent first, with their labels.

    Counting happens before the label join (one row per code reaches it), and
    the code, as delivered, is the group: a padded or lower-case code is its
    own row with no label.
    """
    counts = actes.groupBy("cdccam").agg(F.count(F.lit(1)).alias("n"))
    labels = checked_broadcast(ccam_labels.dropDuplicates(["code"])
                               .select("code", "libelle", "regroupement"), source=ccam_labels)
    return (counts.join(labels, counts.cdccam == labels.code, "left")
            .select("cdccam", "n", "libelle", "regroupement")
            .orderBy(F.desc("n"), "cdccam"))


def case_group_labels(rsa: DataFrame, ghm_groups: DataFrame) -> DataFrame:
    """Stays per (case group, tariff year) with that year's case-group hierarchy."""
    counts = (unique_stays(rsa, ["ghm", "anseqta"])
              .groupBy("ghm", "anseqta").agg(F.count(F.lit(1)).alias("n")))
    groups = checked_broadcast(ghm_groups.dropDuplicates(["ghm", "anseqta"])
                               .select("ghm", "anseqta", "domaine", "libelle"), source=ghm_groups)
    return counts.join(groups, ["ghm", "anseqta"], "left").select(
        "ghm", "anseqta", "n", "domaine", "libelle")


def grouping_errors_by_facility(leg_text: DataFrame) -> DataFrame:
    """The grouping error table per facility: occurrences and distinct stays per code."""
    lines = leg_text.dropDuplicates(["fichier", "ligne"])
    errors, _ = parse_error_lines(lines)
    return (errors.groupBy("finess", "eg")
            .agg(F.count(F.lit(1)).alias("nb_erreurs"),
                 F.count_distinct("cle_rsa").alias("nb_sejours")))


def drug_cost_by_facility(med: DataFrame) -> DataFrame:
    """Drug spending per facility and drug code.

    ``quantite`` is summed with returns (negative quantities) netted;
    ``montant`` is the sum of quantity times unit price over lines with a
    price, computed in decimals (the price read to ten places) so that the total
    does not depend on the order of the lines, then rounded half-up to the
    cent; lines without a price are counted apart.
    """
    priced = F.col("prix_unitaire").isNotNull()
    price = F.col("prix_unitaire").cast("decimal(22,10)")
    return (med.groupBy("finess", "ucd")
            .agg(F.count(F.lit(1)).alias("n_lignes"),
                 F.sum("quantite").cast("long").alias("quantite"),
                 F.round(F.coalesce(F.sum(F.when(priced, F.col("quantite") * price)),
                                    F.lit(0)), 2).cast("decimal(24,2)").alias("montant"),
                 count_true(~priced).alias("n_sans_prix")))
