"""The activity report of one monthly extract: nine tables per facility, from that extract's stays alone."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity, ipa, reports, valuation
from ..session import session_settings, work_dir
from ..sources.extract import SCOPE_SETTINGS, scan_extract, scope_tables
from ..sources.tables import read_table
from .output import write_table

SCOPED = ("rsa", "rsa_um", "actes", "ano", "leg_text")
LOOKUPS = ("ipa_lists", "tarifs_ghs", "tarifs_supp")
BY = ["finess"]


def _cells(table: DataFrame, name: str, line: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """A report table as rows ``(finess, tableau, ligne, mesure, valeur)``."""
    values = F.array(*[F.struct(F.lit(m).alias("mesure"), F.col(m).cast("double").alias("valeur")) for m in measures])
    return table.select("finess", F.lit(name).alias("tableau"),
                        F.concat_ws("|", *[F.col(c).cast("string") for c in line]).alias("ligne"), F.inline(values))


def report_cells(rsa: DataFrame, rsa_um: DataFrame, actes: DataFrame, ano: DataFrame, leg_text: DataFrame,
                 ipa_lists: DataFrame, tarifs_ghs: DataFrame, tarifs_supp: DataFrame) -> DataFrame:
    """All report tables of the given records, one row per facility and cell."""
    classes = ipa.class_counts(ipa.memberships(ipa.classify(rsa, rsa_um, actes, ipa_lists)), by=BY)
    valued = valuation.stay_valuation(rsa, ano, tarifs_ghs, tarifs_supp)
    return reduce(DataFrame.unionByName, [
        _cells(activity.activity_measures(rsa, BY), "RTP", ["num"], ["valeur"]),
        _cells(reports.entry_modes(rsa, BY), "ME", ["mep"], ["n"]),
        _cells(reports.exit_modes(rsa, BY), "MS", ["msd"], ["n"]),
        _cells(reports.case_mix_by_facility(rsa), "CMGS", ["anseqta", "ghm"], ["n", "dms", "n0"]),
        _cells(reports.unit_supplements(rsa_um, BY), "SUM", ["typaut", "natsupp1"], ["n"]),
        _cells(classes, "IPA", ["var"], ["n"]),
        _cells(reports.grouping_errors_by_facility(leg_text), "EG", ["eg"], ["nb_erreurs", "nb_sejours"]),
        _cells(valuation.valuation_by_status(valued, BY), "SV", ["status"], ["n", "total"]),
        _cells(valuation.revenue_by_component(valued, BY), "RAV", ["component"], ["amount"])])


def extract_report_job(spark: SparkSession, root: str, out: str, finess: Sequence[str] = (), annee: int = 2023,
                       mois: int = 12) -> DataFrame:
    """Writes the extract's own records to ``<out>/scope`` and its report to ``<out>/report``.

    Each large table is read once, to find the extract's records; all nine report tables then
    read these alone.  The stays come first, and the other tables are matched with those written.
    An empty ``finess`` means every facility.
    """
    tables = {t: read_table(spark, root, t) for t in SCOPED}
    tables["rsa"] = write_table(scan_extract(tables["rsa"], finess, annee, [mois]), os.path.join(out, "scope", "rsa"))
    scope = scope_tables(tables, finess, annee, [mois])
    with session_settings(spark, SCOPE_SETTINGS):
        own = [tables["rsa"], *[write_table(scope[t], os.path.join(out, "scope", t)) for t in SCOPED[1:]]]
    return write_table(report_cells(*own, *[read_table(spark, root, t) for t in LOOKUPS]), os.path.join(out, "report"))


def extract_report(spark: SparkSession, root: str, finess: Sequence[str] = (), annee: int = 2023,
                   mois: int = 12) -> DataFrame:
    """The activity report of one monthly extract, one row per facility and table cell."""
    return extract_report_job(spark, root, work_dir(spark, "extract_report"), finess, annee, mois)
