"""Correction worklist: the stays a hospital has to correct, with every reason found."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import in_set
from ..sources.error_files import parse_error_lines
from ..sources.schemas import STAY_KEY
from .billing import latest_billing
from .stays import unique_stays


def _reason(motif: str, applies: Column, detail: Column) -> Column:
    return F.when(applies, F.struct(F.lit(motif).alias("motif"), detail.alias("detail")))


def correction_worklist(rsa: DataFrame, leg_text: DataFrame, ano: DataFrame, tra: DataFrame,
                        year: int = 2023) -> DataFrame:
    """One row per stay, ``motif`` and ``detail``, with the original admission and unit numbers.

    Reasons: ``groupage`` (each grouping error code), ``cmd90`` (error category, with the case group),
    ``periode`` (discharged outside ``year``), ``sans_ano`` (no billing record) and ``retour`` (latest
    return code other than 0).  ``nas`` and ``rum`` are NULL for stays without a linkage record.
    """
    period = F.concat(F.coalesce("ansor", F.lit("")), F.coalesce("moissor", F.lit("")))
    months = [f"{year}{m:02d}" for m in range(1, 13)]
    billing = latest_billing(ano).select(*STAY_KEY, "code_retour", F.lit(True).alias("billed"))
    stays = unique_stays(rsa, ["rsacmd", "ghm", "ansor", "moissor"])
    own = F.array_compact(F.array(
        _reason("cmd90", F.col("rsacmd") == "90", F.col("ghm")),
        _reason("periode", ~in_set(period, months), period),
        _reason("sans_ano", F.col("billed").isNull(), F.lit("")),
        _reason("retour", F.col("code_retour") != "0", F.col("code_retour"))))
    found = stays.join(billing, STAY_KEY, "left").select(*STAY_KEY, F.inline(own))

    errors = parse_error_lines(leg_text)[0].select(
        *STAY_KEY, F.lit("groupage").alias("motif"), F.col("eg").alias("detail")).distinct()
    errors = errors.join(stays.select(*STAY_KEY), STAY_KEY, "left_semi")
    return found.unionByName(errors).join(tra.select(*STAY_KEY, "nas", "rum").distinct(), STAY_KEY, "left")
