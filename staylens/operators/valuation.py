"""Revenue estimate of stays from tariff tables (e-PMSI tables 1.V.1.SV and 1.V.1.RAV).

This is an analytical estimate, not the official reimbursement formula.  A
stay's components are the base tariff of its tariff group and year and one
amount per neonatal supplement (``count x rate``).  Each component is
multiplied by a coefficient ``k`` and rounded half-up to the cent as a
decimal; the total is the sum of the rounded components.

A stay's status is the first that applies: error category (``cmd90``),
inter-facility stay (``inter_etab``), tariff group 9999 (``ghs9999``), no
billing record (``no_billing``), latest record not billable
(``not_billable``); otherwise ``valued``.  Only valued stays keep amounts.

Plan: tariffs and rates are fixed-size lookups joined by size-checked
broadcast; the latest billing record is one aggregate per stay, joined to
the deduplicated stays on the key they are already partitioned by.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..sources.schemas import STAY_KEY
from .billing import latest_billing
from .lookups import checked_broadcast
from .stays import unique_stays

AMOUNT = DecimalType(14, 2)
TOTAL = DecimalType(24, 2)
RATE_COLUMNS = ["nn1", "nn2", "nn3", "rea"]
# Neonatal supplements: the stay's count column and the rate column it uses.
SUPPLEMENTS = [("supp_nn1", "nbsupnn1", "nn1"), ("supp_nn2", "nbsupnn2", "nn2"),
               ("supp_nn3", "nbsupnn3", "nn3")]
COMPONENTS = ["base"] + [s for s, _, _ in SUPPLEMENTS]
STATUSES = ["cmd90", "inter_etab", "ghs9999", "no_billing", "not_billable", "valued"]


def tariff_dedup(tarifs_ghs: DataFrame) -> DataFrame:
    """One tariff row per (group, year): the one with the smallest ``seq``."""
    w = Window.partitionBy("ghs", "anseqta").orderBy("seq", "tarif_base", "borne_basse",
                                                      "borne_haute", "tarif_exh")
    return (tarifs_ghs.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def supplement_rates(tarifs_supp: DataFrame) -> DataFrame:
    """Supplement rates per tariff year, missing rates 0.00, without ``cgeo``."""
    zero = F.lit(Decimal("0.00")).cast("decimal(12,2)")
    return tarifs_supp.select("anseqta", *[F.coalesce(F.col(c), zero).cast("decimal(12,2)").alias(c)
                                           for c in RATE_COLUMNS])


def _money(x: Column) -> Column:
    return F.round(x, 2).cast(AMOUNT)


def _priced(stays: DataFrame, tarifs_ghs: DataFrame, tarifs_supp: DataFrame,
            k: Decimal | float | int) -> DataFrame:
    """Adds the rounded components, ``total`` and ``tariff_missing`` to ``stays``."""
    kk = F.lit(Decimal(str(k)))
    tariffs = checked_broadcast(tariff_dedup(tarifs_ghs).select(
        F.col("ghs").alias("_ghs"), F.col("anseqta").alias("_t_year"), "tarif_base"),
        source=tarifs_ghs)
    rates = checked_broadcast(supplement_rates(tarifs_supp).withColumnRenamed("anseqta", "_r_year"),
                              source=tarifs_supp)
    j = (stays.join(tariffs, (F.col("noghs") == F.col("_ghs")) & (F.col("anseqta") == F.col("_t_year")), "left")
         .join(rates, F.col("anseqta") == F.col("_r_year"), "left"))
    zero = F.lit(Decimal("0.00"))
    comps = {"base": _money(F.coalesce(F.col("tarif_base"), zero) * kk)}
    for name, count, rate in SUPPLEMENTS:
        comps[name] = _money(F.coalesce(F.col(count), F.lit(0)) * F.coalesce(F.col(rate), zero) * kk)
    total = (comps["base"] + comps["supp_nn1"] + comps["supp_nn2"] + comps["supp_nn3"]).cast(AMOUNT)
    return j.withColumns({**comps, "total": total,
                          "tariff_missing": F.col("tarif_base").isNull()})


PRICING_INPUTS = ["noghs", "anseqta", "nbsupnn1", "nbsupnn2", "nbsupnn3"]
STATUS_INPUTS = ["rsacmd", "typesej", "noghs"]


def stay_pricing(rsa: DataFrame, tarifs_ghs: DataFrame, tarifs_supp: DataFrame,
                 k: Decimal | float | int = 1) -> DataFrame:
    """Each stay's components, total and whether its tariff was missing."""
    stays = unique_stays(rsa, PRICING_INPUTS)
    return _priced(stays, tarifs_ghs, tarifs_supp, k).select(
        *STAY_KEY, *COMPONENTS, "total", "tariff_missing")


def _status(has_billing: Column, factam: Column) -> Column:
    c = F.col
    return (F.when(c("rsacmd") == "90", "cmd90")
            .when(c("typesej") == "B", "inter_etab")
            .when(c("noghs") == "9999", "ghs9999")
            .when(~has_billing, "no_billing")
            .when(~F.coalesce(factam == "1", F.lit(False)), "not_billable")
            .otherwise("valued"))


def _with_billing(stays: DataFrame, ano: DataFrame) -> DataFrame:
    latest = latest_billing(ano).select(*STAY_KEY, "factam", F.lit(True).alias("_billed"))
    return stays.join(latest, STAY_KEY, "left")


def stay_inputs(rsa: DataFrame) -> DataFrame:
    """The stay columns valuation reads, one row per stay."""
    cols = list(dict.fromkeys(PRICING_INPUTS + STATUS_INPUTS))
    return unique_stays(rsa, cols).select(*STAY_KEY, *cols)


def billing_inputs(ano: DataFrame) -> DataFrame:
    """The billing columns valuation reads: the latest record of each stay."""
    return latest_billing(ano).select(*STAY_KEY, "factam", "code_retour", "recu_le", "n_envois")


def billing_status(rsa: DataFrame, ano: DataFrame) -> DataFrame:
    """Each stay's valuation status from its codes and latest billing record."""
    stays = _with_billing(unique_stays(rsa, STATUS_INPUTS), ano)
    status = _status(F.col("_billed").isNotNull(), F.col("factam"))
    return stays.select(*STAY_KEY, status.alias("status"))


def stay_valuation(rsa: DataFrame, ano: DataFrame, tarifs_ghs: DataFrame,
                   tarifs_supp: DataFrame, k: Decimal | float | int = 1) -> DataFrame:
    """Status and amounts per stay; amounts are 0.00 unless the stay is valued."""
    cols = list(dict.fromkeys(PRICING_INPUTS + STATUS_INPUTS))
    stays = _with_billing(unique_stays(rsa, cols), ano)
    priced = _priced(stays, tarifs_ghs, tarifs_supp, k)
    status = _status(F.col("_billed").isNotNull(), F.col("factam"))
    valued = F.col("status") == "valued"
    zero = F.lit(Decimal("0.00")).cast(AMOUNT)
    return (priced.withColumn("status", status)
            .select(*STAY_KEY, "status",
                    *[F.when(valued, F.col(c)).otherwise(zero).alias(c) for c in COMPONENTS + ["total"]],
                    (valued & F.col("tariff_missing")).alias("tariff_missing")))


def valuation_by_status(valuation: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Stays and total amount per status (and ``by`` columns)."""
    by = list(by or [])
    return valuation.groupBy(*by, "status").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total").cast(TOTAL).alias("total"))


def revenue_by_component(valuation: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Revenue of valued stays per component (and ``by`` columns): four rows, 0.00 when there are none."""
    by = list(by or [])
    zero = F.lit(Decimal("0.00")).cast(TOTAL)
    valued = F.col("status") == "valued"
    sums = valuation.groupBy(*by).agg(
        *[F.coalesce(F.sum(F.when(valued, F.col(c))).cast(TOTAL), zero).alias(c) for c in COMPONENTS])
    rows = F.array(*[F.struct(F.lit(c).alias("component"), F.col(c).alias("amount"))
                     for c in COMPONENTS])
    return sums.select(*by, F.inline(rows))


def length_of_stay_bounds(rsa: DataFrame, tarifs_ghs: DataFrame) -> DataFrame:
    """Stays per tariff group and year against the tariff's length-of-stay bounds.

    A stay below ``borne_basse`` nights or above ``borne_haute`` nights is
    the basis of the short- and long-stay adjustments of its tariff.  Stays
    of a group without a tariff, or with a NULL duration, count in
    ``n_hors_tarif``.
    """
    stays = unique_stays(rsa, ["noghs", "anseqta", "duree"])
    bounds = checked_broadcast(tariff_dedup(tarifs_ghs).select(
        F.col("ghs").alias("noghs"), "anseqta", "borne_basse", "borne_haute"), source=tarifs_ghs)
    d, lo, hi = F.col("duree"), F.col("borne_basse"), F.col("borne_haute")
    priced = lo.isNotNull() & d.isNotNull()
    return (stays.join(bounds, ["noghs", "anseqta"], "left")
            .groupBy("anseqta", "noghs")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(priced & (d < lo)).alias("n_sous_borne_basse"),
                 F.count_if(priced & (d >= lo) & (d <= hi)).alias("n_entre_bornes"),
                 F.count_if(priced & (d > hi)).alias("n_sur_borne_haute"),
                 F.count_if(~priced).alias("n_hors_tarif")))


def long_stay_extra(rsa: DataFrame, tarifs_ghs: DataFrame) -> DataFrame:
    """Stays above their tariff's upper length-of-stay bound, per tariff year and group.

    Each night beyond ``borne_haute`` is an extra day paid at the tariff's
    daily rate ``tarif_exh``: ``jours_exh`` sums the extra days,
    ``montant_exh`` their amount (days times rate, exact in cents), and
    ``jours_sans_tarif_exh`` the extra days whose tariff has no rate.  Stays
    without a tariff or a duration are not counted.

    The tariff join (a size-checked broadcast) and the bound test run on the
    raw stay rows before copies are removed, so only stays above their bound
    reach the shuffle.
    """
    bounds = checked_broadcast(tariff_dedup(tarifs_ghs).select(
        F.col("ghs").alias("noghs"), "anseqta", "borne_haute", "tarif_exh"), source=tarifs_ghs)
    above = (rsa.select(*STAY_KEY, "noghs", "anseqta", "duree")
             .join(bounds, ["noghs", "anseqta"])
             .where(F.col("duree") > F.col("borne_haute"))
             .distinct()
             .withColumn("_days", F.col("duree") - F.col("borne_haute")))
    days = F.col("_days")
    return above.groupBy("anseqta", "noghs").agg(
        F.count(F.lit(1)).alias("n_sejours"),
        F.sum(days).cast("long").alias("jours_exh"),
        F.coalesce(F.sum(F.when(F.col("tarif_exh").isNull(), days)), F.lit(0)).cast("long")
        .alias("jours_sans_tarif_exh"),
        F.coalesce(F.sum(days * F.col("tarif_exh")), F.lit(Decimal("0.00"))).cast(TOTAL)
        .alias("montant_exh"))


REVENUE_INPUTS = list(dict.fromkeys([*PRICING_INPUTS, *STATUS_INPUTS, "duree"]))


def stay_revenue(rsa: DataFrame, ano: DataFrame, tarifs_ghs: DataFrame, tarifs_supp: DataFrame,
                 tarifs_exb: DataFrame, k: Decimal | float | int = 1) -> DataFrame:
    """Status and all six amounts per stay, length-of-stay adjustments included.

    ``exb`` is the deduction of a stay below its tariff's lower bound (the flat amount, or else the
    nightly one for each missing night) and ``exh`` the extra of one above the upper bound.  Both
    are 0.00 for stays that are not valued, within the bounds or without a duration or rate.
    """
    return _revenue(_with_billing(unique_stays(rsa, REVENUE_INPUTS), ano), tarifs_ghs, tarifs_supp, tarifs_exb, k)


def revenue_once_billed(rsa: DataFrame, tarifs_ghs: DataFrame, tarifs_supp: DataFrame, tarifs_exb: DataFrame,
                        k: Decimal | float | int = 1) -> DataFrame:
    """What ``stay_revenue`` gives for each stay as soon as its latest record is billable."""
    stays = unique_stays(rsa, REVENUE_INPUTS).withColumns({"factam": F.lit("1"), "_billed": F.lit(True)})
    return _revenue(stays, tarifs_ghs, tarifs_supp, tarifs_exb, k)


def _revenue(stays: DataFrame, tarifs_ghs: DataFrame, tarifs_supp: DataFrame, tarifs_exb: DataFrame,
             k: Decimal | float | int) -> DataFrame:
    priced = _priced(stays, tarifs_ghs, tarifs_supp, k)
    bounds = checked_broadcast(tariff_dedup(tarifs_ghs).select(
        F.col("ghs").alias("noghs"), "anseqta", "borne_basse", "borne_haute", "tarif_exh"), source=tarifs_ghs)
    deductions = checked_broadcast(tarifs_exb.select(
        F.col("ghs").alias("noghs"), "anseqta", "forfait_exb", "tarif_exb").distinct(), source=tarifs_exb)
    rows = priced.join(bounds, ["noghs", "anseqta"], "left").join(deductions, ["noghs", "anseqta"], "left")

    kk, zero, nights = F.lit(Decimal(str(k))), F.lit(Decimal("0.00")).cast(AMOUNT), F.col("duree")
    short = F.coalesce("forfait_exb", F.col("tarif_exb") * (F.col("borne_basse") - nights))
    rows = rows.withColumns({
        "status": _status(F.col("_billed").isNotNull(), F.col("factam")),
        "exb": F.coalesce(F.when(nights < F.col("borne_basse"), _money(-short * kk)), zero),
        "exh": F.coalesce(F.when(nights > F.col("borne_haute"), _money(
            F.col("tarif_exh") * (nights - F.col("borne_haute")) * kk)), zero)})
    amounts = ["base", "exb", "exh", *[name for name, _, _ in SUPPLEMENTS]]
    rows = rows.select(*STAY_KEY, "status", *[
        F.when(F.col("status") == "valued", F.col(c)).otherwise(zero).alias(c) for c in amounts])
    return rows.withColumn("total", sum((F.col(c) for c in amounts[1:]), F.col(amounts[0])).cast(AMOUNT))
