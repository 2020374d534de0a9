from decimal import Decimal

import pytest

from staylens.plans import ingest, valuation as VP
from staylens.plans.query_sql import sql_text

from .conftest import data_dir
from .helpers import assert_same_rows

QUERIES = ["tariff_dedup", "supplement_rates", "stay_pricing", "billing_status",
           "stay_valuation", "valuation_by_status", "valuation_by_facility",
           "revenue_by_component", "length_of_stay_bounds", "valuation_stay_inputs",
           "valuation_billing_inputs", "long_stay_extra"]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_latest_billing_matches_sql(spark, sf):
    root = data_dir(sf)
    assert_same_rows(ingest.ingest_billing(spark, root), root, sql_text("ingest_billing"))


def test_totals_reconcile_to_the_cent(spark):
    root = data_dir("odd")
    by_status = {r.status: r.total for r in VP.valuation_by_status(spark, root).collect()}
    components = sum(r.amount for r in VP.revenue_by_component(spark, root).collect())
    assert components == by_status.get("valued", Decimal("0.00"))
    by_fac = sum(r.total for r in VP.valuation_by_facility(spark, root).collect())
    assert by_fac == sum(by_status.values())


def test_coefficient_scales_and_rounds(spark):
    root = data_dir("sf0.001")
    one = {(r.finess, r.cle_rsa): r for r in VP.stay_pricing(spark, root).collect()}
    half = VP.stay_pricing(spark, root, k=Decimal("0.5")).collect()
    for r in half[:200]:
        base = one[(r.finess, r.cle_rsa)].base
        assert r.base == (base * Decimal("0.5")).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        assert r.total == r.base + r.supp_nn1 + r.supp_nn2 + r.supp_nn3


def test_bounds_partition_the_stays(spark):
    for r in VP.length_of_stay_bounds(spark, data_dir("odd")).collect():
        assert r.n == r.n_sous_borne_basse + r.n_entre_bornes + r.n_sur_borne_haute + r.n_hors_tarif


def test_long_stay_extra_agrees_with_the_bounds(spark):
    root = data_dir("odd")
    above = {(r.anseqta, r.noghs): r.n_sur_borne_haute
             for r in VP.length_of_stay_bounds(spark, root).collect() if r.n_sur_borne_haute}
    extra = {(r.anseqta, r.noghs): r for r in VP.long_stay_extra(spark, root).collect()}
    assert {k: r.n_sejours for k, r in extra.items()} == above
    assert all(r.jours_exh >= r.n_sejours >= 1 and 0 <= r.jours_sans_tarif_exh <= r.jours_exh
               for r in extra.values())


def test_long_stay_extra_prices_each_extra_day(spark):
    from pyspark.sql import functions as F
    from staylens.operators.valuation import long_stay_extra
    from staylens.sources.tables import read_table
    root = data_dir("sf0.001")
    rsa, tarifs = read_table(spark, root, "rsa"), read_table(spark, root, "tarifs_ghs")
    one = (rsa.where(F.col("duree").isNotNull()).select("noghs", "anseqta").distinct()
           .join(tarifs.where("seq = 1 AND tarif_exh IS NOT NULL")
                 .select(F.col("ghs").alias("noghs"), "anseqta", "borne_haute", "tarif_exh"),
                 ["noghs", "anseqta"]).first())
    # Made-up stays of one priced group: two copies of a stay two nights above
    # the bound, one stay at the bound, and one without a duration.
    cols = rsa.columns
    base = rsa.where((F.col("noghs") == one.noghs) & (F.col("anseqta") == one.anseqta)).limit(1)
    def stay(key, nights):
        return base.withColumn("cle_rsa", F.lit(key)).withColumn("duree", F.lit(nights).cast("int"))
    rows = (stay("9000000001", one.borne_haute + 2).unionByName(stay("9000000001", one.borne_haute + 2))
            .unionByName(stay("9000000002", one.borne_haute))
            .unionByName(stay("9000000003", None))).select(*cols)
    (r,) = long_stay_extra(rows, tarifs).collect()
    assert (r.n_sejours, r.jours_exh, r.jours_sans_tarif_exh) == (1, 2, 0)
    assert r.montant_exh == 2 * one.tarif_exh
