"""The revenue history equals a full valuation at every month, however the records arrive."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from staylens.operators import stays
from staylens.operators.valuation import stay_revenue
from staylens.plans.revenue_history import read_revenue_history, revenue_history, update_revenue_history
from staylens.sources.tables import read_table

from .conftest import data_dir


def _valued(rsa, ano, tariffs):
    return {(r.finess, r.cle_rsa): r.total for r in stay_revenue(rsa, ano, *tariffs).where("status = 'valued'").collect()}


def test_history_equals_the_valuation_of_each_month(spark, tmp_out):
    root = data_dir("odd")
    rsa, ano, *tariffs = (read_table(spark, root, t) for t in ("rsa", "ano", "tarifs_ghs", "tarifs_supp", "tarifs_exb"))
    few = [r.finess for r in rsa.select("finess").distinct().orderBy("finess").limit(3).collect()]
    rsa, ano = (t.where(F.col("finess").isin(few)) for t in (rsa, ano))
    # Records in no order of time, some of them twice.
    part = F.pmod(F.xxhash64("cle_rsa", "recu_le"), F.lit(3))
    for records in (ano.where(part == 2), ano.where(part != 1), ano.where(part == 1)):
        update_revenue_history(records, rsa, tariffs, f"{tmp_out}/store")
    rows = {(r.finess, r.mois): r for r in read_revenue_history(spark, f"{tmp_out}/store").collect()}

    known = ano.join(rsa.select("finess", "cle_rsa").distinct(), ["finess", "cle_rsa"], "left_semi")
    months = {tuple(r) for r in known.select("finess", F.date_format("recu_le", "yyyy-MM")).distinct().collect()}
    assert set(rows) == months
    at = sorted({m for _, m in months})
    for month in (at[0], at[len(at) // 2], at[-1]):
        valued = _valued(rsa, ano.where(F.date_format("recu_le", "yyyy-MM") <= month), tariffs)
        for finess in few:
            last = max((m for f, m in rows if f == finess and m <= month), default=None)
            if last:
                own = [total for (f, _), total in valued.items() if f == finess]
                assert (rows[finess, last].n, rows[finess, last].total) == (len(own), sum(own, Decimal(0)))


def test_a_late_record_rewrites_the_months_since(spark, tmp_out):
    rsa = spark.createDataFrame([("A", "1", "05", "A", "1", "2023", 3)],
                                "finess string, cle_rsa string, rsacmd string, typesej string, noghs string, anseqta string, duree int"
                                ).withColumns({c: F.lit(0) for c in ("nbsupnn1", "nbsupnn2", "nbsupnn3")})
    tariffs = [read_table(spark, data_dir("sf0.001"), t).where("false") for t in ("tarifs_ghs", "tarifs_supp", "tarifs_exb")]
    price = dict(ghs="1", anseqta="2023", seq=1, tarif_base=Decimal(100), borne_basse=1, borne_haute=9, tarif_exh=None)
    tariffs[0] = spark.createDataFrame([tuple(price[c] for c in tariffs[0].columns)], tariffs[0].schema)
    store = f"{tmp_out}/store"

    def after(month, factam):
        update_revenue_history(spark.createDataFrame(
            [("A", "1", datetime(2023, month, 5), factam), ("A", "unknown", datetime(2023, 1, 1), "1")],
            "finess string, cle_rsa string, recu_le timestamp_ntz, factam string"), rsa, tariffs, store)
        return [(r.mois[-2:], r.n, int(r.total), r.n_gagnes, r.n_perdus, int(r.ecart))
                for r in read_revenue_history(spark, store).orderBy("mois").collect()]

    assert after(5, "1") == [("05", 1, 100, 1, 0, 100)]
    assert after(7, "0") == [("05", 1, 100, 1, 0, 100), ("07", 0, 0, 0, 1, -100)]
    assert after(3, "1") == [("03", 1, 100, 1, 0, 100), ("05", 1, 100, 0, 0, 0), ("07", 0, 0, 0, 1, -100)]
    assert after(3, "1") == [("03", 1, 100, 1, 0, 100), ("05", 1, 100, 0, 0, 0), ("07", 0, 0, 0, 1, -100)]


def test_query_ends_at_the_full_valuation(spark):
    root = data_dir("sf0.001")
    last = {}
    for r in revenue_history(spark, root).collect():
        last[r.finess] = max(last.get(r.finess, ("",)), (r.mois, r.n, r.total))
    tables = [read_table(spark, root, t) for t in ("rsa", "ano", "tarifs_ghs", "tarifs_supp", "tarifs_exb")]
    totals = stay_revenue(*tables).where("status = 'valued'").groupBy("finess").agg(
        F.count("*").alias("n"), F.sum("total").alias("total")).collect()
    assert {f: (n, total) for f, (_, n, total) in last.items() if n} == {r.finess: (r.n, r.total) for r in totals}


def test_updates_of_any_size_hold_a_bounded_number_of_rows_in_a_task(spark, tmp_out, monkeypatch):
    rsa, ano, *tariffs = (read_table(spark, data_dir("odd"), t) for t in ("rsa", "ano", "tarifs_ghs", "tarifs_supp", "tarifs_exb"))
    monkeypatch.setattr(stays, "ROWS_PER_TASK", ano.count() // 20)
    update_revenue_history(ano, rsa, tariffs, f"{tmp_out}/store")
    assert len(spark.read.parquet(f"{tmp_out}/store/stays").inputFiles()) >= 20
