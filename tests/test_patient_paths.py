"""Patients over time: activity, care episodes, coding gaps, and facilities compared at equal case mix."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staylens.operators import patients
from staylens.plans import active_patients, reports, valuation
from staylens.plans.query_sql import sql_text
from staylens.sources.schemas import ANO, RSA
from staylens.sources.tables import read_table

from .conftest import data_dir
from .helpers import assert_same_rows


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query", [active_patients.active_patients, reports.coding_gaps, reports.facility_benchmark],
                         ids=lambda f: f.__name__)
def test_matches_sql(spark, query, sf):
    assert_same_rows(query(spark, data_dir(sf)), data_dir(sf), sql_text(query.__name__))


def test_months_can_be_added_one_by_one_and_replaced(spark, tmp_out):
    rsa, ano = (read_table(spark, data_dir("sf0.001"), t) for t in ("rsa", "ano"))
    store = f"{tmp_out}/months"
    read = lambda: spark.read.schema(active_patients.STORE_SCHEMA).parquet(store)
    active_patients.add_months(rsa.where("ansor < '2023'"), ano, store)
    active_patients.add_months(rsa.where("ansor = '2023' and moissor <= '06'"), ano.where("false"), store)
    assert read().where("ansor = '2023'").isEmpty()  # no billing records yet, so nobody is counted
    active_patients.add_months(rsa, ano, store)
    assert_same_rows(active_patients.count_patients(read()), data_dir("sf0.001"), sql_text("active_patients"))

    before = read().where("ansor = '2023' and moissor = '03'").count()
    patient = read().where("ansor = '2023' and moissor = '03'").first().cle_chainage
    one = ano.where(F.col("cle_chainage") == patient)
    active_patients.add_months(rsa, one, store)
    assert read().where("ansor = '2023' and moissor = '03'").count() == before > 1
    active_patients.add_months(rsa, one, store, again=[("2023", "03")])
    assert read().where("ansor = '2023' and moissor = '03'").count() < before


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_episodes_join_all_adjoining_stays(spark, sf):
    root, days = data_dir(sf), 3
    totals = {(r.finess, r.cle_rsa): r.total for r in valuation.stay_revenue(spark, root).collect()}
    by_patient = {}
    for s in patients.followed_stays(read_table(spark, root, "rsa"), read_table(spark, root, "ano")).collect():
        if s.dt_entree <= s.dt_sortie:
            by_patient.setdefault(s.cle_chainage, []).append(s)
    expected = set()
    for patient, stays in by_patient.items():
        groups = [[s] for s in stays]
        near = lambda a, b: a.dt_entree <= b.dt_sortie + timedelta(days) and b.dt_entree <= a.dt_sortie + timedelta(days)
        for s in stays:  # whatever touches a stay becomes one group with it
            touching = [g for g in groups if any(near(s, t) for t in g)]
            groups = [g for g in groups if g not in touching] + [sum(touching, [])]
        expected |= {(patient, min(s.dt_entree for s in g), max(s.dt_sortie for s in g), len(g),
                      tuple(sorted({s.finess for s in g})), sum(totals[s.finess, s.cle_rsa] for s in g)) for g in groups}
    found = [(*r[:4], tuple(r[4]), r[5]) for r in reports.care_episodes(spark, root, days).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert any(n > 1 for _, _, _, n, _, _ in expected)


def test_a_long_stay_spans_the_gap_between_shorter_ones(spark):
    row = lambda key, finess, first, last: (finess, key, "p", date(2023, 1, first), date(2023, 1, last))
    stays = spark.createDataFrame(
        [row("1", "A", 1, 20), row("2", "B", 2, 3), row("3", "A", 18, 19), row("4", "A", 22, 22), row("5", "B", 9, 8)],
        "finess string, cle_rsa string, cle_chainage string, dt_entree date, dt_sortie date")
    revenue = spark.createDataFrame([("A", "1", Decimal("10.50"))], "finess string, cle_rsa string, total decimal(14,2)")
    found = {(r.debut.day, r.fin.day, r.n_sejours, str(r.total)) for r in patients.care_episodes(stays, revenue).collect()}
    assert found == {(1, 20, 3, "10.50"), (22, 22, 1, "0.00")}


def test_no_stays_give_no_rows(spark):
    rsa, ano = spark.createDataFrame([], RSA), spark.createDataFrame([], ANO)
    assert patients.patient_readmissions(rsa, ano).isEmpty()
    assert reports.benchmark.facility_benchmark(rsa, ano).isEmpty()
