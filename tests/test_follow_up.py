"""Readmissions, the correction worklist, full revenue and delivered code lists."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from staylens.operators import ipa
from staylens.operators.coding_gaps import coding_gaps
from staylens.operators.patients import patient_readmissions, readmissions
from staylens.operators.valuation import stay_revenue
from staylens.plans import reports, valuation
from staylens.plans.query_sql import sql_text
from staylens.sources.code_lists import parse_code_lists
from staylens.sources.schemas import ACTES, ANO, RSA, RSA_UM, TARIFS_EXB, TARIFS_GHS, TARIFS_SUPP

from .conftest import data_dir
from .helpers import assert_same_rows


def _table(spark, schema, *rows):
    """Made-up rows given by their non-null values."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["patient_readmissions", "correction_worklist"])
def test_matches_sql(spark, name, sf):
    root = data_dir(sf)
    assert_same_rows(getattr(reports, name)(spark, root), root, sql_text(name))


def test_readmission_needs_another_stay_within_the_delay(spark):
    def stay(finess, key, patient, entered, left):
        return dict(finess=finess, cle_rsa=key, rsacmd="05", cle_chainage=patient, code_retour="0", factam="1",
                    dt_entree=date(2023, *entered), dt_sortie=date(2023, *left), recu_le=datetime(2023, 12, 1))
    rows = [stay("A", "1", "p", (1, 1), (1, 5)), stay("A", "2", "p", (1, 5), (1, 6)),
            stay("B", "1", "p", (2, 4), (2, 5)),
            stay("A", "3", "q", (3, 9), (3, 1))]  # enters after it leaves: no readmission of itself
    found = patient_readmissions(_table(spark, RSA, *rows, rows[0]), _table(spark, ANO, *rows)).collect()
    # The second stay is a same-day return; the one in B comes 30 and 29 days after the first two.
    assert {r.finess: (r.n, r.n_readmis, r.n_ailleurs) for r in found} == {"A": (3, 2, 2), "B": (1, 0, 0)}


def test_readmissions_count_admissions_by_day(spark):
    def stay(finess, key, patient, entered, left):
        return finess, key, patient, entered and date(2023, *entered), date(2023, *left)
    stays = spark.createDataFrame([
        stay("A", "1", "p", (1, 1), (1, 5)), stay("A", "2", "p", (1, 1), (1, 5)),  # both left before the same admissions
        stay("A", "3", "p", (1, 9), (1, 9)), stay("B", "3", "p", (1, 9), (3, 1)),
        stay("A", "4", "q", (5, 9), (5, 1)), stay("A", "5", "q", (5, 9), (6, 30)),  # the first enters after it leaves
        stay("A", "6", "r", None, (5, 1)), stay("B", "6", "r", None, (5, 2)),  # unknown admissions are none
    ], "finess string, cle_rsa string, cle_chainage string, dt_entree date, dt_sortie date")
    found = readmissions(stays)
    assert {(r.finess, r.cle_rsa): (r.readmitted, r.elsewhere) for r in found.collect()} == {
        ("A", "1"): (True, True), ("A", "2"): (True, True), ("A", "3"): (False, False), ("B", "3"): (False, False),
        ("A", "4"): (True, False), ("A", "5"): (False, False), ("A", "6"): (False, False), ("B", "6"): (False, False)}
    # The stays are worked out for the days and for the result, not once more for each kind of day.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 2


def test_revenue_adjusts_short_and_long_stays(spark):
    def stay(key, ghs, nights):
        return dict(finess="A", cle_rsa=key, rsacmd="05", typesej="A", noghs=ghs, anseqta="2023", duree=nights,
                    factam="1", recu_le=datetime(2023, 12, 1))
    tariff = dict(anseqta="2023", seq=1, tarif_base=Decimal(1000), borne_basse=3, borne_haute=9, tarif_exh=Decimal("10.01"))
    stays = [stay("flat", "1", 1), stay("nightly", "2", 1), stay("long", "1", 11), stay("within", "1", 3),
             stay("unknown", "1", None), stay("no rate", "3", 1)]
    found = stay_revenue(
        _table(spark, RSA, *stays), _table(spark, ANO, *stays),
        _table(spark, TARIFS_GHS, *[dict(tariff, ghs=g) for g in "123"]), _table(spark, TARIFS_SUPP, dict(anseqta="2023")),
        _table(spark, TARIFS_EXB, dict(ghs="1", anseqta="2023", forfait_exb=Decimal("1200.55")),
               dict(ghs="2", anseqta="2023", tarif_exb=Decimal("50.25"))), k=Decimal("0.5")).collect()
    assert {r.cle_rsa: (str(r.exb), str(r.exh), str(r.total)) for r in found} == {
        "flat": ("-600.28", "0.00", "-100.28"), "nightly": ("-50.25", "0.00", "449.75"),
        "long": ("0.00", "10.01", "510.01"), "within": ("0.00", "0.00", "500.00"),
        "unknown": ("0.00", "0.00", "500.00"), "no rate": ("0.00", "0.00", "500.00")}


def test_revenue_without_adjustments_is_the_valuation(spark):
    root = data_dir("odd")
    plain = {(r.finess, r.cle_rsa): r.total for r in valuation.valuation_frame(spark, root).collect()}
    full = valuation.stay_revenue(spark, root).collect()
    assert len(full) == len(plain)
    assert all(r.total - r.exb - r.exh == plain[r.finess, r.cle_rsa] for r in full)


def test_code_list_files(spark):
    # Made-up file lines, some deliberately broken.
    texts = {"a_033.csv": ["acte;phase\r", " ABCD001\t;0\r", "ABCD001;0", "ABCD002;", "alone", ";0", "  \r", "a;b;c"],
             "annexes_ipa_2023.csv": ['"liste";"titre"', '" EFGH001 ";"actes de neurochirurgie; dits ""lourds"""', '"x";"y'],
             "other.csv": ["a;b", "c;d"]}
    lines = spark.createDataFrame([(f, n, t) for f, ts in texts.items() for n, t in enumerate(ts, 1)],
                                  "fichier string, ligne_no long, ligne string")
    lists, rejects = parse_code_lists(lines)
    assert {tuple(r) for r in lists.collect()} == {
        ("a_033", None, "ABCD001", None, "0"), ("a_033", None, "ABCD002", None, None),
        ("annexes_ipa", "2023", "EFGH001", 'actes de neurochirurgie; dits "lourds"', None)}
    assert {(r.fichier, r.ligne_no) for r in rejects.collect()} == {
        ("a_033.csv", 5), ("a_033.csv", 6), ("a_033.csv", 8), ("annexes_ipa_2023.csv", 3)}

    stay = dict(finess="A", cle_rsa="1", anseqta="2023", rsacmd="01", typesej="A", ghm="01C031", nbrum=1, dp="G20", dr="",
                nbsupnn1=0, nbsupnn2=0, nbsupnn3=0)
    classes = ipa.memberships(ipa.classify(_table(spark, RSA, stay), _table(spark, RSA_UM),
                                           _table(spark, ACTES, dict(stay, cdccam="EFGH001")), lists))
    assert [r["var"] for r in classes.collect()] == ["groupe_b_2"]


def test_followed_stays_are_worked_out_once_for_coding_gaps(spark, tmp_out):
    rows = [("F", "1", "E110", "", "p", date(2023, 1, 1), date(2023, 1, 2)), ("F", "2", "A00", "", "p", date(2023, 2, 1), date(2023, 2, 2))]
    spark.createDataFrame(rows, "finess string, cle_rsa string, dp string, dr string, cle_chainage string, dt_entree date, dt_sortie date"
                          ).write.parquet(f"{tmp_out}/stays")
    das = spark.createDataFrame([], "finess string, cle_rsa string, diag string")
    gaps = coding_gaps(spark.read.parquet(f"{tmp_out}/stays"), das)
    assert [(r.cle_rsa, r.prefixe, r.diags) for r in gaps.collect()] == [("2", "E11", ["E110"])]
    assert not [f for f in gaps.inputFiles() if f"{tmp_out}/stays" in f]
