"""Classification and report rules on hand-made stays.

Every stay, procedure and code list below is made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from staylens.operators import activity, ipa, reports
from staylens.sources.schemas import ACTES, IPA_LISTS, RSA, RSA_UM

# (ghm, dp, dr, noghs, classes counted) for a stay of type 'A' with no
# supplement, no '07' unit and no listed procedure.
SCENARIOS = [
    ("04M052", "J189", "", "1000", []),
    ("06C04J", "K409", "", "1001", []),
    ("05M09T", "I500", "", "1002", []),
    ("90Z00Z", "R69", "", "9999", []),
    ("23M20Z", "Z360", "", "1004", ["groupe_a_1"]),
    ("14Z14A", "O800", "", "1005", ["groupe_a_2"]),
    ("14M03A", "Z361", "", "1006", ["groupe_a_1", "groupe_a_2"]),
    ("15M05A", "Z380", "", "1007", ["groupe_a_3"]),
    ("13C16J", "Z312", "", "1008", ["groupe_a_4"]),
    ("13C16J", "Z52801", "", "1009", ["groupe_a_4"]),
    ("14Z08Z", "O049", "", "1010", []),
    ("15Z10E", "P95", "", "1011", []),
    ("09Z02A", "Z411", "", "1012", []),
    ("27C061", "N185", "", "1013", ["groupe_b_1"]),
    ("05C031", "I350", "", "1014", ["groupe_b_3"]),
    ("05C082", "Z360", "", "1015", ["groupe_a_1"]),
    ("22Z021", "T213", "", "1016", ["groupe_b_4"]),
    ("22Z03Z", "T316", "", "1017", ["groupe_b_4"]),
    ("22Z03Z", "T3160", "", "1018", []),
    ("06C041", "C970", "", "1019", ["groupe_c_71"]),
    ("27C021", "C220", "", "1020", ["groupe_b_1", "groupe_c_71"]),
    ("14C03A", "C530", "", "1021", ["groupe_a_2"]),
    ("09C051", "D099", "", "1022", ["groupe_c_71"]),
    ("09C051", "D10", "", "1023", []),
    ("06C042", "D489", "", "1024", ["groupe_c_71"]),
    ("17M061", "Z511", "C341", "1025", ["groupe_c_72"]),
    ("28Z07Z", "Z511", "C509", "1026", ["groupe_c_73"]),
    ("17K041", "Z5101", "C61", "1027", ["groupe_c_74"]),
    ("28Z18Z", "Z5100", "D37", "1028", ["groupe_c_75"]),
    ("28Z18Z", "Z5101", "D320", "1029", []),
    ("28Z04Z", "Z491", "N185", "9605", ["groupe_c_81"]),
    ("28Z04Z", "Z491", "N185", "9617", ["groupe_c_82"]),
    ("28Z04Z", "Z491", "N185", "9999", ["groupe_c_82"]),
    ("28Z01Z", "Z492", "N185", "1033", ["groupe_c_82"]),
    ("28Z14Z", "Z5130", "D649", "1034", []),
    ("23Z03Z", "Z413", "", "1035", []),
    ("09Z02B", "Z411", "", "1036", []),
]

# Code lists: the exception list and one annex per year.
LISTS = [("a_033", None, "DGCA001", None, "0"), ("a_033", None, "EBCA010 ", None, "0")]
for year in ("2022", "2023"):
    LISTS += [("annexes_ipa", year, "AALA002", "neurochirurgie", None),
              ("annexes_ipa", year, "EBCA010", "neurochirurgie", None),
              ("annexes_ipa", year, "EBAF004", "neuroradiologie interventionnelle", None),
              ("annexes_ipa", year, "DDAF001", "cardiologie interventionnelle", None)]
LISTS += [("annexes_ipa", "2023", "DAAF001", "cardiologie interventionnelle", None),
          ("annexes_ipa", "2021", "AALA002", "neurochirurgie", None)]


def stay(finess="F1", cle="0000000001", ghm="04M052", dp="J189", dr="", noghs="1000", **kw):
    values = {f.name: None for f in RSA.fields}
    values.update(finess=finess, cle_rsa=cle, annee=2023, mois=12, ansor="2023", moissor="12",
                  anseqta="2023", ghm=ghm, rsacmd=ghm[:2], rsatype=ghm[2:3], rsacompx=ghm[5:6],
                  noghs=noghs, typesej="A", dp=dp, dr=dr, duree=2, nbseance=0, nbrum=1,
                  nbsupnn1=0, nbsupnn2=0, nbsupnn3=0, uhcd=0, agean=50)
    values.update(kw)
    return tuple(values[f.name] for f in RSA.fields)


def classes(spark, rsa_rows, actes_rows=(), um_rows=()):
    rsa = spark.createDataFrame(list(rsa_rows), RSA)
    actes = spark.createDataFrame([(f, c, code, "0", "1", 1, 0) for f, c, code in actes_rows], ACTES)
    um = spark.createDataFrame([(f, c, n, t, "", 0, 1) for f, c, n, t in um_rows], RSA_UM)
    lists = spark.createDataFrame(LISTS, IPA_LISTS)
    members = ipa.memberships(ipa.classify(rsa, um, actes, lists)).collect()
    out = {}
    for r in members:
        out.setdefault((r.finess, r.cle_rsa), []).append(r.var)
    return {k: sorted(v) for k, v in out.items()}


def test_scenarios(spark):
    rows = [stay(cle=f"{i:010d}", ghm=g, dp=dp, dr=dr, noghs=gh) for i, (g, dp, dr, gh, _) in
            enumerate(SCENARIOS)]
    got = classes(spark, rows)
    for i, (*_, expected) in enumerate(SCENARIOS):
        assert got.get(("F1", f"{i:010d}"), []) == sorted(expected), i


def test_null_dp_with_22z03z_is_excluded(spark):
    got = classes(spark, [stay(ghm="22Z03Z", dp=None), stay(cle="2", ghm="22Z03Z", dp=None, typesej="A")])
    assert got == {}
    excluded = ipa.excluded_by_code(spark.createDataFrame([stay(ghm="22Z03Z", dp=None)], RSA)).count()
    assert excluded == 1


def test_unknown_flag_drops_stay_from_group_a(spark):
    rsa = spark.createDataFrame([stay(ghm="14Z14A", dp="O800", nbsupnn1=None)], RSA)
    assert ipa.flags_a(rsa).count() == 0
    assert classes(spark, [stay(ghm="14Z14A", dp="O800", nbsupnn1=None)]) == {}


def test_group_c_ignores_exclusion_and_group_b(spark):
    got = classes(spark, [stay(ghm="28Z07Z", dp="Z511", dr="C509", typesej="B")])
    assert got == {("F1", "0000000001"): ["groupe_c_73"]}


def test_exception_list_ignores_phase_and_removes_whole_row(spark):
    got = classes(spark, [stay(ghm="05C031", dp="I350")], [("F1", "0000000001", "DGCA001")])
    assert got == {}


def test_code_in_both_lists_cancels_b3_and_grants_b2(spark):
    got = classes(spark, [stay(ghm="05C031", dp="I350")], [("F1", "0000000001", "EBCA010")])
    assert got == {("F1", "0000000001"): ["groupe_b_2"]}


def test_annex_years(spark):
    rows = [stay(cle="1", anseqta="2021"), stay(cle="2", anseqta="2022"), stay(cle="3", anseqta="2022"),
            stay(cle="4", anseqta="2023")]
    acts = [("F1", "1", "AALA002"), ("F1", "2", "AALA002"), ("F1", "3", "DAAF001"), ("F1", "4", "DAAF001")]
    got = classes(spark, rows, acts)
    assert got == {("F1", "2"): ["groupe_b_2"], ("F1", "4"): ["groupe_c_76"]}


def test_unit07_excludes_single_unit_stays_only(spark):
    rows = [stay(cle="1", ghm="27C061", nbrum=1), stay(cle="2", ghm="27C061", nbrum=2)]
    got = classes(spark, rows, um_rows=[("F1", "1", 1, "07A"), ("F1", "2", 1, "07A")])
    assert got == {("F1", "2"): ["groupe_b_1"]}


def test_repeated_procedure_and_shared_keys(spark):
    rows = [stay(finess="F1", cle="1"), stay(finess="F2", cle="1")]
    acts = [("F1", "1", "EBAF004"), ("F1", "1", "EBAF004")]
    got = classes(spark, rows, acts)
    assert got == {("F1", "1"): ["groupe_b_5"]}


def test_activity_rules(spark):
    rows = [stay(cle="1", typesej="B"), stay(cle="2", typesej=None), stay(cle="3", typesej=None),
            stay(cle="3", typesej=None), stay(cle="4", ghm="05C02J", duree=0, rsacompx="J"),
            stay(cle="5", ghm="06C04Z", duree=None)]
    rsa = spark.createDataFrame(rows, RSA)
    got = {r.num: r.valeur for r in activity.activity_summary(rsa).collect()}
    assert got[1] == 5 and got[3] == 1 and got[7] == 1 and got[8] == 1
    assert got[10] == 6  # durations 2 + 2 + 2 + 0, the NULL one skipped


def test_empty_stay_table_gives_eleven_zeros(spark):
    rsa = spark.createDataFrame([], RSA)
    rows = activity.activity_summary(rsa).collect()
    assert sorted(r.num for r in rows) == list(range(1, 12)) and all(r.valeur == 0 for r in rows)


def test_case_mix_without_positive_stay(spark):
    rsa = spark.createDataFrame([stay(cle="1", ghm="28Z07Z", duree=0), stay(cle="2", ghm="28Z07Z", duree=0)], RSA)
    (row,) = reports.case_mix(rsa).collect()
    assert row.dms is None and row.n0 == row.n == 2


def test_unit_supplement_nulls_count_zero(spark):
    um = spark.createDataFrame([("F1", "1", 1, "01A", "01", None, 1), ("F1", "2", 1, "01B", "01", None, 1),
                                ("F1", "3", 1, "07A", "01", 4, 1), ("F1", "4", 1, "", "", 2, 1)], RSA_UM)
    assert [(r.typaut, r.natsupp1, r.n) for r in reports.unit_supplements(um).collect()] == [("01", "01", 0)]


def test_entry_mode_na_and_blank(spark):
    rsa = spark.createDataFrame([stay(cle="1", echpmsi="8", prov=None), stay(cle="2", echpmsi="8", prov="")], RSA)
    assert sorted(r.mep for r in reports.entry_modes(rsa).collect()) == ["8", "8NA"]


@pytest.mark.parametrize("year,expected", [(2023, ["2"]), (2022, ["1", "2"])])
def test_out_of_period(spark, year, expected):
    rsa = spark.createDataFrame([stay(cle="1"), stay(cle="2", moissor="1")], RSA)
    got = sorted(r.cle_rsa for r in reports.out_of_period(rsa, year).collect())
    assert got == expected


def test_flags_are_booleans(spark):
    rsa = spark.createDataFrame([stay(ghm="14Z14A", dp="Z360")], RSA)
    assert dict(ipa.flags_a(rsa).dtypes)["groupe_a_1"] == "boolean"
    assert ipa.flags_a(rsa).where(F.col("groupe_a_2")).count() == 1


def test_flag_tables_show_codes_before_any_precedence(spark):
    rsa = spark.createDataFrame([stay(cle=str(i), ghm=g, dp=dp, dr=dr, noghs=gh)
                                 for i, (g, dp, dr, gh, _) in enumerate(SCENARIOS)], RSA)
    found = {}
    for flags in (ipa.flags_a, ipa.flags_b, ipa.flags_c):
        for r in flags(rsa).collect():
            found.setdefault(int(r.cle_rsa), []).extend(k for k, v in r.asDict().items() if k.startswith("groupe_") and v)
    # Stays that other groups or an exclusion keep out of a class still carry its flag.
    hidden = {10: ["groupe_a_2"], 11: ["groupe_a_3"], 15: ["groupe_b_3"], 21: ["groupe_c_71"]}
    want = {i: sorted(set(c) | set(hidden.get(i, []))) for i, (*_, c) in enumerate(SCENARIOS) if c or i in hidden}
    assert {i: sorted(c) for i, c in found.items()} == want
