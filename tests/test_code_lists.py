import os

from staylens.operators import ipa
from staylens.operators.linkage import unit_records
from staylens.sources.code_lists import clean_code_lists, read_code_list_csv
from staylens.sources.schemas import IPA_LISTS


def test_latin1_lists_with_crlf_padding_and_na(spark, tmp_out):
    # Made-up exception list in Latin-1 with CRLF line ends.
    path = os.path.join(tmp_out, "a_033.csv")
    with open(path, "wb") as fh:
        fh.write("acte;phase;note\r\nAHCA002;0;opéré\r\n ABCD123 ;NA; \r\n".encode("latin-1"))
    rows = read_code_list_csv(spark, path, ["acte", "phase", "note"], encoding="ISO-8859-1").collect()
    got = sorted((r.acte, r.phase, r.note) for r in rows)
    assert got == [("ABCD123", None, None), ("AHCA002", "0", "opéré")]


def test_yearly_files_get_their_year_from_the_name(spark, tmp_out):
    # Made-up annex files for two years.
    for year, code in (("2022", "AALA002"), ("2023", "AALB002")):
        with open(os.path.join(tmp_out, f"annexes_ipa_{year}.csv"), "w", encoding="latin-1") as fh:
            fh.write('"liste";"titre"\n')
            fh.write(f'"{code}";"Annexe 1 - actes de neurochirurgie"\n')
    df = read_code_list_csv(spark, os.path.join(tmp_out, "annexes_ipa_*.csv"), ["liste", "titre"],
                            encoding="ISO-8859-1", year_pattern=r"_(\d{4})\.csv$")
    assert sorted((r.liste, r.anseqta) for r in df.collect()) == [("AALA002", "2022"), ("AALB002", "2023")]


def test_clean_code_lists_trims_merges_and_drops_blank(spark):
    # Made-up list rows: a padded copy, a blank code and two phases of one code.
    rows = [("a_033", None, "DGCA001 ", None, "1"), ("a_033", None, "DGCA001", None, "0"),
            ("a_033", None, "  ", None, "0"), ("annexes_ipa", "2023", "AALA002", "neurochirurgie", None)]
    df = spark.createDataFrame(rows, "liste string, anseqta string, code string, titre string, phase string")
    got = sorted(tuple(r) for r in clean_code_lists(df).collect())
    assert got == [("a_033", None, "DGCA001", None, "0"),
                   ("annexes_ipa", "2023", "AALA002", "neurochirurgie", None)]


def test_codes_lose_any_white_space_around_them(spark):
    """Invented codes with tabs and no-break spaces."""
    lists = spark.createDataFrame([("annexes_ipa", "2023", c, "neurochirurgie", "1") for c in ("AALA002", "\tAALA002", "AALA002\u00a0 ", "\t")]
                                  + [("a_033", None, "\tB\r", None, "0")], IPA_LISTS)
    assert sorted((r.liste, r.code) for r in clean_code_lists(lists).collect()) == [("a_033", "B"), ("annexes_ipa", "AALA002")]
    assert {r.code for r in ipa.specialty_list(lists).collect()} == {"AALA002", ""}
    assert [r.code for r in ipa.exception_codes(lists).collect()] == ["B"]


def test_unit_records_name_shared_ones(spark):
    """Invented linkage rows: a copy, a record of two stays, blank and missing numbers."""
    rows = [("F", "1", "n1", ["a", "b"]), ("F", "1", "n1", ["a", "b"]), ("F", "2", "n2", ["b", None, " ", "c"]), ("G", "1", "n3", ["b"]),
            ("G", "2", "n4", []), ("G", "3", "n5", None)]
    got = unit_records(spark.createDataFrame(rows, "finess string, cle_rsa string, nas string, rum array<string>"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("F", "1", "n1", 1, "a", 1), ("F", "1", "n1", 2, "b", 2), ("F", "2", "n2", 1, "b", 2), ("F", "2", "n2", 4, "c", 1),
        ("G", "1", "n3", 1, "b", 1)]
