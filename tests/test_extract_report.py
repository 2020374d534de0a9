"""The report of one extract equals the single reports over a store that holds only this extract."""

import duckdb
import pytest

from staylens.plans import classification, extract_report, reports, sources, valuation
from staylens.session import session_settings
from staylens.sources import extract

from .conftest import data_dir

TABLES = {"RTP": (reports.activity_summary, ["num"], ["valeur"]), "ME": (reports.entry_modes, ["mep"], ["n"]),
          "MS": (reports.exit_modes, ["msd"], ["n"]), "CMGS": (reports.case_mix, ["anseqta", "ghm"], ["n", "dms", "n0"]),
          "SUM": (reports.unit_supplements, ["typaut", "natsupp1"], ["n"]), "IPA": (classification.ipa_report, ["var"], ["n"]),
          "EG": (reports.grouping_errors, ["eg"], ["nb_erreurs", "nb_sejours"]),
          "SV": (valuation.valuation_by_status, ["status"], ["n", "total"]),
          "RAV": (valuation.revenue_by_component, ["component"], ["amount"])}


def test_report_like_the_single_reports_of_a_facility(spark, tmp_out):
    root, db = data_dir("sf0.01"), duckdb.connect()
    scope = "annee = 2023 and mois = 11"
    finess, = db.execute(f"select finess from '{root}/rsa.parquet' where {scope} group by 1 order by count(*) desc, 1 limit 1").fetchone()
    db.execute(f"create table stays as select * from '{root}/rsa.parquet' where finess = '{finess}' and {scope}")
    db.execute(f"copy stays to '{tmp_out}/rsa.parquet' (format parquet)")
    for name in ("rsa_um", "actes", "ano"):
        db.execute(f"copy (select * from '{root}/{name}.parquet' semi join stays using (finess, cle_rsa)) "
                   f"to '{tmp_out}/{name}.parquet' (format parquet)")
    db.execute(f"copy (select l.* from '{root}/leg_text.parquet' l where exists (from stays where finess = trim(split_part(ligne, ';', 1)) "
               f"and cle_rsa = trim(split_part(ligne, ';', 2)))) to '{tmp_out}/leg_text.parquet' (format parquet)")
    for name in ("ipa_lists", "tarifs_ghs", "tarifs_supp"):
        db.execute(f"copy (from '{root}/{name}.parquet') to '{tmp_out}/{name}.parquet' (format parquet)")
    want = {}
    for table, (query, line, measures) in TABLES.items():
        rows = query(spark, tmp_out).collect()
        assert rows, table
        want |= {(table, "|".join(str(r[c]) for c in line), m): None if r[m] is None else float(r[m]) for r in rows for m in measures}
    whole = extract_report.extract_report(spark, root, mois=11)
    got = [r for r in whole.collect() if r.finess == finess]
    assert {(r.tableau, r.ligne, r.mesure): r.valeur for r in got} == want and len(got) == len(want)
    assert whole.select("finess").distinct().count() > 10


def test_scanned_extract_has_every_column(spark):
    rows = sources.scan_extract(spark, data_dir("sf0.001"))
    assert len(rows.columns) == 29 and {(r.annee, r.mois) for r in rows.collect()} == {(2023, 12)}


def test_many_stays_filter_other_tables_before_the_shuffle(spark, monkeypatch, tmp_out):
    # Made-up stays and units; some have no facility or no stay number, and some come twice.
    keys = [("A", "1"), ("A", "1"), ("B", "2"), (None, "1"), ("A", None)]
    spark.createDataFrame([(*k, 2023, 12) for k in keys] + [("B", "1", 2023, 11)],
                          "finess string, cle_rsa string, annee int, mois int").write.parquet(f"{tmp_out}/rsa")
    spark.createDataFrame([(i, *k) for i, k in enumerate([*keys, ("B", "1"), ("A", "2")])],
                          "num_um int, finess string, cle_rsa string").write.parquet(f"{tmp_out}/rsa_um")
    tables = {t: spark.read.parquet(f"{tmp_out}/{t}") for t in ("rsa", "rsa_um")}
    want = [(0, "A", "1"), (1, "A", "1"), (2, "B", "2")]
    assert sorted(extract.scope_tables(tables)["rsa_um"].collect()) == want
    monkeypatch.setattr(extract, "checked_broadcast", lambda df: df)
    with session_settings(spark, extract.SCOPE_SETTINGS):
        many = extract.scope_tables(tables)["rsa_um"]
        assert sorted(many.collect()) == want
        assert many._jdf.queryExecution().optimizedPlan().toString().count("might_contain") == 1


def test_tables_are_matched_with_the_written_stays(spark, monkeypatch, tmp_out):
    matched = []
    monkeypatch.setattr(extract_report, "scope_tables", lambda tables, *scope: matched.append(tables["rsa"]) or extract.scope_tables(tables, *scope))
    extract_report.extract_report_job(spark, data_dir("sf0.001"), tmp_out)
    stays, = matched
    assert stays.inputFiles() and all("/scope/rsa/" in f for f in stays.inputFiles())
    assert stays.count() == sources.scan_extract(spark, data_dir("sf0.001")).count() > 0


def test_settings_end_with_their_block(spark):
    key, own = "spark.sql.shuffle.partitions", "spark.staylens.made_up"
    before = spark.conf.get(key)
    with pytest.raises(ValueError), session_settings(spark, {key: "3", own: "x"}):
        assert (spark.conf.get(key), spark.conf.get(own)) == ("3", "x")
        raise ValueError
    assert spark.conf.get(key) == before and spark.conf.get(own, None) is None
