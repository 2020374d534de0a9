import os

import pytest

from staylens.operators import ingest as I
from staylens.plans import ingest as IP
from staylens.plans import sources as SP
from staylens.plans.query_sql import sql_text
from staylens.sources.schemas import RSA

from .conftest import data_dir
from .helpers import assert_same_rows

JOBS = ["ingest_stays", "ingest_unit_passages", "ingest_procedures", "ingest_drugs",
        "ingest_errors"]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_ingest_matches_sql(spark, name, sf):
    root = data_dir(sf)
    assert_same_rows(getattr(IP, name)(spark, root), root, sql_text(name))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["scan_extract", "scan_code_lists", "extract_quality_report"])
def test_scans_match_sql(spark, name, sf):
    root = data_dir(sf)
    assert_same_rows(getattr(SP, name)(spark, root), root, sql_text(name))


def _row(finess, cle, ghm="05C021", duree=1):
    values = {f.name: None for f in RSA.fields}
    values.update(finess=finess, cle_rsa=cle, ghm=ghm, duree=duree, annee=2023, mois=12)
    return tuple(values[f.name] for f in RSA.fields)


def test_stay_quarantine_reasons(spark, tmp_out):
    # Made-up stays: a copy, a conflict, a blank key and a short case group.
    rows = [_row("F1", "1"), _row("F1", "1"), _row("F1", "2", duree=1), _row("F1", "2", duree=2),
            _row(" ", "3"), _row("F1", None), _row("F1", "4", ghm="05C02"), _row("F2", "1")]
    rsa = spark.createDataFrame(rows, RSA)
    summary = I.stay_key_summary(rsa)
    stays = I.loaded_stays(summary, rsa.columns)
    assert sorted((r.finess, r.cle_rsa) for r in stays.collect()) == [("F1", "1"), ("F2", "1")]
    reasons = sorted((r.cle_rsa or "", r.reason) for r in I.rejected_stays(rsa, summary).collect())
    assert reasons == [("", "missing_key"), ("2", "conflict"), ("2", "conflict"),
                       ("3", "missing_key"), ("4", "bad_ghm")]
    counts = I.stay_counts(summary).first()
    assert counts.copies_dropped == 1 and counts.stays_conflicting == 1


def test_stay_job_writes_partitioned_table(spark, tmp_out):
    res = IP.ingest_stays_job(spark, data_dir("odd"), os.path.join(tmp_out, "stays"))
    assert os.path.isdir(os.path.join(tmp_out, "stays", "table"))
    assert any(d.startswith("finess=") for d in os.listdir(os.path.join(tmp_out, "stays", "table")))
    assert dict(res.table.dtypes)["finess"] == "string"
    assert res.counts["copies_dropped"] > 0


def test_procedure_quarantine(spark, tmp_out):
    root = data_dir("odd")
    res = IP.ingest_procedures_job(spark, root, os.path.join(tmp_out, "p"))
    reasons = {r.reason for r in res.quarantine.select("reason").distinct().collect()}
    assert "bad_code" in reasons
    n_in = spark.read.parquet(os.path.join(root, "actes.parquet")).count()
    assert res.table.count() + res.quarantine.count() == n_in


def test_error_rejects_are_written(spark, tmp_out):
    res = IP.ingest_errors_job(spark, data_dir("odd"), os.path.join(tmp_out, "e"))
    rejected = res.quarantine.collect()
    assert rejected and all(r.fichier and r.ligne_no is not None for r in rejected)
    assert any(";x;" in r.ligne for r in rejected)


def test_short_and_padded_error_lines(spark):
    """Made-up lines: too short, empty, missing, and padded with tabs."""
    from staylens.sources.error_files import parse_error_lines
    lines = [("f", i, x) for i, x in enumerate(["", "abc", "a;b", None, "1;2;1;\t001 ;\r", "1;3;1;001"])]
    rows, rejects = parse_error_lines(spark.createDataFrame(lines, "fichier string, ligne_no int, ligne string"))
    assert sorted(r.ligne_no for r in rejects.collect()) == [0, 1, 2, 3]
    assert {r.eg for r in rows.collect()} == {"001"}
