import pytest

from staylens.operators.cohorts import CohortSpec, select_cohort
from staylens.plans import cohorts as CP
from staylens.plans import ingest
from staylens.plans.query_sql import sql_text

from .conftest import data_dir
from .helpers import assert_same_rows


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_diagnoses_match_sql(spark, sf):
    root = data_dir(sf)
    assert_same_rows(ingest.ingest_diagnoses(spark, root), root, sql_text("ingest_diagnoses"))


def test_unknown_criterion_is_an_error():
    with pytest.raises(ValueError):
        CohortSpec.from_dict({"diag": ["E66"]})


def _stays(spark):
    # Made-up stays for the test.
    rsa = spark.createDataFrame(
        [("F1", "1", "28Z04Z", 0, 58, "N18", ""), ("F1", "2", "28Z04Z", 0, 59, "N18", ""),
         ("F1", "3", "28Z04Z", 0, 89, "N18", ""), ("F1", "4", "28Z04Z", 0, 90, "N18", ""),
         ("F2", "1", "28Z04Z", None, 70, "E669", ""), ("F2", "2", "06C04J", 1, None, None, None)],
        "finess string, cle_rsa string, ghm string, duree int, agean int, dp string, dr string")
    das = spark.createDataFrame([("F1", "2", "E6600"), ("F1", "3", "E669"), ("F9", "1", "E66")],
                                "finess string, cle_rsa string, diag string")
    actes = spark.createDataFrame([("F2", "2", "AAFA001"), ("F2", "2", "AAFA001")],
                                  "finess string, cle_rsa string, cdccam string")
    return rsa, das, actes


def test_bounds_positions_and_empty_arrays(spark):
    rsa, das, actes = _stays(spark)
    ages = select_cohort(rsa, das, actes, {"agemin": 59, "agemax": 89}).collect()
    assert sorted((r.finess, r.cle_rsa) for r in ages) == [("F1", "2"), ("F1", "3"), ("F2", "1")]
    assoc = select_cohort(rsa, das, actes, {"diags": "E66", "positions_diags": 5}).collect()
    assert sorted(r.cle_rsa for r in assoc) == ["2", "3"]
    only_excl = select_cohort(rsa, das, actes, {"diags_exclus": ["E"]}).collect()
    assert sorted((r.finess, r.cle_rsa) for r in only_excl) == [("F1", "1"), ("F1", "4"), ("F2", "2")]
    short = select_cohort(rsa, das, actes, {"dureemax": 0}).collect()
    assert ("F2", "1") not in {(r.finess, r.cle_rsa) for r in short}
    twice = select_cohort(rsa, das, actes, {"actes": ["AA"]}).collect()
    assert [r.actes for r in twice] == [["AAFA001", "AAFA001"]]


def test_batch_equals_union_of_single_runs(spark):
    root = data_dir("sf0.001")
    batch = CP.cohort_batch(spark, root)
    for name, spec in CP.BATCH_EXAMPLE.items():
        one = CP.cohort_adhoc(spark, root, spec)
        part = batch.where(batch.cohort == name).drop("cohort")
        rows = lambda df: sorted((r.finess, r.cle_rsa, r.duree, r.ghm, tuple(r.actes)) for r in df.collect())
        assert rows(part) == rows(one)


def test_catalogue_and_theme(spark):
    root = data_dir("sf0.001")
    cat = CP.cohort_catalogue(spark, root).collect()
    assert {r.theme for r in cat} >= {"Chirurgie bariatrique", "Chir ambu : 55 GM"}
    theme = CP.cohort_theme(spark, root, "Chirurgie bariatrique")
    counts = {r.cohort: r.n_stays for r in cat if r.theme == "Chirurgie bariatrique"}
    got = {r.cohort: r["count"] for r in theme.groupBy("cohort").count().collect()}
    assert {k: v for k, v in counts.items() if v} == got


def test_catalogue_read_through_spark(spark, tmp_path):
    from staylens.operators.cohorts import load_catalogue
    # A made-up two-entry catalogue with a non-ASCII theme name.
    text = ('{"cohorts": [{"theme": "Médecine", "cohort": "a", "spec": {"ghm": ["05K"]}},'
            ' {"theme": "Médecine", "cohort": "b", "spec": {"diags": ["I21"], "agemin": 18}}]}')
    path = tmp_path / "catalogue.json"
    path.write_text(text, encoding="utf-8")
    entries = load_catalogue(str(path), spark)
    assert entries == load_catalogue(str(path))
    assert [e["theme"] for e in entries] == ["Médecine", "Médecine"]
    root = data_dir("sf0.001")
    cat = CP.cohort_catalogue(spark, root, str(path)).collect()
    assert sorted(r.cohort for r in cat) == ["a", "b"]
