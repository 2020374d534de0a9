"""The catalogue run against a plain evaluation of each definition."""

from collections import defaultdict

import pytest

from staylens.operators import cohort_index, stays
from staylens.plans import cohorts
from staylens.sources.schemas import COHORTS
from staylens.sources.tables import read_table

from .conftest import data_dir


def _plain(catalogue, rsa, das, actes):
    stays = {(r.finess, r.cle_rsa): r for r in rsa}
    diags, codes = defaultdict(list), defaultdict(list)
    for key, r in stays.items():
        diags[key] += [(p, c) for p, c in ((1, r.dp), (2, r.dr)) if c]
    for r in das:
        if r.diag:
            diags[r.finess, r.cle_rsa].append((5, r.diag))
    for r in actes:
        codes[r.finess, r.cle_rsa].append(r.cdccam)
    out, some = {}, lambda x: tuple(v for v in x or () if v is not None)
    for d in catalogue:
        where, ghm, acte, inside, outside = map(some, (d.positions_diags, d.ghm, d.actes, d.diags, d.diags_exclus))
        for key, r in stays.items():
            if ((not ghm or r.ghm.startswith(ghm)) and (not acte or any(c.startswith(acte) for c in codes[key]))
                    and (not inside or any(c.startswith(inside) for p, c in diags[key] if not where or p in where))
                    and not (outside and any(c.startswith(outside) for _, c in diags[key]))
                    and (d.dureemax is None or r.duree is not None and r.duree <= d.dureemax)
                    and (d.agemin is None or r.agean is not None and r.agean >= d.agemin)
                    and (d.agemax is None or r.agean is not None and r.agean <= d.agemax)):
                text = lambda v: ",".join(sorted(codes[key])) if v == "actes" else (
                    None if v not in r or r[v] is None else str(r[v]))
                out[d.theme, d.cohorte, *key] = [(v, text(v)) for v in some(d.vars)]
    return out


def _rows(df):
    rows = [(r.theme, r.cohorte, r.finess, r.cle_rsa, [tuple(v) for v in r.variables]) for r in df.collect()]
    assert len({r[:4] for r in rows}) == len(rows)
    return {r[:4]: r[4] for r in rows}


@pytest.mark.parametrize("store", ["sf0.001", "odd"])
def test_catalogue_table_like_a_plain_evaluation(spark, store):
    root = data_dir(store)
    tables = [read_table(spark, root, t).collect() for t in ("cohorts", "rsa", "das", "actes")]
    want = _plain(*tables)
    assert _rows(cohorts.cohort_catalogue_run(spark, root)) == want and want


def test_odd_definitions(spark, tmp_out):
    """Empty, blank and exclusive criteria, NULL elements, shared names and unknown variables."""
    root = data_dir("sf0.001")
    rsa, das, actes = (read_table(spark, root, t) for t in ("rsa", "das", "actes"))
    none = dict.fromkeys(COHORTS.names)
    made = [{"theme": "a", "cohorte": "all", "vars": ["finess", "nothing"]},
            {"theme": "b", "cohorte": "all", "diags": [], "ghm": [None], "dureemax": 3, "vars": []},
            {"theme": "a", "cohorte": "no cancer", "diags_exclus": ["C", None], "positions_diags": [5], "vars": ["actes", None, "duree"]},
            {"theme": "a", "cohorte": "any diagnosis", "diags": [""], "positions_diags": [2], "vars": ["dr"]},
            {"theme": "a", "cohorte": "nobody", "ghm": ["a case group that is far too long"], "vars": ["ghm"]},
            {"theme": "a", "cohorte": "both", "actes": ["A", "AB"], "diags": ["E", "Z"], "agemin": 40, "vars": ["agean", "agean"]}]
    catalogue = spark.createDataFrame([tuple((none | m).values()) for m in made], COHORTS)
    want = _plain(catalogue.collect(), rsa.collect(), das.collect(), actes.collect())
    assert _rows(cohort_index.run_catalogue(catalogue, rsa, das, actes)) == want
    assert {k[:2] for k in want} == {(m["theme"], m["cohorte"]) for m in made} - {("a", "nobody")}
    assert [tuple(r) for r in cohort_index.unknown_variables(catalogue, rsa).collect()] == [("a", "all", "nothing")]
    assert cohort_index.run_catalogue(catalogue.limit(0), rsa, das, actes).count() == 0


def test_plan_does_not_grow_with_the_catalogue(spark):
    root = data_dir("sf0.001")
    rsa, das, actes = (read_table(spark, root, t) for t in ("rsa", "das", "actes"))

    def plan(n):
        rows = [("t", str(i), ["E66"], None, None, ["05C"], None, None, i, None, ["ghm"]) for i in range(n)]
        run = cohort_index.run_catalogue(spark.createDataFrame(rows, COHORTS), rsa, das, actes)
        return run._jdf.queryExecution().optimizedPlan().toString().count("\n")
    assert plan(1000) == plan(10)


def test_tasks_hold_a_bounded_number_of_rows(spark, monkeypatch):
    tables = [read_table(spark, data_dir("odd"), t) for t in ("cohorts", "rsa", "das", "actes")]
    monkeypatch.setattr(stays, "ROWS_PER_TASK", tables[1].count() // 20)
    assert cohort_index.run_catalogue(*tables).rdd.getNumPartitions() >= 20
